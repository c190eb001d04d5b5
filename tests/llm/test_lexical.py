import math
import re
from collections import Counter

import numpy as np
import pytest

from souqflow.llm import lexical
from souqflow.llm.lexical import search
from tests.llm.texts import SCHEMA, documents

ITEMS = "item_id long, text string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top):
    """Every item against every document, one at a time."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, counts, sum(counts.values())) for doc_id, counts in held if counts]
    n_docs, n_terms = len(held), sum(n for _, _, n in held)
    df = Counter(term for _, counts, _ in held for term in counts)
    weight = lambda term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, counts, n in held:
            m = 100 - 75 + 75 * n * n_docs // n_terms
            score = sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if t in counts)
            if score:
                scored.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank, None if no_id else i, -score) for rank, (score, no_id, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def docs():
    return documents(n=300)


@pytest.mark.parametrize("block", [4 << 20, 300], ids=["one block", "many blocks"])
def test_equals_a_nested_loop(spark, docs, block, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", block)
    some = [text for _, text in docs if text and len(text) < 200]
    items = [(i, text) for i, text in enumerate(some[:40])] + [
        (100, None), (101, ""), (102, "?! -"), (103, "nowhereatall"), (104, "WORD word"), (None, some[3]), (0, some[5]), (0, some[5]),
    ]
    found = search(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, ITEMS), 7)
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, items, 7)


def test_late_documents_get_no_accumulator_but_results_stay_exact():
    rng = np.random.default_rng(3)
    for _ in range(50):
        postings = {}
        for term in range(8):
            held = np.flatnonzero(rng.random(500) < 0.02 * 2**term)
            if len(held):
                postings[term] = held, rng.integers(1, 4000 >> term, len(held))
        item = [(term, int(rng.integers(1, 3))) for term in range(9)]
        total = np.zeros(500, np.int64)
        for term, times in item:
            if term in postings:
                np.add.at(total, postings[term][0], postings[term][1] * times)
        docs, scores = lexical.best(item, postings, 500, 10)
        least = np.sort(total)[-10]
        assert dict(zip(docs.tolist(), scores.tolist())) == {i: x for i, x in enumerate(total.tolist()) if x >= max(least, 1)}


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b")], ITEMS)
    assert search(none, items).count() == 0
    assert search(spark.createDataFrame([(1, "a b")], SCHEMA), items.limit(0)).count() == 0
