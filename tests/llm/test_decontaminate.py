import random
import re

import numpy as np

from souqflow.llm import decontaminate
from souqflow.llm.decontaminate import find_leaks, remove_leaks
from souqflow.llm.fm_index import FMIndex
from tests.llm.texts import SCHEMA, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def cases():
    """Documents with passages of items that are long, short, repeated and odd."""
    rng, rows = random.Random(2), documents()
    texts = [t for _, t in rows if t and 40 < len(t.split()) < 400]
    items = [(i, " ".join(t.split()[5 : 5 + rng.choice([3, 9, 10, 11, 30])])) for i, t in enumerate(texts[:25])]
    items += [(3, texts[30]), (None, " ".join(texts[31].split()[:14])), (98, None), (99, "!? "), (100, items[0][1]), (101, "word " * 12)]
    return rows, items


def expected(rows, items, window=10):
    out = []
    for doc, text in rows:
        w = words(text)
        hit, ids = set(), set()
        places = {}
        for size in range(1, window + 1):
            for i in range(len(w) - size + 1):
                places.setdefault(tuple(w[i : i + size]), []).append(i)
        for item, phrase in items:
            p = words(phrase)
            for i in range(max(1, len(p) - window + 1) if p else 0):
                part = tuple(p[i : i + window])
                for at in places.get(part, ()):
                    hit.update(range(at, at + len(part)))
                    ids.add(None if item is None else str(item))
        out.append((doc, len(w), len(hit), sorted(ids - {None})))
    return sorted(out, key=str)


def result(df):
    rows = df.select("doc_id", "leak_words", "leak_spans", "leak_items").collect()
    return sorted(((r[0], r[1], sum(s.last - s.first + 1 for s in r[2]), r[3]) for r in rows), key=str)


def test_matches_brute_force(spark):
    rows, items = cases()
    rows = [r for r in rows if len(r[1] or "") < 50_000]
    wanted = expected(rows, items)
    assert sum(x[2] > 0 for x in wanted) > 20
    docs, bench = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    assert result(find_leaks(docs, bench)) == wanted


def test_a_benchmark_in_several_blocks(spark, monkeypatch):
    rows, items = cases()
    docs, bench = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    whole = result(find_leaks(docs, bench))
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 2500)
    assert result(find_leaks(docs, bench)) == whole


def test_spans_are_cut_and_the_rest_stays(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before, {item.upper()}! After."), (2, item), (3, "clean Text."), (4, ""), (5, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", leak_items string")
    kept = remove_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "Before, ! After."), (3, "clean Text."), (4, ""), (5, None)]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert result(find_leaks(docs, none)) == [(1, 2, 0, [])]
    assert find_leaks(spark.createDataFrame([], SCHEMA), none).count() == 0


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(4)
    text = np.r_[rng.integers(0, 4, 3000), np.tile([1, 2, 3], 200), 0]
    index = FMIndex(text, 3)
    for size in (1, 2, 5, 9):
        patterns = rng.integers(1, 4, (20, size))
        low, high = index.ranges(patterns, np.full(20, size))
        for p, a, b in zip(patterns, low, high):
            at = [i for i in range(len(text) - size + 1) if (text[i : i + size] == p).all()]
            assert sorted(index.locate(np.arange(a, b))) == at
