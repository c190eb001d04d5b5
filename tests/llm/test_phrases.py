import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from souqflow.llm.hat_trie import HatTrie
from souqflow.llm.phrases import _runs, collocations
from tests.llm.texts import documents

SCHEMA = "text string, lang string, f string"


def plain(rows, max_words, min_count, top, covered_pct=100):
    """The same report from nested loops over every phrase."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                counts[lang].update(tuple(words[i : i + k]) for k in range(1, max_words + 1) if i + k <= len(words))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        around[p[i:j]] = max(around[p[i:j]], a)
        found = []
        for p, a in candidates.items():
            cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min(cuts)
            if 100 * around[p] < covered_pct * a:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with repeated phrases, odd signs and missing languages."""
    langs = ["en", "fr", None, "und"]
    out = [(text, langs[i % 4], "kept out") for i, (_, text) in enumerate(documents(n=150))]
    out += [("New York,new york; NEW\tYORK city\x0bnew york\x85city \x1f a\xa0b", "en", None)] * 40
    return out + [("ha " * 300, "fr", None), ("É é É é.é", "fr", None), (None, None, None), ("..!", "de", None)]


@pytest.mark.parametrize(
    "limits",
    [{}, {"bitmap_bits": 1 << 15, "most_phrases": 500, "most_words": 400, "most_codes": 3000}],
    ids=["in memory", "spilling, with a crowded bitmap"],
)
def test_equals_nested_loops(spark, rows, limits):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for options in ({"min_count": 4, "top": 60}, {"min_count": 3, "top": 1000, "covered_pct": 70}):
        found = collocations(docs, 5, **options, **limits)
        assert sorted(map(tuple, found.collect())) == plain(rows, 5, **options)


def test_a_phrase_is_counted_once_per_language_and_core(spark):
    rows = [("red fox", "en", None), ("roter Fuchs", "de", None)] * 200
    cores = spark.sparkContext.defaultParallelism
    docs = spark.createDataFrame(rows, SCHEMA).select("lang", "text").repartition(5 * cores)
    everything = spark.sparkContext.broadcast(b"\xff" * 1024)
    runs = _runs(docs, 2, everything, 1000, 1000).filter("phrase is not null").collect()
    totals, parts = Counter(), Counter()
    for lang, phrase, f in runs:
        totals[lang, phrase] += f
        parts[lang, phrase] += 1
    expected = {("en", p) for p in ("red", "fox", "red fox")} | {("de", p) for p in ("roter", "fuchs", "roter fuchs")}
    assert totals == dict.fromkeys(expected, 200)
    assert max(parts.values()) <= cores


def test_products_beyond_64_bits_stay_exact(spark):
    wide = lambda x: F.lit(x).cast("decimal(19,0)")
    a, n, l, r = 10**13 + 7, 10**14 + 3, 10**13 + 9, 10**13 + 11
    row = spark.range(1).select((wide(a) * wide(n) * F.lit(1000).cast("decimal(4,0)")).alias("above"), (wide(l) * wide(r)).alias("below"))
    assert row.selectExpr("above div below").first()[0] == 1000 * a * n // (l * r)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trie_bursts_and_spills_sorted_runs():
    rng = np.random.default_rng(4)
    trie, expected, found = HatTrie(4, burst=20), Counter(), Counter()
    for keep in [400] * 30 + [0]:
        rows = rng.zipf(1.3, (200, 4)).clip(0, 50)
        trie.add(rows)
        assert not isinstance(trie.root, Counter)
        expected.update(map(tuple, rows.tolist()))
        for ids, counts in trie.spill(keep):
            assert ids.tolist() == sorted(ids.tolist())
            found.update(dict(zip(map(tuple, ids.tolist()), counts.tolist())))
        assert trie.size <= keep
    assert found == expected
