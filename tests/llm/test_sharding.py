import random
from collections import defaultdict

import pytest

from souqflow.llm import sharding
from souqflow.llm.sharding import difference, shard_documents
from tests.llm.texts import SCHEMA, documents


def loads(sizes, parts, start):
    out = list(start)
    for size, part in zip(sizes, parts):
        out[part] += size
    return out


def test_known_two_way_differencing():
    # The textbook case: differencing 8, 7, 6, 5, 4 leaves a difference of 2.
    found = loads([8, 7, 6, 5, 4], difference([8, 7, 6, 5, 4], [0, 0]), [0, 0])
    assert sorted(found) == [14, 16]


def test_differencing_levels_what_is_there_already():
    rng = random.Random(1)
    sizes = [rng.randint(1, 5000) for _ in range(4000)]
    start = [0, 300_000, 10, 999_999, 5, 0, 7, 100_000]
    found = loads(sizes, difference(sizes, start), start)
    assert sum(found) == sum(sizes) + sum(start)
    assert max(found) - min(found) <= 50
    assert difference([], start) == [] and difference([5], [0, 0]) in ([0], [1])


def check(rows, shards):
    texts, slots, filled = defaultdict(set), defaultdict(list), [0] * shards
    for row in rows:
        assert row["size"] == len((row.text or "").encode()) + 1
        texts[row.text or ""].add(row.shard)
        slots[row.shard].append(row.slot)
        filled[row.shard] += row["size"]
    assert all(len(x) == 1 for x in texts.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    return filled


@pytest.mark.parametrize("pack, apart", [(50_000, 10), (40, 3000)], ids=["one pack", "many tiny packs"])
def test_equal_texts_stay_together_and_bytes_are_level(spark, pack, apart, monkeypatch):
    monkeypatch.setattr(sharding, "PACK", pack)
    monkeypatch.setattr(sharding, "NOTABLE", 100)
    monkeypatch.setattr(sharding, "SLOTS_AT_ONCE", 100)
    rng = random.Random(2)
    rows = [(i, "x" * rng.randint(0, 3000) + str(i)) for i in range(2000)]
    rows += [(3000 + i, "copy " * 40) for i in range(1000)]  # a group with a good part of all rows
    docs = spark.createDataFrame(rows, SCHEMA)
    found = shard_documents(docs.repartition(5), 8).collect()
    filled = check(found, 8)
    assert len(found) == len(rows) and max(filled) - min(filled) < apart
    again = shard_documents(docs.coalesce(1), 8).collect()
    assert {r.doc_id: (r.shard, r.slot) for r in found} == {r.doc_id: (r.shard, r.slot) for r in again}


def test_odd_rows_and_clashing_columns(spark):
    rows = [(i, text, "own", -1) for i, text in documents()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, size int")
    found = shard_documents(docs, 3)
    assert found.columns == ["doc_id", "text", "key", "size", "shard", "slot"]
    found = found.collect()
    check(found, 3)
    assert sorted((r.doc_id, r.text, r.key) for r in found if r.doc_id and r.text) == sorted((i, t, k) for i, t, k, _ in rows if i and t)
    assert len(found) == len(rows)


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
