"""Sharding by Karmarkar-Karp differencing: shards of nearly equal bytes,
though documents with equal texts must stay together.

Differencing starts with one partial partition per group: its bytes in one
shard, nothing in the others. The two partial partitions with the largest
spread are combined again and again, the fullest part of one with the emptiest
of the other, so that large differences cancel early and small ones late.

A corpus has too many groups for one task. The few that hold a notable share of
all bytes are combined first. What imbalance they leave is shared out among
packs of further groups, each of which starts its differencing from its share;
the smallest groups come last and level what the others left.
"""

from __future__ import annotations

from functools import reduce
from heapq import heapify, heappop, heapreplace

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqflow.llm.batches import Scratch

#: Groups with more than this part of all bytes are combined first; so there are fewer than this.
NOTABLE = 10_000
#: Groups that one task combines, on average.
PACK = 50_000
#: Rows numbered together.
SLOTS_AT_ONCE = 100_000


def difference(sizes: list[int], start: list[int]) -> list[int]:
    """The part that each size goes to, by differencing; `start` holds what the parts hold already."""
    n, ways = len(sizes), len(start)
    up = [-1] * (n + ways)  # sets of sizes that were put together, as a forest
    empty = [(0, -1)] * (ways - 1)
    heap = [(-size, i, [(size, i), *empty]) for i, size in enumerate(sizes)]
    given = sorted(((size, n + i) for i, size in enumerate(start)), reverse=True)
    heap.append((given[-1][0] - given[0][0], n, given))
    heapify(heap)
    while len(heap) > 1:
        _, at, full = heappop(heap)
        both = []
        for (a, x), (b, y) in zip(full, reversed(heap[0][2])):
            if x >= 0 and y >= 0:
                up[x] = up[y] = whole = len(up)
                up.append(-1)
            else:
                whole = max(x, y)
            both.append((a + b, whole))
        both.sort(reverse=True)
        heapreplace(heap, (both[-1][0] - both[0][0], at, both))
    part = [-1] * len(up)
    for way in range(ways):  # each given part ended in a set of its own
        x = n + way
        while up[x] >= 0:
            x = up[x]
        part[x] = way
    for x in range(len(up) - 1, -1, -1):
        if up[x] >= 0:
            part[x] = part[up[x]]
    return part[:n]


def _in_packs(groups: DataFrame, count: int, filled: list[int]) -> DataFrame:
    """Place `count` groups, in packs; each levels its share of what `filled` lacks."""
    packs = -(-count // PACK)
    start = [(x - min(filled)) // packs for x in filled]

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "key"], ascending=False)
        return rows[["key", "size"]].assign(shard=difference(rows["size"].tolist(), start))

    return groups.groupBy(F.pmod("key", F.lit(packs))).applyInPandas(place, "key bigint, size bigint, shard int")


def place_groups(groups: DataFrame, shards: int, scratch: Scratch) -> DataFrame:
    """A `shard` for each row of `groups` (`key`, unique, and `size` above 0)."""
    count, total = groups.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    share = F.col("size") * NOTABLE
    notable = groups.filter(share > total).orderBy(F.desc("size"), "key").collect()
    parts = difference([x["size"] for x in notable], [0] * shards)
    placed = [groups.sparkSession.createDataFrame([(x["key"], x["size"], part) for x, part in zip(notable, parts)], "key bigint, size bigint, shard int")]
    large = F.col("size") * count > 4 * total
    for some in (groups.filter((share <= total) & large), groups.filter((share <= total) & ~large)):
        n = some.count()
        if n:
            filled = [0] * shards
            for done in placed:
                for shard, size in done.groupBy("shard").agg(F.sum("size")).collect():
                    filled[shard] += size
            placed.append(scratch.keep(_in_packs(some, n, filled), "placed"))
    return reduce(DataFrame.union, placed).select("key", "shard")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Append `size` (bytes of the text, and one), `shard` (from 0) and `slot`
    (the row's number in its shard, without gaps) to every document.

    Columns of those names are replaced. Equal texts share a shard; a null text
    counts as an empty one. A shard can stay empty if there are few texts. The
    result depends on the rows alone, not on their order; repeated rows take
    slots of their own.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    row = F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row")
    rows = docs.select(row, (F.octet_length(text) + 1).cast("long").alias("size"), F.xxhash64(text).alias("key"))
    groups = scratch.keep(rows.groupBy("key").agg(F.sum("size").alias("size")), "groups")
    placed = rows.join(place_groups(groups, shards, scratch), "key")

    buckets = -(-rows.count() // SLOTS_AT_ONCE) or 1
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("row.doc_id", "key"), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("shard", "bucket").count().select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "bucket").orderBy("row.doc_id", "key")
    numbered = placed.withColumn("number", F.row_number().over(inside)).join(first, ["shard", "bucket"])
    return numbered.select("row.*", "size", "shard", (F.col("first") + F.col("number") - 1).alias("slot"))
