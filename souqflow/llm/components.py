"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqflow.llm.batches import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))


def roots(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    `links` has two columns of node ids; the result has `node` and `root`, one
    row per node that isn't a root itself. Each round shuffles the links twice
    and writes them; links and labels never leave the executors. Rounds grow
    with the logarithm of the longest chain.
    """
    a, b = links.columns
    now = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    now, before = scratch.keep(now, "links"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = mark
        now = scratch.keep(_small_star(_large_star(now).distinct()).distinct(), "links")
