"""Approximate aggregates for very large order histories.

Both are single partial aggregations with fixed-size sketches per group, so a
group holding a third of all rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_unique_customers(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per (city, channel)."""
    return (
        enriched.filter(
            F.col("customer_id").isNotNull() & F.col("city").isNotNull() & F.col("channel").isNotNull()
        )
        .groupBy("city", "channel")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est"))
    )


def approx_store_discount_median(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and an approximate median discount per store."""
    return (
        rows.filter(F.col("discount_pct").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.percentile_approx("discount_pct", 0.5, accuracy).cast("double").alias("median_est"),
        )
    )
