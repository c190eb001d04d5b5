"""Keyed upsert of stock snapshots into a latest-stock table.

The target holds, per (product, store), the latest snapshot date seen and, for
each stock column separately, the newest non-null value with the position that
made it newest (snapshot date, then place in the export). Merging a batch is a
max over those positions, so batches may come in any size or order. Each batch
writes a new version of the target from the one before it and never changes
that one: after a stop, the batch simply writes its version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souqflow.plans.workspace import try_read

STOCK_COLUMNS = ("stock_on_hand", "reorder_point", "lead_time_days")

CLEAN_INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.TimestampNTZType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("stock_on_hand", T.IntegerType()),
        T.StructField("reorder_point", T.IntegerType()),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("_row", T.LongType()),
    ]
)


def _candidates(rows: DataFrame) -> DataFrame:
    """Per key, the newest value of each column within `rows`."""
    aggs = [F.max("snapshot_date").alias("latest_date")]
    for c in STOCK_COLUMNS:
        key = F.struct(F.col("snapshot_date").alias("d"), F.col("_row").alias("a"), F.col(c).alias("v"))
        aggs.append(F.max(F.when(F.col(c).isNotNull(), key)).alias(f"_{c}"))
    return (
        rows.filter(F.col("product_id").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("product_id", "store_id")
        .agg(*aggs)
    )


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge batch candidates into the current rows."""
    both = batch if current is None else current.unionByName(batch)
    aggs = [F.max("latest_date").alias("latest_date")]
    aggs += [F.max(f"_{c}").alias(f"_{c}") for c in STOCK_COLUMNS]
    return both.groupBy("product_id", "store_id").agg(*aggs)


def _upsert_batch(target_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        before = try_read(batch.sparkSession, f"{target_dir}/version={batch_id - 1}") if batch_id else None
        merged = merge_latest(before, _candidates(batch))
        merged.write.mode("overwrite").parquet(f"{target_dir}/version={batch_id}")

    return apply


def read_latest(spark: SparkSession, target_dir: str) -> DataFrame:
    """The newest version of the target as latest stock rows."""
    newest = spark.read.parquet(target_dir).agg(F.max("version")).first()[0]
    t = spark.read.parquet(f"{target_dir}/version={newest or 0}")
    return t.select(
        "product_id",
        "store_id",
        "latest_date",
        *[F.col(f"_{c}.v").alias(c) for c in STOCK_COLUMNS],
    )


def upsert_latest_inventory(
    spark: SparkSession,
    source: str,
    target_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream clean stock snapshots with their export position `_row` from `source` into the keyed target table
    and return the target as latest stock rows."""
    from souqflow.streaming.sales import file_stream

    rows = file_stream(spark, source, CLEAN_INVENTORY_SCHEMA, files_per_batch)
    query = (
        rows.writeStream.foreachBatch(_upsert_batch(target_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest(spark, target_dir)
