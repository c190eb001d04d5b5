"""Streaming jobs: each takes (spark, data_dir).

State, sinks and checkpoints live in a folder keyed by what the stream reads
(the raw files, or one cleaning run), so running a job again resumes from its
checkpoint instead of starting over: nothing is emitted twice and the returned
table is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souqflow.plans.dataset import clean_dataset, dataset_root
from souqflow.sources.raw import table_path
from souqflow.streaming.inventory import upsert_latest_inventory as upsert
from souqflow.streaming.sales import stream_daily_revenue as daily
from souqflow.streaming.sales import stream_sales_dedupe as dedupe


# Source files taken into one micro-batch, which bounds its size.
FILES_PER_BATCH = 64


def stream_sales_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    base = f"{dataset_root(spark, data_dir)}/streams/sales_first_copies"
    return dedupe(spark, table_path(data_dir, "sales"), f"{base}/sink", f"{base}/checkpoint", FILES_PER_BATCH)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = clean_dataset(spark, data_dir).run_dir
    base = f"{run_dir}/streams/daily_revenue"
    return daily(spark, f"{run_dir}/clean/sales", f"{base}/state", f"{base}/checkpoint", FILES_PER_BATCH)


def upsert_latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = clean_dataset(spark, data_dir).run_dir
    base = f"{run_dir}/streams/latest_inventory"
    return upsert(spark, f"{run_dir}/clean/inventory", f"{base}/target", f"{base}/checkpoint", FILES_PER_BATCH)
