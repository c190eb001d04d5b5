"""Runs survive a stop, streams take any order, cards and new reports hold."""

import shutil

import pytest
from pyspark.sql import functions as F

from souqflow.functions.timestamps import parse_padded, parse_timestamp, with_parsed_timestamp
from souqflow.operators.model import latest_inventory
from souqflow.plans import analytics_jobs, cleaning_jobs, dataset, stream_jobs
from souqflow.sources.raw import MissingColumnsError, read_all_raw
from souqflow.streaming.inventory import upsert_latest_inventory


def test_a_half_written_marker_does_not_block_later_runs(spark, small_dir, tmp_path, monkeypatch):
    spark.conf.set("souqflow.workspace", f"restart-{tmp_path.name}")
    monkeypatch.setattr(dataset, "_OPENED", {})
    root = dataset.dataset_root(spark, small_dir)
    spark.range(1).write.parquet(f"{root}/complete/stopped/_temporary/0")
    first = dataset.clean_dataset(spark, small_dir)
    dataset._OPENED.clear()  # as in a new process
    second = dataset.clean_dataset(spark, small_dir)
    assert second.reused and second.run_dir == first.run_dir

    # A fresh run leaves the streams over the published one as they were.
    for job in (stream_jobs.stream_daily_revenue, stream_jobs.upsert_latest_inventory):
        rows = sorted(map(str, job(spark, small_dir).collect()))
        dataset._OPENED.clear()
        dataset.clean_dataset(spark, small_dir, reuse=False)
        assert sorted(map(str, job(spark, small_dir).collect())) == rows


def test_upsert_takes_repeats_of_a_date_in_any_order(spark, tmp_path):
    """Made-up snapshots: several for the same date, written out of order."""
    rows = spark.range(3000).select(
        F.timestamp_seconds(F.lit(1_700_000_000) + (F.col("id") % 3) * 86400).cast("timestamp_ntz").alias("snapshot_date"),
        F.concat(F.lit("P"), (F.col("id") % 40).cast("string")).alias("product_id"),
        F.lit("S1").alias("store_id"),
        F.when(F.col("id") % 7 > 0, F.col("id").cast("int")).alias("stock_on_hand"),
        F.col("id").cast("int").alias("reorder_point"),
        F.lit(3).alias("lead_time_days"),
        F.col("id").alias("_row"),
    )
    rows.orderBy(F.rand(5)).repartition(6).write.parquet(str(tmp_path / "in"))
    for per_batch in (None, 2):
        folder = tmp_path / f"per-{per_batch}"
        got = upsert_latest_inventory(spark, str(tmp_path / "in"), f"{folder}/t", f"{folder}/c", per_batch)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, latest_inventory(rows).select(*got.columns).collect()))


def test_scorecard_has_one_row_per_card(spark, small_dir):
    cards = analytics_jobs.kpi_scorecard(spark, small_dir).collect()
    assert len(cards) == len({(c.view, c.metric) for c in cards}) == 16
    value = {c.metric: c.value for c in cards}
    status = {c.metric: c.status for c in cards}
    assert all(v is not None for v in value.values())
    grade = lambda v, good, warning: "good" if v < good else "warning" if v < warning else "danger"
    assert status["stockout_rate"] == grade(value["stockout_rate"], 5, 10)
    assert status["return_rate"] == grade(value["return_rate"], 5, 8)
    assert status["payment_failure_rate"] == grade(value["payment_failure_rate"], 3, 5)
    margin = value["gross_margin_pct"]
    assert status["gross_margin_pct"] == ("good" if margin >= 25 else "warning" if margin >= 20 else "danger")
    assert status["net_revenue"] is None


def test_year_zero_is_no_date(spark):
    rows = spark.createDataFrame([("0000-05-05",), ("0001-05-05",)], "t string")
    parsed = [r.p_parsed for r in with_parsed_timestamp(rows, "t", "p").collect()]
    assert parsed[0] is None and parsed[1] is not None


def test_padded_dates_read_as_the_layouts_say(spark):
    days = ["2024-02-29", "2023/02/29", "13/01/2024", "01/13/2024", "31/12/0000", "0000-01-01", "2024-1-05", "05-01-2024"]
    times = ["", " 10:11", " 10:11:12", " 24:00:00", " 10:11:60", " 1:02:03", "T10:11:12", " "]
    rows = spark.createDataFrame([(f"{d}{t}",) for d in days for t in times], "t string")
    found = with_parsed_timestamp(rows, "t", "p").select(
        "t", "p_parsed", parse_padded(F.col("t")).alias("padded"), parse_timestamp(F.col("t")).alias("slow")
    ).collect()
    assert all(r.p_parsed == r.slow and r.padded in (None, r.slow) for r in found)
    assert sum(r.padded is not None for r in found) == 4


def test_quantity_bounds_are_parameters(spark, small_dir):
    rows = cleaning_jobs.cap_qty_outliers(spark, small_dir, 2, 3).filter("raw_qty is not null").collect()
    for r in rows:
        assert r.qty == min(3, max(2, r.raw_qty))
        assert r.issue_type == ("OUTLIER_LOW" if r.raw_qty < 2 else "OUTLIER_HIGH" if r.raw_qty > 3 else None)


def test_all_columns_are_checked_before_any_job(spark, small_dir, tmp_path):
    for t in ("products", "customers", "sales", "inventory", "campaigns"):
        shutil.copy(f"{small_dir}/{t}_raw.parquet", tmp_path)
    spark.read.parquet(f"{small_dir}/stores_raw.parquet").drop("city").write.parquet(str(tmp_path / "stores_raw.parquet"))
    with pytest.raises(MissingColumnsError):
        read_all_raw(spark, str(tmp_path))


def test_reorder_plan_and_unmatched_ids(spark, odd_dir):
    plan = analytics_jobs.stock_reorder_plan(spark, odd_dir)
    assert plan.count() == analytics_jobs.inventory_kpis(spark, odd_dir).first().low_stock_items
    assert plan.filter("days_of_cover is not null and abs(days_of_cover * baseline_daily_demand - stock_on_hand) > 1e-6").count() == 0
    found = analytics_jobs.unmatched_references(spark, odd_dir)
    counts = {r[0]: r[1] for r in found.groupBy("source_column").agg(F.sum("row_count")).collect()}
    lines = analytics_jobs.enrich_sales_job(spark, odd_dir)
    assert counts.get("sales.product_id", 0) == lines.filter("category is null").count()
    assert counts.get("sales.store_id", 0) == lines.filter("channel is null").count()
    assert found.filter("row_count < 1 or (source_column like 'sales%') != (paid_revenue is not null)").count() == 0
