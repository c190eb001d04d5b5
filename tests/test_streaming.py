"""Streaming jobs give the batch results for any batching and survive reruns."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from souqflow.streaming.inventory import upsert_latest_inventory
from souqflow.streaming.sales import _partition_steps, stream_daily_revenue, stream_sales_dedupe
from souqflow.operators import reports
from souqflow.operators.model import latest_inventory
from souqflow.schemas import CLEAN_COLUMNS, RAW_SCHEMAS


def _split(src: str, out_dir: str, parts: int) -> str:
    """Copy a table into `parts` files whose names keep the export order."""
    table = pq.read_table(src)
    os.makedirs(out_dir, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{out_dir}/part-{i:03d}.parquet")
    return out_dir


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_dedupe_stream_matches_batch_steps(spark, odd_dir, odd_dataset, tmp_path):
    src = _split(f"{odd_dir}/sales_raw.parquet", str(tmp_path / "in"), 5)
    out = stream_sales_dedupe(spark, src, str(tmp_path / "sink"), str(tmp_path / "cp"), files_per_batch=2)
    ann = odd_dataset.annotated["sales"].filter(F.col("_drop").isNull())
    expected = ann.select(
        "order_id", "order_time", "product_id", "store_id", "customer_id", F.col("raw_qty").alias("qty"),
        F.col("raw_selling_price").alias("selling_price_aed"), F.col("raw_discount_pct").alias("discount_pct"),
        F.col("raw_payment_status").alias("payment_status"), "return_flag",
    )
    cols = CLEAN_COLUMNS["sales"]
    assert _rows(out, cols) == _rows(expected, cols)
    again = stream_sales_dedupe(spark, src, str(tmp_path / "sink"), str(tmp_path / "cp"), files_per_batch=2)
    assert again.count() == out.count()


def test_dedupe_stream_keeps_the_first_copy_when_files_arrive_in_reverse(spark, tmp_path):
    files = [  # order, product, quantity
        [("A", None, 1), ("B", "P1", 1), (None, "P1", 7)],
        [("A", "P2", 2), ("B", "P2", 2), (None, "P1", 7)],
        [("A", "P3", 3), ("B", None, 3), ("C", "P3", 3)],
    ]
    source, schema = tmp_path / "in", RAW_SCHEMAS["sales"]
    source.mkdir()
    for i, lines in enumerate(files):
        rows = [{"order_id": o, "product_id": p, "qty": q, "order_time": "2024-03-05 10:00:00"} for o, p, q in lines]
        table = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).toArrow()
        pq.write_table(table, source / f"part-{i}.parquet")
        os.utime(source / f"part-{i}.parquet", (1_700_000_000 - 60 * i,) * 2)
    for batch in (1, 2, None):
        out = stream_sales_dedupe(spark, str(source), str(tmp_path / f"sink{batch}"), str(tmp_path / f"cp{batch}"), batch)
        found = sorted((r.order_id or "", r.product_id, r.qty) for r in out.collect())
        assert found == [("", "P1", 7), ("", "P1", 7), ("B", "P1", 1), ("C", "P3", 3)]


def test_daily_revenue_stream_matches_batch(spark, odd_dataset, tmp_path):
    clean = odd_dataset.clean["sales"]
    src = str(tmp_path / "clean_sales")
    clean.repartition(4).write.parquet(src)
    got = stream_daily_revenue(spark, src, str(tmp_path / "state"), str(tmp_path / "cp"), files_per_batch=1)
    want = reports.daily_revenue(clean, None, None)
    assert _rows(got, ["date", "units", "orders"]) == _rows(want, ["date", "units", "orders"])
    g = {r.date: r.revenue for r in got.collect()}
    for r in want.collect():
        assert g[r.date] == pytest.approx(r.revenue)


def test_upsert_matches_latest_inventory(spark, odd_dataset, tmp_path):
    inv = odd_dataset.clean["inventory"]
    src = str(tmp_path / "clean_inventory")
    inv.orderBy("_row").coalesce(1).write.parquet(src)
    got = upsert_latest_inventory(spark, src, str(tmp_path / "target"), str(tmp_path / "cp"))
    cols = ["product_id", "store_id", "latest_date", "stock_on_hand", "reorder_point", "lead_time_days"]
    assert _rows(got, cols) == _rows(latest_inventory(inv), cols)


def test_dedupe_stream_over_one_file(spark, odd_dir, odd_dataset, tmp_path):
    out = stream_sales_dedupe(spark, f"{odd_dir}/sales_raw.parquet", str(tmp_path / "sink"), str(tmp_path / "cp"))
    ann = odd_dataset.annotated["sales"].filter(F.col("_drop").isNull())
    assert sorted(r.order_id or "" for r in out.select("order_id").collect()) == sorted(
        r.order_id or "" for r in ann.select("order_id").collect()
    )
    assert out.agg(F.sum("qty")).first()[0] == ann.agg(F.sum("raw_qty")).first()[0]


def test_repeated_orders_are_combined_in_bounded_runs():
    """A worker returns rows before it has taken in its whole partition. The orders are made up."""
    taken = []

    def frames():
        for i in range(10):
            taken.append(i)
            yield pd.DataFrame({"order_id": [f"o{k % 7}" for k in range(50)], "_file": "f", "_idx": range(i * 50, i * 50 + 50), "_valid": True, "payload": "{}"})

    runs = _partition_steps()[0](frames(), 100)
    assert len(next(runs)) == 7 and taken == [0, 1]
    assert [len(r) for r in runs] == [7] * 4
