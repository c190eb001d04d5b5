"""Hot keys: one order id holding a third of all rows, and many null ids."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from souqflow.operators import cleaning
from souqflow.sources.raw import read_raw


def test_hot_order_id_and_null_ids(spark, tmp_path):
    # Made-up order lines: rows 0-2 of the hot id have unusable times, so the
    # first usable copy (row 3) must win; every null-id row is kept.
    n = 300
    order_ids, times, products = [], [], []
    for i in range(n):
        if i % 3 == 0:
            order_ids.append("ORD-HOT")
        elif i % 7 == 1:
            order_ids.append(None)
        else:
            order_ids.append(f"ORD-{i:05d}")
        times.append("not_a_time" if i in (0, 3 * 1) else "2024-05-01 10:00:00")
        products.append(None if i == 6 else "P1")
    times[3] = "NaT"
    table = pa.table(
        {
            "order_id": order_ids,
            "order_time": times,
            "product_id": products,
            "store_id": ["S1"] * n,
            "customer_id": ["C1"] * n,
            "qty": pa.array([1] * n, pa.int32()),
            "selling_price_aed": [10.0] * n,
            "discount_pct": [0.0] * n,
            "payment_status": ["Paid"] * n,
            "return_flag": [False] * n,
        }
    )
    pq.write_table(table, str(tmp_path / "sales_raw.parquet"))
    rows = cleaning.annotate_sales_rows(read_raw(spark, str(tmp_path), "sales")).collect()
    hot = [r for r in rows if r.order_id == "ORD-HOT"]
    kept = [r for r in hot if r._drop is None or r._drop == "MISSING_PRODUCT_ID"]
    # Rows 0 and 3 have bad times; row 6 is the first usable copy but has no product.
    assert [r._row for r in kept] == [6]
    assert kept[0]._drop == "MISSING_PRODUCT_ID"
    dups = [r for r in hot if r._drop == "DUPLICATE_ORDER"]
    assert len(dups) == len(hot) - 3 and all(r.kept_row_number == 6 for r in dups)
    assert all(r.group_size == len(hot) - 2 for r in dups)
    nulls = [r for r in rows if r.order_id is None]
    assert nulls and all(r._drop is None for r in nulls)


def test_skew_handling_is_on(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
