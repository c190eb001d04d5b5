"""Sources, sinks, published runs and fault injection."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from souqflow.operators import cleaning
from souqflow.operators.faults import FaultRates, inject_faults
from souqflow.plans import cleaning_jobs as cj
from souqflow.plans.dataset import clean_dataset, cleaning_report, dataset_root
from souqflow.schemas import CLEAN_COLUMNS
from souqflow.sources.custom import MissingProductsError, ingest_custom_tables, kind_of, table_name_of
from souqflow.sources.raw import MissingColumnsError, read_raw


def test_resume_reuses_the_published_run(spark, small_dir):
    first = clean_dataset(spark, small_dir)
    again = clean_dataset(spark, small_dir)
    assert again.run_dir == first.run_dir
    fresh = clean_dataset(spark, small_dir, reuse=False)
    assert fresh.run_dir != first.run_dir
    # A later full run never replaces the published one, and both agree.
    assert clean_dataset(spark, small_dir).run_dir == first.run_dir
    a = sorted(map(tuple, cleaning_report(first).collect()))
    b = sorted(map(tuple, cleaning_report(fresh).collect()))
    assert a == b


def test_unpublished_run_is_ignored(spark, odd_dir, tmp_path):
    src = tmp_path / "raw"
    shutil.copytree(odd_dir, src)
    root = dataset_root(spark, str(src))
    # A stopped run, made up for the test: tables written, no completion marker.
    os.makedirs(f"{root}/runs/stopped/clean/sales")
    pq.write_table(pa.table({"order_id": ["made-up"]}), f"{root}/runs/stopped/clean/sales/part-0.parquet")
    ds = clean_dataset(spark, str(src))
    assert "stopped" not in ds.run_dir
    assert ds.clean["sales"].filter(F.col("order_id") == "made-up").count() == 0


def test_report_laws(spark, odd_dir):
    rows = {r.table_name: r for r in cj.clean_retail_dataset(spark, odd_dir).collect()}
    assert set(rows) == {"products", "stores", "customers", "sales", "inventory", "campaigns"}
    for r in rows.values():
        assert r.removed_rows == r.original_rows - r.cleaned_rows >= 0
    for t in ("products", "stores", "campaigns"):
        assert rows[t].removed_rows == 0
    drops = cj.drop_invalid_rows(spark, odd_dir).groupBy("source_table").count().collect()
    for d in drops:
        assert rows[d.source_table].removed_rows == d["count"]


def test_missing_columns_stop_before_work(spark, tmp_path):
    pq.write_table(pa.table({"store_id": ["S1"], "city": ["Dubai"]}), str(tmp_path / "stores_raw.parquet"))
    with pytest.raises(MissingColumnsError) as err:
        read_raw(spark, str(tmp_path), "stores")
    assert err.value.missing == ["channel", "fulfillment_type"]


def test_custom_table_names_and_kinds():
    assert table_name_of("/up/Product_Sales.CSV") == "product_sales"
    assert kind_of("product_sales") == "products"
    assert table_name_of("/up/stores_raw.parquet") == "stores"
    assert kind_of("departments") == "passthrough"


def test_custom_ingest_routes_and_renames(spark, odd_dir, tmp_path):
    t = pq.read_table(f"{odd_dir}/stores_raw.parquet").rename_columns(["store_id", "town", "channel", "fulfillment_type"])
    pq.write_table(t, str(tmp_path / "Shops_clean.parquet"))
    paths = [f"{odd_dir}/products_raw.parquet", f"{odd_dir}/sales_raw.parquet", str(tmp_path / "Shops_clean.parquet"),
             f"{odd_dir}/departments.parquet"]
    report, outputs = ingest_custom_tables(spark, paths, {"shops": {"town": "city"}})
    got = {r.table_name: r for r in report.collect()}
    assert got["shops"].kind == "passthrough"
    assert got["products"].kind == "products" and got["sales"].kind == "sales"
    assert got["sales"].output_rows == clean_dataset(spark, odd_dir).clean["sales"].count()
    assert got["departments"].columns == "dept_id,dept_name,manager,region"
    with pytest.raises(MissingProductsError):
        ingest_custom_tables(spark, [f"{odd_dir}/sales_raw.parquet"])


def test_injected_faults_hit_their_rates_and_clean_back(spark, data_root, tmp_path):
    ds = clean_dataset(spark, f"{data_root}/sf0.01")
    clean = ds.clean["sales"]
    faulty = inject_faults(clean, seed=7)
    n = clean.count()
    rates = FaultRates()
    assert faulty.count() == pytest.approx(n * (1 + rates.duplicate), rel=0.2)
    nulls = faulty.filter(F.col("product_id").isNull()).count() / n
    assert abs(nulls - rates.null_product) <= 0.2 * rates.null_product + 0.001
    again = inject_faults(clean, seed=7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, faulty.collect()))
    # Write in export order and clean it again.
    out = str(tmp_path / "sales_raw.parquet")
    faulty.coalesce(1).write.parquet(out)
    raw = read_raw(spark, str(tmp_path), "sales")
    ann = cleaning.annotate_sales(cleaning.annotate_sales_rows(raw), ds.clean["products"])
    types = {r.issue_type for r in ann.select(F.inline("_issues")).select("issue_type").distinct().collect()}
    assert {"INVALID_TIMESTAMP", "WRONG_YEAR", "MISSING_PRODUCT_ID", "MISSING_DISCOUNT", "OUTLIER_HIGH",
            "OUTLIER_PRICE", "INVALID_PAYMENT_STATUS", "DUPLICATE_ORDER"} <= types
    recleaned = cleaning.clean_rows(ann, CLEAN_COLUMNS["sales"]).drop("_row")
    cols = CLEAN_COLUMNS["sales"]
    restored = recleaned.join(clean.select(*cols), cols, "inner").count()
    untouched = faulty.join(
        clean.select(*[F.col(c) for c in cols if c != "order_time"]),
        [c for c in cols if c != "order_time"], "left_semi",
    ).count()
    assert restored >= 0.9 * n and restored >= untouched * 0.95


def test_a_job_cleans_only_the_tables_that_it_reads(spark, odd_dir, odd_dataset, tmp_path):
    shutil.copytree(odd_dir, tmp_path / "raw")
    src = str(tmp_path / "raw")
    ds = clean_dataset(spark, src, tables=["products"])
    assert list(ds.clean) == ["products"] and not os.path.exists(f"{ds.run_dir}/clean/sales")
    lines = clean_dataset(spark, src, tables=["products", "sales"])
    for table in ("products", "sales"):
        for got, whole in ((lines.clean, odd_dataset.clean), (lines.annotated, odd_dataset.annotated)):
            assert sorted(map(repr, got[table].collect())) == sorted(map(repr, whole[table].collect()))
    # A run of all tables serves every job.
    whole = clean_dataset(spark, src)
    assert clean_dataset(spark, src, tables=["products"]).run_dir == whole.run_dir


def test_a_run_does_not_write_its_widest_table_twice(spark, odd_dataset):
    assert not os.path.exists(f"{odd_dataset.run_dir}/annotated/sales")
    written = spark.read.parquet(f"{odd_dataset.run_dir}/work/parsed_sales").columns
    assert not {"ot_repaired", "ot_parse_issue", "ot_year_issue"} & set(written)
