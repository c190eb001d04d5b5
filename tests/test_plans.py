"""Physical plans have the shape the jobs are designed for."""

import pytest
from pyspark.sql import functions as F

from souqflow.functions.timestamps import parse_timestamp
from souqflow.operators import cleaning
from souqflow.plans import analytics_jobs as aj
from souqflow.plans.workspace import stage
from souqflow.sources.raw import read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [aj.business_kpis, aj.kpi_cube, aj.channel_kpis, aj.customer_kpis, aj.monthly_business_kpis,
      aj.category_channel_pivot],
)
def test_batch_jobs_have_no_python(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = aj.daily_revenue(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(payment_status), EqualTo(payment_status,Paid)" in plan
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("customer_id" not in line for line in read_schemas)


def test_first_copy_choice_is_an_aggregation_not_a_window(spark, small_dir):
    rows = cleaning.annotate_sales_rows(read_raw(spark, small_dir, "sales"))
    plan = plan_of(rows)
    assert "Window" not in plan
    assert "HashAggregate" in plan
    # the timestamp parse is evaluated once per branch, not copied into filters
    assert plan.count("split(") <= 2


def test_kpis_read_few_columns_of_the_star_table(spark, small_dir):
    plan = plan_of(aj.business_kpis(spark, small_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "customer_id" not in line and "brand" not in line
    assert "EqualTo(payment_status,Paid)" in plan


def test_timestamp_parse_is_short_enough_to_be_compiled(spark):
    assert str(parse_timestamp(F.col("text"))).count("make_timestamp") == 2


def test_a_run_writes_no_column_that_others_give(spark, odd_dataset):
    """Order keys and products of columns are worked out when rows are read."""
    written = lambda name: spark.read.parquet(f"{odd_dataset.run_dir}/{name}").columns
    assert not {"_k1", "_k2"} & set(written("work/parsed_sales"))
    assert not {"revenue", "cogs", "gross_margin"} & set(written("enriched/sales"))
    lines = odd_dataset.enriched.filter("qty is not null and selling_price_aed is not null")
    assert lines.count() and lines.filter("revenue is null or revenue != selling_price_aed * qty").count() == 0


def test_written_tables_are_compressed_well(spark, tmp_path):
    written = stage(spark.range(10), str(tmp_path / "numbers")).inputFiles()
    assert written and all(name.endswith(".zstd.parquet") for name in written)
