"""Refresh the manager and executive views of the dashboard together.

Every refresh writes its datasets into a folder of its own and publishes them
last, through a marker that also holds their control totals. Readers follow
the markers only, so a stopped refresh shows nothing of itself.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqflow.operators import audit, reports
from souqflow.operators.model import enrich_inventory, latest_inventory
from souqflow.plans.analytics_jobs import scorecard
from souqflow.plans.dataset import clean_dataset
from souqflow.plans.workspace import new_run_id, stage, try_read, work_root

CONTROL = "view string, dataset string, row_count bigint, total_revenue double, run_id string, run_time string"
PARALLEL_WRITES = 4


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw tables once, write all datasets of both views from that
    run, publish them and return one row of control totals per dataset."""
    ds = clean_dataset(spark, data_dir, reuse=False)
    run_id = new_run_id()
    out_dir = f"{work_root(spark)}/dashboard/runs/{run_id}"
    clean, lines = ds.clean, ds.enriched
    # What several datasets need is written once.
    latest = stage(latest_inventory(clean["inventory"]), f"{out_dir}/shared/latest_inventory")
    cards = stage(scorecard(spark, ds), f"{out_dir}/shared/kpi_scorecard")
    daily = stage(reports.daily_revenue(clean["sales"]), f"{out_dir}/shared/daily_revenue")
    datasets = {
        ("manager", "kpi_scorecard"): cards.filter("view = 'manager'"),
        ("manager", "stock_risk_distribution"): reports.stock_risk_distribution(latest, clean["stores"]),
        ("manager", "issue_pareto"): audit.issue_pareto(ds.issues),
        ("manager", "lowest_stock_coverage"): reports.lowest_stock_coverage(enrich_inventory(latest, clean["products"], clean["stores"])),
        ("manager", "department_issues"): audit.department_issues(ds.issues),
        ("executive", "kpi_scorecard"): cards.filter("view = 'executive'"),
        ("executive", "daily_revenue"): daily,
        ("executive", "revenue_moving_average"): reports.revenue_moving_average(daily),
        ("executive", "category_margin"): reports.category_margin(lines),
        ("executive", "revenue_by_city"): reports.revenue_by_city(lines),
        ("executive", "revenue_share_by_channel"): reports.revenue_share_by_channel(lines),
        ("executive", "channel_bcg_matrix"): reports.channel_bcg_matrix(lines),
        ("executive", "revenue_hierarchy"): reports.revenue_hierarchy(lines),
        ("executive", "category_channel_pivot"): reports.category_channel_pivot(lines),
    }

    def write(item: tuple[tuple[str, str], DataFrame]) -> tuple:
        (view, dataset), df = item
        written = stage(df, f"{out_dir}/{view}/{dataset}")
        revenue = F.lit(None)
        if "revenue" in written.columns:
            # The top level of a hierarchy holds everything once.
            counted = F.col("level") == 1 if "level" in written.columns else F.lit(True)
            revenue = F.coalesce(F.sum(F.when(counted, F.col("revenue"))), F.lit(0))
        return view, dataset, *written.agg(F.count(F.lit(1)), revenue.cast("double")).first(), run_id, ds.run_time

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        totals = list(pool.map(write, datasets.items()))
    marker = f"{work_root(spark)}/dashboard/published/{run_id}"
    spark.createDataFrame(totals, CONTROL).coalesce(1).write.parquet(marker)
    return spark.read.parquet(marker).select("view", "dataset", "row_count", "total_revenue")


def read_dashboard(spark: SparkSession, view: str, dataset: str) -> DataFrame | None:
    """A dataset as last published, or None before the first refresh."""
    markers = try_read(spark, f"{work_root(spark)}/dashboard/published/*", CONTROL)
    last = markers and markers.orderBy(F.desc("run_time"), "run_id").first()
    return last and spark.read.parquet(f"{work_root(spark)}/dashboard/runs/{last.run_id}/{view}/{dataset}")
