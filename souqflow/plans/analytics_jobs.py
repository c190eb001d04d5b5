"""KPI and report jobs over the clean tables: each takes (spark, data_dir)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqflow.config import DEFAULT_DATE_END, DEFAULT_DATE_START
from souqflow.functions.formatting import format_money_short, format_percent
from souqflow.operators import approx, audit, cubes, kpis, reports, stock_history
from souqflow.operators.model import (
    broadcast_if_small,
    NO_FILTERS,
    Filters,
    attach_segment,
    enrich_inventory,
    enrich_sales,
    latest_inventory,
    line_metrics,
    paid_orders,
)
from souqflow.operators.promo import baseline_demand
from souqflow.plans.dataset import CleanDataset, clean_dataset
from souqflow.schemas import ENRICHED_COLUMNS
from souqflow.sources.raw import read_raw


def enriched(ds: CleanDataset) -> DataFrame:
    """Clean order lines joined to products and stores, with `_row` (written
    once per cleaning run, so KPI jobs do not repeat the joins)."""
    if ds.enriched is not None:
        return ds.enriched
    return enrich_sales(ds.clean["sales"], ds.clean["products"], ds.clean["stores"])


# What the enriched order lines are made of.
ORDER_LINE_TABLES = ("products", "sales", "stores")


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(clean_dataset(spark, data_dir, tables=ORDER_LINE_TABLES))


# --------------------------------------------------------------------------- model


def enrich_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).select(*ENRICHED_COLUMNS)


def dimension_filter(spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return filters.apply(_enriched(spark, data_dir)).select(*ENRICHED_COLUMNS)


def date_range_filter(
    spark: SparkSession,
    data_dir: str,
    date_start: str | None = DEFAULT_DATE_START,
    date_end: str | None = DEFAULT_DATE_END,
    end_inclusive: bool = False,
) -> DataFrame:
    f = Filters(date_start=date_start, date_end=date_end, end_inclusive=end_inclusive)
    return f.apply(_enriched(spark, data_dir)).select(*ENRICHED_COLUMNS)


def paid_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return paid_orders(_enriched(spark, data_dir)).select(*ENRICHED_COLUMNS)


def line_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = clean_dataset(spark, data_dir, tables=ORDER_LINE_TABLES)
    costs = ds.clean["products"].select("product_id", "unit_cost_aed")
    rows = ds.clean["sales"].join(costs, "product_id", "left")
    return line_metrics(rows).select("order_id", "revenue", "cogs", "gross_margin")


def attach_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = clean_dataset(spark, data_dir)
    return attach_segment(enriched(ds), ds.clean["customers"]).select(
        "order_id", "customer_id", "customer_segment"
    )


def latest_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_inventory(clean_dataset(spark, data_dir).clean["inventory"])


def enrich_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = clean_dataset(spark, data_dir)
    return enrich_inventory(latest_inventory(ds.clean["inventory"]), ds.clean["products"], ds.clean["stores"])


# --------------------------------------------------------------------------- KPI families


def business_kpis(spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return kpis.business_kpis(filters.apply(_enriched(spark, data_dir)))


def revenue_growth(spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return kpis.revenue_growth(filters.apply(_enriched(spark, data_dir)))


def inventory_kpis(spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS) -> DataFrame:
    inv = clean_dataset(spark, data_dir).clean["inventory"]
    return kpis.inventory_kpis(filters.apply_inventory(inv))


def inventory_turnover(spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS) -> DataFrame:
    ds = clean_dataset(spark, data_dir)
    return kpis.inventory_turnover(filters.apply(enriched(ds)), filters.apply_inventory(ds.clean["inventory"]))


def channel_kpis(spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return kpis.channel_kpis(filters.apply(_enriched(spark, data_dir)))


def customer_kpis(spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return kpis.customer_kpis(filters.apply(_enriched(spark, data_dir)))


def segment_breakdown(spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS) -> DataFrame:
    ds = clean_dataset(spark, data_dir)
    return kpis.segment_breakdown(filters.apply(enriched(ds)), ds.clean["customers"])


def promotion_kpis(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS, promo_budget: float | None = None
) -> DataFrame:
    return kpis.promotion_kpis(filters.apply(_enriched(spark, data_dir)), promo_budget)


def data_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = clean_dataset(spark, data_dir)
    return kpis.data_quality_kpis(enriched(ds), ds.issues)


def margin_by_city_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.margin_by_city_channel(_enriched(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_cube(_enriched(spark, data_dir))


def monthly_business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_business_kpis(_enriched(spark, data_dir))


def kpi_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily running totals, from which the finance KPIs of any date range and filter follow by subtraction."""
    return cubes.kpi_running_totals(_enriched(spark, data_dir))


def customer_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact customer KPIs for every choice of city, channel, category and brand."""
    return cubes.customer_kpi_cube(_enriched(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers won in a month order again in later months."""
    return cubes.customer_retention(clean_dataset(spark, data_dir).clean["sales"])


def kpis_raw_vs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business KPIs of the raw tables (no repair at all) beside those of the
    clean tables."""
    clean = kpis.business_kpis(_enriched(spark, data_dir))
    sales = read_raw(spark, data_dir, "sales")
    products = read_raw(spark, data_dir, "products", with_row=False).select(
        "product_id", "category", "unit_cost_aed"
    )
    stores = read_raw(spark, data_dir, "stores", with_row=False).select("store_id", "city", "channel")
    raw = sales.join(products, "product_id", "left").join(stores, "store_id", "left")
    raw = raw.withColumns(
        {
            "revenue": F.col("selling_price_aed") * F.col("qty"),
            "cogs": F.col("unit_cost_aed") * F.col("qty"),
        }
    )
    raw_kpis = kpis.business_kpis(raw)
    return clean.select(F.lit("clean").alias("mode"), "*").unionByName(
        raw_kpis.select(F.lit("raw").alias("mode"), "*")
    )


def _one_row_long(df: DataFrame, family: str) -> DataFrame:
    cols = [c for c in df.columns]
    typed = df.select(
        *[
            (F.col(c).cast("int") if dict(df.dtypes)[c] == "boolean" else F.col(c)).cast("double").alias(c)
            for c in cols
        ]
    )
    return typed.unpivot([], cols, "metric", "value").select(
        F.lit(family).alias("family"),
        "metric",
        F.lit(None).cast("string").alias("member"),
        "value",
        F.lit(None).cast("string").alias("value_text"),
    )


def _member_rows(df: DataFrame, family: str, metric: str, member: str, value: str) -> DataFrame:
    return df.select(
        F.lit(family).alias("family"),
        F.lit(metric).alias("metric"),
        F.col(member).cast("string").alias("member"),
        F.col(value).cast("double").alias("value"),
        F.lit(None).cast("string").alias("value_text"),
    )


def _channel_rows(channels: DataFrame) -> DataFrame:
    """All channel figures from one pass over the order lines: the few channels
    are gathered into one row and laid out from there."""

    def figure(metric: str, member=None, value=None, text=None):
        return F.struct(
            F.lit(metric).alias("metric"),
            F.lit(member).cast("string").alias("member"),
            F.lit(value).cast("double").alias("value"),
            F.lit(text).cast("string").alias("value_text"),
        )

    metrics = ("revenue", "share_pct", "orders", "aov")
    each = F.flatten(F.transform("listed", lambda c: F.array(*[figure(m, c["channel"], c[m]) for m in metrics])))
    best = F.get(F.filter("listed", lambda c: c["is_best"]), F.lit(0))["channel"]
    summary = F.array(
        figure("total_channels", value=F.size("listed")),
        figure("best_performing_channel", text=F.coalesce(best, F.lit("N/A"))),
    )
    listed = channels.agg(F.array_agg(F.struct("*")).alias("listed"))
    return listed.select(F.lit("channel").alias("family"), F.inline(F.concat(each, summary)))


def _issue_rows(issues: DataFrame) -> DataFrame:
    """Issue counts by type and by department, from one pass over the log."""
    members = F.array(
        *[
            F.struct(F.lit(metric).alias("metric"), F.col(column).alias("member"))
            for metric, column in (("issues_by_type", "issue_type"), ("issues_by_department", "department"))
        ]
    )
    counts = issues.select(F.inline(members)).filter("member is not null").groupBy("metric", "member").count()
    return counts.select(
        F.lit("data_quality").alias("family"),
        "metric",
        "member",
        F.col("count").cast("double").alias("value"),
        F.lit(None).cast("string").alias("value_text"),
    )


def kpi_dashboard(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS, promo_budget: float | None = None
) -> DataFrame:
    """All six KPI families of one filter set as (family, metric, member, value, value_text)."""
    return _dashboard(clean_dataset(spark, data_dir), filters, promo_budget)


def _dashboard(ds: CleanDataset, filters: Filters, promo_budget: float | None) -> DataFrame:
    en = enriched(ds)
    rows = filters.apply(en)
    inv = filters.apply_inventory(ds.clean["inventory"])
    stock = kpis.inventory_kpis(inv)
    turnover = kpis.inventory_turnover(rows, inv, stock).select("inventory_turnover")
    frames = [
        _one_row_long(kpis.business_kpis(rows), "business"),
        _one_row_long(stock.crossJoin(turnover), "inventory"),
        _one_row_long(kpis.customer_kpis(rows), "customer"),
        _one_row_long(kpis.promotion_kpis(rows, promo_budget), "promotion"),
        _one_row_long(kpis.data_quality_kpis(en, ds.issues), "data_quality"),
        _channel_rows(kpis.channel_kpis(rows)),
        _issue_rows(ds.issues),
    ]
    segments = kpis.segment_breakdown(rows, ds.clean["customers"])
    frames.append(_member_rows(segments, "customer", "segment_customers", "customer_segment", "customers"))
    return reduce(DataFrame.unionByName, frames)


# Scorecard metrics per view with their grading: (family, metric, kind, good, warning).
SCORECARD = {
    "manager": [
        ("inventory", "stockout_rate", "below", 5.0, 10.0),
        ("data_quality", "return_rate", "below", 5.0, 8.0),
        ("data_quality", "payment_failure_rate", "below", 3.0, 5.0),
        ("inventory", "low_stock_items", None, None, None),
        ("inventory", "total_stock_units", None, None, None),
        ("inventory", "avg_stock_per_sku", None, None, None),
        ("inventory", "inventory_turnover", None, None, None),
        ("data_quality", "total_data_issues", None, None, None),
    ],
    "executive": [
        ("business", "net_revenue", None, None, None),
        ("business", "gross_margin_pct", "at_least", 25.0, 20.0),
        ("business", "avg_order_value", None, None, None),
        ("business", "revenue_growth_pct", "positive", None, None),
        ("business", "total_orders", None, None, None),
        ("business", "avg_discount_pct", None, None, None),
        ("promotion", "promo_roi", None, None, None),
        ("promotion", "budget_utilization_pct", "at_most", 100.0, None),
    ],
}


def kpi_scorecard(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS, promo_budget: float | None = None
) -> DataFrame:
    """Manager and executive cards, each graded good, warning or danger."""
    return scorecard(spark, clean_dataset(spark, data_dir), filters, promo_budget)


def scorecard(
    spark: SparkSession, ds: CleanDataset, filters: Filters = NO_FILTERS, promo_budget: float | None = None
) -> DataFrame:
    """The cards of one cleaning run (see kpi_scorecard)."""
    dash = _dashboard(ds, filters, promo_budget).filter(F.col("member").isNull())
    spec_rows = [
        (view, i, *card)
        for view, items in SCORECARD.items()
        for i, card in enumerate(items)
    ]
    spec = spark.createDataFrame(
        spec_rows, "view string, pos int, family string, metric string, kind string, good double, warn double"
    )
    v = F.col("value")
    status = (
        F.when(F.col("kind").isNull(), F.lit(None).cast("string"))
        .when(
            F.col("kind") == "below",
            F.when(v < F.col("good"), "good").when(v < F.col("warn"), "warning").otherwise("danger"),
        )
        .when(
            F.col("kind") == "at_least",
            F.when(v >= F.col("good"), "good").when(v >= F.col("warn"), "warning").otherwise("danger"),
        )
        .when(F.col("kind") == "positive", F.when(v > 0, "good").otherwise("danger"))
        .when(F.col("kind") == "at_most", F.when(v <= F.col("good"), "good").otherwise("danger"))
    )
    return (
        spec.join(dash.select("family", "metric", "value"), ["family", "metric"], "left")
        .select("view", "metric", "value", status.alias("status"), "pos")
        .orderBy("view", "pos")
        .drop("pos")
    )


# --------------------------------------------------------------------------- reports


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = clean_dataset(spark, data_dir)
    return reports.filter_options(ds.clean["stores"], ds.clean["products"])


def channel_bcg_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_bcg_matrix(_enriched(spark, data_dir))


def revenue_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_hierarchy(_enriched(spark, data_dir))


def category_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_channel_pivot(_enriched(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_revenue(clean_dataset(spark, data_dir).clean["sales"])


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_moving_average(daily_revenue(spark, data_dir))


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_margin(_enriched(spark, data_dir))


def stock_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = clean_dataset(spark, data_dir)
    return reports.stock_risk_distribution(latest_inventory(ds.clean["inventory"]), ds.clean["stores"])


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_city(_enriched(spark, data_dir))


def revenue_share_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_share_by_channel(_enriched(spark, data_dir))


def raw_clean_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = clean_dataset(spark, data_dir)
    return reports.raw_clean_comparison(read_raw(spark, data_dir, "sales"), ds.clean["sales"])


def lowest_stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lowest_stock_coverage(enrich_inventory_job(spark, data_dir))


def top_issue_counts(spark: SparkSession, data_dir: str, table: str | None = None, k: int = 10) -> DataFrame:
    return audit.top_issue_counts(clean_dataset(spark, data_dir).issues, table, k)


def issue_actions_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.issue_actions_by_table(clean_dataset(spark, data_dir).issues)


def department_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.department_issues(clean_dataset(spark, data_dir).issues)


def issue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.issue_pareto(clean_dataset(spark, data_dir).issues)


def format_money_short_job(spark: SparkSession, data_dir: str) -> DataFrame:
    camp = read_raw(spark, data_dir, "campaigns", with_row=False)
    return camp.select("campaign_id", "promo_budget_aed", format_money_short(F.col("promo_budget_aed")).alias("label"))


def format_percent_job(spark: SparkSession, data_dir: str, signed: bool = False) -> DataFrame:
    camp = read_raw(spark, data_dir, "campaigns", with_row=False)
    return camp.select("campaign_id", "discount_pct", format_percent(F.col("discount_pct"), signed).alias("label"))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unique_customers(_enriched(spark, data_dir))


def approx_store_discount_median(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir).annotated["sales"]
    survivors = ann.filter(F.col("_drop").isNull()).select(
        "store_id", F.col("raw_discount_pct").alias("discount_pct")
    )
    return approx.approx_store_discount_median(survivors)


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables stating what the picker and label jobs return.


def _money_label_sql(x: str) -> str:
    a = f"abs({x})"
    return (
        f"CASE WHEN {x} IS NULL OR isnan({x}) OR {x} = 0 THEN 'AED 0' ELSE "
        f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || 'AED ' || "
        f"CASE WHEN {a} >= 1e9 THEN printf('%.1f', {a} / 1e9) || 'B' "
        f"WHEN {a} >= 1e6 THEN printf('%.1f', {a} / 1e6) || 'M' "
        f"WHEN {a} >= 1e3 THEN printf('%.1f', {a} / 1e3) || 'K' "
        f"ELSE printf('%.0f', {a}) END END"
    )


def _filter_options_sql() -> str:
    from souqflow.plans.cleaning_jobs import category_sql, city_sql

    city, _ = city_sql("city")
    cat, _ = category_sql("category")
    return f"""
WITH s AS (
    SELECT {city} AS city,
        CASE WHEN channel IN ('App', 'Web', 'Marketplace') THEN channel ELSE 'App' END AS channel
    FROM stores_raw
), p AS (SELECT {cat} AS category, brand FROM products_raw),
d AS (
    SELECT DISTINCT 'city' AS dimension, city AS value FROM s
    UNION ALL SELECT DISTINCT 'channel', channel FROM s
    UNION ALL SELECT DISTINCT 'category', category FROM p
    UNION ALL SELECT DISTINCT 'brand', brand FROM p WHERE brand IS NOT NULL
), r AS (
    SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY value) AS position FROM d
)
SELECT dimension, CAST(position AS INTEGER) AS position, value FROM r WHERE dimension <> 'brand' OR position <= 20
UNION ALL
SELECT dimension, CAST(0 AS INTEGER), 'All' FROM (VALUES ('city'), ('channel'), ('category'), ('brand')) AS t(dimension)
"""


FILTER_OPTIONS_SQL = _filter_options_sql()
FORMAT_MONEY_SHORT_SQL = (
    f"SELECT campaign_id, promo_budget_aed, {_money_label_sql('promo_budget_aed')} AS label FROM campaigns_raw"
)
FORMAT_PERCENT_SQL = (
    "SELECT campaign_id, discount_pct, CASE WHEN discount_pct IS NULL OR isnan(discount_pct) THEN '0%' "
    "ELSE printf('%.1f', discount_pct) || '%' END AS label FROM campaigns_raw"
)


def stock_reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product and store at or below its reorder point, with lead time
    and the days its stock lasts at the usual demand (null without demand)."""
    clean = clean_dataset(spark, data_dir).clean
    low = latest_inventory(clean["inventory"]).filter("stock_on_hand <= reorder_point")
    demand = F.col("baseline_daily_demand")
    return (
        low.join(baseline_demand(clean["sales"]), ["product_id", "store_id"], "left")
        .join(broadcast_if_small(clean["stores"].select("store_id", "city", "channel")), "store_id", "left")
        .join(broadcast_if_small(clean["products"].select("product_id", "category")), "product_id", "left")
        .select(
            "product_id", "store_id", "city", "channel", "category", "stock_on_hand", "reorder_point", "lead_time_days",
            demand, F.when(demand > 0, F.col("stock_on_hand") / demand).alias("days_of_cover"),
        )
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each product ran out in a store, for how long, and whether it still is out."""
    return stock_history.stockout_episodes(clean_dataset(spark, data_dir).clean["inventory"])


def stock_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock last reported before each paid order, and orders that sold more than was there."""
    clean = clean_dataset(spark, data_dir).clean
    return stock_history.stock_at_order(clean["sales"], clean["inventory"])


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that clean sales or stock rows use but no clean master table holds."""
    ds = clean_dataset(spark, data_dir)
    parts = [
        audit.unmatched_references(ds.clean[source], column, source, ds.clean[master], ds.annotated[master], source == "sales")
        for source, column, master in (
            ("sales", "product_id", "products"),
            ("sales", "store_id", "stores"),
            ("sales", "customer_id", "customers"),
            ("inventory", "product_id", "products"),
            ("inventory", "store_id", "stores"),
        )
    ]
    return reduce(DataFrame.unionByName, parts)
