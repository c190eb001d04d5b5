"""KPI families over the enriched order lines and the latest stock.

Every KPI is a partial-then-final aggregation returning a small DataFrame;
nothing is collected to the driver. Money is summed as exact decimals and
converted to double at the end; percentages and means are rounded to 2
places, ties to even.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souqflow.config import (
    DEFAULT_PROMO_BUDGET,
    FAILURE_TARGET_PCT,
    MARGIN_TARGET_PCT,
    RETURN_TARGET_PCT,
    STOCKOUT_TARGET_PCT,
)
from souqflow.functions.numeric import round_even, safe_ratio
from souqflow.operators.model import latest_inventory
from souqflow.schemas import ENRICHED_COLUMNS

# Rows per bucket of export positions in the positional revenue split.
GROWTH_BUCKET_ROWS = 1 << 16

def _paid() -> Column:
    return F.col("payment_status") == "Paid"


def _refunded() -> Column:
    return F.col("payment_status") == "Refunded"


def _dbl(col: Column) -> Column:
    return col.cast("double")


# --------------------------------------------------------------------------- growth


def positional_growth(enriched: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Revenue growth between the first and second half of Paid rows taken in
    export order (`_row`), per group.

    With n Paid rows (n > 100), the first floor(n/2) rows form the first half.
    A global row number would pull every row into one task, so positions are
    bucketed: per-bucket counts are prefix-summed (one row per bucket), buckets
    wholly inside a half contribute their sums, and only the single bucket
    holding the split point is ranked row by row.
    """
    g = list(group_cols or [])
    ungrouped = not g
    if ungrouped:
        enriched = enriched.withColumn("_all", F.lit(1))
        g = ["_all"]
    paid = enriched.filter(_paid()).select(
        *g, "_row", "revenue", F.floor(F.col("_row") / GROWTH_BUCKET_ROWS).alias("_bucket")
    )
    buckets = paid.groupBy(*g, "_bucket").agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum("revenue").alias("_rev")
    )
    by_pos = Window.partitionBy(*g).orderBy("_bucket")
    whole = Window.partitionBy(*g)
    buckets = buckets.withColumns(
        {
            "_before": F.coalesce(
                F.sum("_cnt").over(by_pos.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "_n": F.sum("_cnt").over(whole),
        }
    ).withColumn("_half", F.floor(F.col("_n") / 2))
    split = buckets.filter(
        (F.col("_before") < F.col("_half")) & (F.col("_before") + F.col("_cnt") > F.col("_half"))
    ).select(*g, "_bucket", (F.col("_half") - F.col("_before")).alias("_take"))
    in_bucket = Window.partitionBy(*g, "_bucket").orderBy("_row")
    partial = (
        paid.join(split, [*g, "_bucket"])
        .withColumn("_rank", F.row_number().over(in_bucket))
        .filter(F.col("_rank") <= F.col("_take"))
        .groupBy(*g)
        .agg(F.sum("revenue").alias("_partial"))
    )
    totals = buckets.groupBy(*g).agg(
        F.first("_n").alias("paid_rows"),
        F.sum("_rev").alias("_total"),
        F.sum(F.when(F.col("_before") + F.col("_cnt") <= F.col("_half"), F.col("_rev"))).alias("_full"),
    )
    joined = totals.join(partial, g, "left")
    big = F.col("paid_rows") > 100
    first = F.coalesce(F.col("_full"), F.lit(0)) + F.coalesce(F.col("_partial"), F.lit(0))
    second = F.coalesce(F.col("_total"), F.lit(0)) - first
    out = joined.select(
        *g,
        F.col("paid_rows").cast("long").alias("paid_rows"),
        F.when(big, _dbl(first)).otherwise(F.lit(0.0)).alias("first_half_revenue"),
        F.when(big, _dbl(second)).otherwise(F.lit(0.0)).alias("second_half_revenue"),
    )
    if ungrouped:
        out = out.drop("_all")
    return out.withColumn(
        "revenue_growth_pct",
        F.when(
            (F.col("paid_rows") > 100) & (F.col("first_half_revenue") > 0),
            round_even(
                F.lit(100.0)
                * (F.col("second_half_revenue") - F.col("first_half_revenue"))
                / F.col("first_half_revenue")
            ),
        ).otherwise(F.lit(0.0)),
    )


def revenue_growth(enriched: DataFrame) -> DataFrame:
    """One row: paid_rows, first_half_revenue, second_half_revenue, revenue_growth_pct."""
    grown = positional_growth(enriched)
    # A global aggregate over the (at most one) growth row: always one row,
    # zeros when there are no Paid rows.
    return grown.agg(
        F.coalesce(F.first("paid_rows"), F.lit(0)).cast("long").alias("paid_rows"),
        F.coalesce(F.first("first_half_revenue"), F.lit(0.0)).alias("first_half_revenue"),
        F.coalesce(F.first("second_half_revenue"), F.lit(0.0)).alias("second_half_revenue"),
        F.coalesce(F.first("revenue_growth_pct"), F.lit(0.0)).alias("revenue_growth_pct"),
    )


# --------------------------------------------------------------------------- finance


def _finance_aggs() -> list[Column]:
    return [
        F.sum(F.when(_paid(), F.col("revenue"))).alias("_gross"),
        F.sum(F.when(_refunded(), F.col("revenue"))).alias("_refund"),
        F.sum(F.when(_paid(), F.col("cogs"))).alias("_cogs"),
        F.avg("discount_pct").alias("_avg_disc"),
        F.avg(F.when(_paid(), F.col("revenue"))).alias("_aov"),
        F.count_if(_paid()).alias("total_orders"),
    ]


def _finance_columns() -> list[Column]:
    gross = F.coalesce(_dbl(F.col("_gross")), F.lit(0.0))
    refund = F.coalesce(_dbl(F.col("_refund")), F.lit(0.0))
    cogs = F.coalesce(_dbl(F.col("_cogs")), F.lit(0.0))
    # Net and margin are taken from the exact decimal sums before conversion.
    net_dec = F.coalesce(F.col("_gross"), F.lit(0)) - F.coalesce(F.col("_refund"), F.lit(0))
    margin_dec = net_dec - F.coalesce(F.col("_cogs"), F.lit(0))
    net = _dbl(net_dec)
    margin = _dbl(margin_dec)
    return [
        gross.alias("gross_revenue"),
        refund.alias("refund_amount"),
        net.alias("net_revenue"),
        cogs.alias("cogs"),
        margin.alias("gross_margin_aed"),
        F.when(net > 0, round_even(F.lit(100.0) * margin / net)).otherwise(F.lit(0.0)).alias(
            "gross_margin_pct"
        ),
        F.coalesce(round_even(F.col("_avg_disc")), F.lit(0.0)).alias("avg_discount_pct"),
        F.coalesce(round_even(_dbl(F.col("_aov"))), F.lit(0.0)).alias("avg_order_value"),
        F.col("total_orders").cast("long").alias("total_orders"),
    ]


def finance_figures(enriched: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """The business KPIs without growth, per group (one row when ungrouped)."""
    g = list(group_cols or [])
    agg = enriched.groupBy(*g).agg(*_finance_aggs())
    return agg.select(*g, *_finance_columns())


def business_kpis(enriched: DataFrame) -> DataFrame:
    """Headline finance KPIs of the given order lines, with positional growth."""
    fin = finance_figures(enriched)
    growth = revenue_growth(enriched).select("revenue_growth_pct")
    return fin.crossJoin(growth).withColumn(
        "reference_margin_target", F.lit(MARGIN_TARGET_PCT)
    )


BUSINESS_COLUMNS = [
    "gross_revenue",
    "refund_amount",
    "net_revenue",
    "cogs",
    "gross_margin_aed",
    "gross_margin_pct",
    "avg_discount_pct",
    "avg_order_value",
    "total_orders",
]


def monthly_business_kpis(enriched: DataFrame) -> DataFrame:
    """Business KPIs and positional growth for each calendar month."""
    monthly = enriched.filter(F.col("order_time").isNotNull()).withColumn(
        "month", F.trunc(F.col("order_time").cast("date"), "month")
    )
    fin = finance_figures(monthly, ["month"])
    growth = positional_growth(monthly, ["month"]).select("month", "revenue_growth_pct")
    return fin.join(growth, "month", "left").select(
        "month",
        *BUSINESS_COLUMNS,
        F.coalesce(F.col("revenue_growth_pct"), F.lit(0.0)).alias("revenue_growth_pct"),
    )


def margin_by_city_channel(enriched: DataFrame) -> DataFrame:
    """Net revenue and gross margin per (city, channel)."""
    rows = enriched.filter(F.col("city").isNotNull() & F.col("channel").isNotNull())
    fin = finance_figures(rows, ["city", "channel"])
    return fin.select(
        "city",
        "channel",
        "gross_revenue",
        "refund_amount",
        "net_revenue",
        "cogs",
        "gross_margin_aed",
        "gross_margin_pct",
        "total_orders",
    )


def kpi_cube(enriched: DataFrame) -> DataFrame:
    """Business KPIs for every combination of city, channel and category,
    each a member or All. One cube aggregation: rows are expanded per grouping
    set before the partial aggregation, so the shuffle carries partial sums."""
    dims = ["city", "channel", "category"]
    agg = enriched.cube(*dims).agg(
        *_finance_aggs(), *[F.grouping(d).alias(f"_g_{d}") for d in dims]
    )
    # A null member is not a member: it only counts under All.
    real = reduce(
        lambda a, b: a & b,
        [(F.col(f"_g_{d}") == 1) | F.col(d).isNotNull() for d in dims],
    )
    return agg.filter(real).select(
        *[F.when(F.col(f"_g_{d}") == 1, F.lit("All")).otherwise(F.col(d)).alias(d) for d in dims],
        *_finance_columns(),
    )


# --------------------------------------------------------------------------- inventory


def inventory_kpis(inventory: DataFrame) -> DataFrame:
    """Stock KPIs on the latest snapshot of each (product, store)."""
    latest = latest_inventory(inventory)
    low = F.col("stock_on_hand") <= F.col("reorder_point")
    agg = latest.agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.sum("stock_on_hand").alias("_total"),
        F.avg("stock_on_hand").alias("_avg"),
        F.count_if(F.coalesce(low, F.lit(False))).alias("low_stock_items"),
        F.count_if(F.col("stock_on_hand") == 0).alias("zero_stock_items"),
    )
    return agg.select(
        F.coalesce(F.col("_total"), F.lit(0)).cast("long").alias("total_stock_units"),
        round_even(F.col("_avg")).alias("avg_stock_per_sku"),
        F.col("low_stock_items").cast("long"),
        round_even(safe_ratio(F.col("low_stock_items"), F.col("_pairs"), 100.0)).alias("low_stock_pct"),
        F.col("zero_stock_items").cast("long"),
        round_even(safe_ratio(F.col("zero_stock_items"), F.col("_pairs"), 100.0)).alias("stockout_rate"),
        F.lit(STOCKOUT_TARGET_PCT).alias("reference_stockout_target"),
    )


def inventory_turnover(
    enriched: DataFrame, inventory: DataFrame, stock_kpis: DataFrame | None = None
) -> DataFrame:
    """Units sold (all statuses) over mean latest stock per pair. Pass
    `stock_kpis` (the output of `inventory_kpis`) to reuse it."""
    units = enriched.agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("units_sold"))
    stock_kpis = stock_kpis if stock_kpis is not None else inventory_kpis(inventory)
    stock = stock_kpis.select(F.col("avg_stock_per_sku").alias("avg_stock"))
    return units.crossJoin(stock).withColumn(
        "inventory_turnover",
        F.when(
            F.col("avg_stock").isNotNull() & (F.col("avg_stock") > 0),
            round_even(F.col("units_sold") / F.col("avg_stock")),
        ).otherwise(F.lit(0.0)),
    )


# --------------------------------------------------------------------------- channels and customers


def channel_kpis(enriched: DataFrame) -> DataFrame:
    """Paid revenue, share, distinct orders and AOV per channel, best marked."""
    per = (
        enriched.filter(_paid() & F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            F.sum("revenue").alias("_rev"),
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    # These windows run over one row per channel.
    everything = Window.partitionBy(F.lit(1))
    best = Window.orderBy(F.desc_nulls_last("_rev"), F.asc("channel"))
    rev = F.coalesce(_dbl(F.col("_rev")), F.lit(0.0))
    total = F.sum(rev).over(everything)
    return per.select(
        "channel",
        rev.alias("revenue"),
        F.when(total > 0, round_even(F.lit(100.0) * rev / total)).otherwise(F.lit(0.0)).alias("share_pct"),
        F.col("orders").cast("long"),
        round_even(safe_ratio(rev, F.col("_rows"))).alias("aov"),
        (F.row_number().over(best) == 1).alias("is_best"),
        F.count(F.lit(1)).over(everything).cast("long").alias("total_channels"),
    )


def customer_kpis(enriched: DataFrame) -> DataFrame:
    """Unique buyers, orders per customer, repeat buyers and paid revenue per customer."""
    per = (
        enriched.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("_orders"),
            F.count_if(_paid()).alias("_paid_rows"),
            F.sum(F.when(_paid(), F.col("revenue"))).alias("_paid_rev"),
        )
    )
    agg = per.agg(
        F.count(F.lit(1)).alias("unique_customers"),
        F.avg("_orders").alias("_avg_orders"),
        F.avg(F.when(F.col("_paid_rows") > 0, F.coalesce(_dbl(F.col("_paid_rev")), F.lit(0.0)))).alias(
            "_avg_rev"
        ),
        F.count_if(F.col("_orders") > 1).alias("repeat_customers"),
    )
    return agg.select(
        F.col("unique_customers").cast("long"),
        round_even(F.col("_avg_orders")).alias("avg_orders_per_customer"),
        round_even(F.col("_avg_rev")).alias("avg_revenue_per_customer"),
        F.col("repeat_customers").cast("long"),
        round_even(safe_ratio(F.col("repeat_customers"), F.col("unique_customers"), 100.0)).alias(
            "repeat_rate_pct"
        ),
    )


def segment_breakdown(enriched: DataFrame, customers: DataFrame | None) -> DataFrame:
    """Distinct buying customers per customer segment."""
    if customers is None:
        return enriched.sparkSession.createDataFrame([], "customer_segment string, customers bigint")
    buyers = enriched.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (
        buyers.join(customers.select("customer_id", "customer_segment"), "customer_id")
        .filter(F.col("customer_segment").isNotNull())
        .groupBy("customer_segment")
        .agg(F.count_distinct("customer_id").cast("long").alias("customers"))
    )


# --------------------------------------------------------------------------- promotions and quality


def promotion_kpis(enriched: DataFrame, promo_budget: float | None = None) -> DataFrame:
    """Discounted and full-price revenue, estimated discount given, ROI and budget use."""
    budget = float(promo_budget) if promo_budget else DEFAULT_PROMO_BUDGET
    agg = enriched.agg(
        F.sum(F.when(F.col("discount_pct") > 0, F.col("revenue"))).alias("_disc"),
        F.sum(F.when(F.col("discount_pct") == 0, F.col("revenue"))).alias("_full"),
        F.sum("revenue").alias("_all"),
        F.avg("discount_pct").alias("_avg_disc"),
    )
    given = F.coalesce(_dbl(F.col("_all")), F.lit(0.0)) * F.coalesce(F.col("_avg_disc"), F.lit(0.0)) / 100.0
    disc = F.coalesce(_dbl(F.col("_disc")), F.lit(0.0))
    return agg.select(
        disc.alias("discounted_revenue"),
        F.coalesce(_dbl(F.col("_full")), F.lit(0.0)).alias("non_discounted_revenue"),
        round_even(given).alias("total_discount_given"),
        F.when(given > 0, round_even(disc / given)).otherwise(F.lit(0.0)).alias("promo_roi"),
        round_even(given).alias("budget_utilized"),
        round_even(F.least(F.lit(100.0) * given / F.lit(budget), F.lit(100.0))).alias(
            "budget_utilization_pct"
        ),
        F.lit(budget).alias("reference_budget"),
        F.coalesce(round_even(F.col("_avg_disc")), F.lit(0.0)).alias("avg_discount_pct"),
    )


def data_quality_kpis(enriched: DataFrame, issues: DataFrame | None) -> DataFrame:
    """Row count, null-cell rate over the 20 enriched columns, payment failure
    and return rates, and the issue total."""
    nulls = reduce(
        lambda a, b: a + b,
        [F.count_if(F.col(c).isNull()) for c in ENRICHED_COLUMNS],
    )
    agg = enriched.agg(
        F.count(F.lit(1)).alias("total_records"),
        nulls.alias("_nulls"),
        F.count_if(F.col("payment_status") == "Failed").alias("_failed"),
        F.count_if(F.col("return_flag")).alias("_returns"),
    )
    if issues is not None:
        n_issues = issues.agg(F.count(F.lit(1)).alias("total_data_issues"))
    else:
        n_issues = enriched.sparkSession.createDataFrame([(0,)], "total_data_issues bigint")
    rows = F.col("total_records")
    return agg.crossJoin(n_issues).select(
        rows.cast("long").alias("total_records"),
        round_even(safe_ratio(F.col("_nulls"), rows * len(ENRICHED_COLUMNS), 100.0), 4).alias(
            "null_rate_pct"
        ),
        round_even(safe_ratio(F.col("_failed"), rows, 100.0)).alias("payment_failure_rate"),
        round_even(safe_ratio(F.col("_returns"), rows, 100.0)).alias("return_rate"),
        F.col("total_data_issues").cast("long"),
        F.lit(RETURN_TARGET_PCT).alias("reference_return_target"),
        F.lit(FAILURE_TARGET_PCT).alias("reference_failure_target"),
    )
