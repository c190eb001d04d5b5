"""Promotion what-if projection for a whole table of scenarios in one job.

A scenario is a row: discount, budget, margin floor, length in days and a
scope of city, channel and category (each a member or All). The projection is
closed-form per (product, store): baseline daily demand from the sales history
times an uplift factor times the days, capped by the latest stock.

Scoping is an equality join, not a nested loop: every demand row is offered
under its 8 scope keys (each attribute as itself or All), so a scenario meets
exactly the rows in its scope through a hash join on (city, channel,
category). The scenario table is broadcast after its size is checked.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souqflow.config import (
    CATEGORIES,
    CATEGORY_UPLIFT,
    CHANNEL_UPLIFT,
    CHANNELS,
    CITIES,
    CITY_UPLIFT,
    UPLIFT_CAP,
    UPLIFT_DISCOUNT_SLOPE,
)
from souqflow.functions.formatting import format_money_short, format_percent
from souqflow.functions.numeric import round_even
from souqflow.operators.model import broadcast_if_small, latest_inventory, paid_orders
from souqflow.operators.rules import literal_map

SCOPE = ("city", "channel", "category")

PROJECTION_COLUMNS = [
    "scenario_id",
    "product_id",
    "store_id",
    "city",
    "channel",
    "category",
    "baseline_demand",
    "simulated_demand",
    "available_stock",
    "simulated_qty_sold",
    "simulated_revenue",
    "simulated_cogs",
    "simulated_margin",
    "simulated_margin_pct",
    "discount_amount",
    "uplift_factor",
    "stockout_risk",
]

SUMMARY_COLUMNS = [
    "scenario_id",
    "simulation_days",
    "discount_pct",
    "promo_budget",
    "margin_floor_pct",
    "total_simulated_revenue",
    "total_simulated_cogs",
    "total_simulated_margin",
    "total_margin_pct",
    "total_promo_spend",
    "profit_proxy",
    "budget_utilization_pct",
    "budget_exceeded",
    "stockout_risk_pct",
    "items_with_stockout_risk",
    "total_items_simulated",
    "avg_uplift_factor",
    "constraint_violations",
]


def baseline_demand(sales: DataFrame) -> DataFrame:
    """Mean daily paid units per (product, store) over the days it sold."""
    daily = (
        paid_orders(sales)
        .filter(F.col("order_time").isNotNull())
        .groupBy("product_id", "store_id", F.to_date("order_time").alias("_day"))
        .agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("_units"))
    )
    return daily.groupBy("product_id", "store_id").agg(
        F.avg(F.col("_units").cast("double")).alias("baseline_daily_demand")
    )


def uplift(discount: Column, city: Column, channel: Column, category: Column) -> Column:
    """min(3, (1 + 1.2 d/100 (1 - d/200)) * sqrt(channel x category x city factor));
    an unknown or null member has factor 1."""
    d = discount.cast("double")
    base = F.lit(1.0) + F.lit(UPLIFT_DISCOUNT_SLOPE) * d / 100.0 * (F.lit(1.0) - d / 200.0)
    return F.least(F.lit(UPLIFT_CAP), base * member_uplift(city, channel, category))


def member_uplift(city: Column, channel: Column, category: Column) -> Column:
    """The part of the uplift that doesn't depend on the discount."""

    def factor(mapping: dict, member: Column) -> Column:
        return F.coalesce(F.try_element_at(literal_map(mapping), member), F.lit(1.0))

    return F.sqrt(
        factor(CHANNEL_UPLIFT, channel) * factor(CATEGORY_UPLIFT, category) * factor(CITY_UPLIFT, city)
    )


def uplift_table(scenarios: DataFrame) -> DataFrame:
    """Uplift of every scenario's discount for each of the valid (city,
    channel, category) combinations (72 generated rows per scenario)."""
    combos = F.array(
        *[
            F.struct(F.lit(c).alias("city"), F.lit(ch).alias("channel"), F.lit(cat).alias("category"))
            for c, ch, cat in product(CITIES, CHANNELS, CATEGORIES)
        ]
    )
    return scenarios.select("scenario_id", "discount_pct", F.inline(combos)).select(
        "scenario_id",
        "city",
        "channel",
        "category",
        uplift(F.col("discount_pct"), F.col("city"), F.col("channel"), F.col("category")).alias("uplift"),
    )


def demand_stock_join(
    sales: DataFrame, inventory: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Baseline demand of every pair that sold, with its latest stock and its
    product and store attributes (left joins)."""
    base = baseline_demand(sales)
    stock = latest_inventory(inventory).select("product_id", "store_id", "stock_on_hand")
    return (
        base.join(stock, ["product_id", "store_id"], "left")
        .join(
            broadcast_if_small(products.select("product_id", "category", "base_price_aed", "unit_cost_aed")),
            "product_id",
            "left",
        )
        .join(broadcast_if_small(stores.select("store_id", "city", "channel")), "store_id", "left")
        .select(
            "product_id",
            "store_id",
            "baseline_daily_demand",
            "stock_on_hand",
            "category",
            "base_price_aed",
            "unit_cost_aed",
            "city",
            "channel",
        )
    )


def scope_keys() -> Column:
    """The eight scopes a row belongs to: each attribute as itself or `All`."""
    variants = []
    for pick in product((True, False), repeat=3):
        variants.append(
            F.struct(
                *[
                    (F.col(c) if keep else F.lit("All")).alias(f"_k_{c}")
                    for c, keep in zip(SCOPE, pick)
                ]
            )
        )
    return F.array(*variants)


def promo_projection(demand: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per scenario and in-scope (product, store): projected demand, units
    sold, revenue, cost, margin, discount spend and stockout risk. Also keeps
    the scenario's inputs (for violations and summaries)."""
    offered = demand.select("*", F.inline(scope_keys()))
    scen = scenarios.select(
        "scenario_id",
        F.col("discount_pct").cast("double").alias("_d"),
        F.col("simulation_days").cast("int").alias("_days"),
        F.col("promo_budget").cast("double").alias("_budget"),
        F.col("margin_floor_pct").cast("double").alias("_floor"),
        *[F.col(c).alias(f"_s_{c}") for c in SCOPE],
    )
    joined = offered.join(
        broadcast_if_small(scen),
        (F.col("_k_city") == F.col("_s_city"))
        & (F.col("_k_channel") == F.col("_s_channel"))
        & (F.col("_k_category") == F.col("_s_category")),
    )
    return project(joined)


def project(joined: DataFrame) -> DataFrame:
    """The projection of demand rows that each carry the inputs of one scenario:
    discount `_d`, length `_days`, `_budget` and margin `_floor`."""
    d = F.col("_d")
    n = F.col("_days").cast("double")
    base_price = F.col("base_price_aed").cast("double")
    up = uplift(d, F.col("city"), F.col("channel"), F.col("category"))
    out = joined.withColumns(
        {
            "uplift_factor": up,
            "available_stock": F.coalesce(F.col("stock_on_hand").cast("double"), F.lit(0.0)),
            "baseline_demand": F.col("baseline_daily_demand") * n,
        }
    ).withColumn("simulated_demand", F.col("baseline_daily_demand") * F.col("uplift_factor") * n)
    sold = F.least(F.col("simulated_demand"), F.col("available_stock"))
    out = out.withColumn("simulated_qty_sold", sold)
    revenue = F.col("simulated_qty_sold") * base_price * (F.lit(1.0) - d / 100.0)
    cogs = F.col("simulated_qty_sold") * F.coalesce(F.col("unit_cost_aed").cast("double"), F.lit(0.0))
    out = out.withColumns({"simulated_revenue": revenue, "simulated_cogs": cogs})
    out = out.withColumn("simulated_margin", F.col("simulated_revenue") - F.col("simulated_cogs"))
    return out.select(
        *PROJECTION_COLUMNS[:13],
        F.when(
            F.col("simulated_revenue") > 0,
            F.lit(100.0) * F.col("simulated_margin") / F.col("simulated_revenue"),
        )
        .otherwise(F.lit(0.0))
        .alias("simulated_margin_pct"),
        (F.col("simulated_qty_sold") * base_price * d / 100.0).alias("discount_amount"),
        "uplift_factor",
        (F.col("simulated_demand") > F.col("available_stock")).alias("stockout_risk"),
        F.col("_floor").alias("margin_floor_pct"),
        F.col("_budget").alias("promo_budget"),
    ).select(*PROJECTION_COLUMNS, "margin_floor_pct", "promo_budget")


def _fmt(col: Column, places: int = 2) -> Column:
    return F.regexp_replace(F.format_number(col, places), ",", "")


def promo_violations(projection: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Stockout risks and margin-floor breaches per projection row, and one
    budget overrun row per scenario whose discount spend exceeds its budget."""
    cols = ["scenario_id", "product_id", "store_id", "city", "channel", "category"]
    stock = projection.filter(F.col("simulated_demand") > F.col("available_stock")).select(
        *cols,
        F.lit("STOCKOUT_RISK").alias("violation_type"),
        F.concat(
            F.lit("Projected demand "), _fmt(F.col("simulated_demand")),
            F.lit(" exceeds available stock "), _fmt(F.col("available_stock"), 0),
        ).alias("detail"),
    )
    margin = projection.filter(F.col("simulated_margin_pct") < F.col("margin_floor_pct")).select(
        *cols,
        F.lit("MARGIN_FLOOR").alias("violation_type"),
        F.concat(
            F.lit("Projected margin "), _fmt(F.col("simulated_margin_pct")),
            F.lit("% below floor "), _fmt(F.col("margin_floor_pct"), 1), F.lit("%"),
        ).alias("detail"),
    )
    spend = projection.groupBy("scenario_id").agg(F.sum("discount_amount").alias("_spend"))
    budget = (
        spend.join(
            scenarios.select(
                "scenario_id",
                F.col("promo_budget").cast("double").alias("_budget"),
                "city",
                "channel",
                "category",
            ),
            "scenario_id",
        )
        .filter(F.col("_spend") > F.col("_budget"))
        .select(
            "scenario_id",
            F.lit("TOTAL").alias("product_id"),
            F.lit("ALL").alias("store_id"),
            "city",
            "channel",
            "category",
            F.lit("BUDGET_EXCEEDED").alias("violation_type"),
            F.concat(
                F.lit("Promo spend "), format_money_short(F.col("_spend")),
                F.lit(" exceeds budget "), format_money_short(F.col("_budget")),
            ).alias("detail"),
        )
    )
    return stock.unionByName(margin).unionByName(budget)


def promo_summary(projection: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One row per scenario (left join from the scenario table); a scenario
    whose scope matches nothing gets 0 or false everywhere.

    The violation count is taken in the same aggregation as the totals (rows
    at stockout risk, rows below the margin floor, and the budget row), so the
    summary never needs the violation rows themselves."""
    agg = projection.groupBy("scenario_id").agg(
        F.sum("simulated_revenue").alias("_rev"),
        F.sum("simulated_cogs").alias("_cogs"),
        F.sum("simulated_margin").alias("_margin"),
        F.sum("discount_amount").alias("_spend"),
        F.count_if("stockout_risk").alias("_risky"),
        F.count(F.lit(1)).alias("_items"),
        F.avg("uplift_factor").alias("_uplift"),
        F.count_if(F.col("simulated_margin_pct") < F.col("margin_floor_pct")).alias("_below_floor"),
    )
    return summarise(agg, scenarios)


def summarise(agg: DataFrame, scenarios: DataFrame) -> DataFrame:
    """`promo_summary` from the totals of each scenario's projection."""
    df = scenarios.join(agg, "scenario_id", "left")
    items = F.coalesce(F.col("_items"), F.lit(0))
    some = items > 0
    rev = F.coalesce(F.col("_rev"), F.lit(0.0))
    margin = F.coalesce(F.col("_margin"), F.lit(0.0))
    spend = F.coalesce(F.col("_spend"), F.lit(0.0))
    budget = F.col("promo_budget").cast("double")

    def echo(col: Column, zero) -> Column:
        return F.when(some, col).otherwise(F.lit(zero))

    return df.select(
        "scenario_id",
        echo(F.col("simulation_days").cast("int"), 0).cast("int").alias("simulation_days"),
        echo(F.col("discount_pct").cast("double"), 0.0).alias("discount_pct"),
        echo(budget, 0.0).alias("promo_budget"),
        echo(F.col("margin_floor_pct").cast("double"), 0.0).alias("margin_floor_pct"),
        rev.alias("total_simulated_revenue"),
        F.coalesce(F.col("_cogs"), F.lit(0.0)).alias("total_simulated_cogs"),
        margin.alias("total_simulated_margin"),
        F.when(rev > 0, round_even(F.lit(100.0) * margin / rev)).otherwise(F.lit(0.0)).alias(
            "total_margin_pct"
        ),
        spend.alias("total_promo_spend"),
        (margin - spend).alias("profit_proxy"),
        F.when(
            some & (budget > 0), round_even(F.least(F.lit(100.0) * spend / budget, F.lit(100.0)))
        ).otherwise(F.lit(0.0)).alias("budget_utilization_pct"),
        (some & (spend > budget)).alias("budget_exceeded"),
        F.when(some, round_even(F.lit(100.0) * F.coalesce(F.col("_risky"), F.lit(0)) / items)).otherwise(
            F.lit(0.0)
        ).alias("stockout_risk_pct"),
        F.coalesce(F.col("_risky"), F.lit(0)).cast("long").alias("items_with_stockout_risk"),
        items.cast("long").alias("total_items_simulated"),
        F.coalesce(round_even(F.col("_uplift")), F.lit(0.0)).alias("avg_uplift_factor"),
        (
            F.coalesce(F.col("_risky"), F.lit(0))
            + F.coalesce(F.col("_below_floor"), F.lit(0))
            + F.when(some & (spend > budget), F.lit(1)).otherwise(F.lit(0))
        ).cast("long").alias("constraint_violations"),
    )


def promo_breakdowns(projection: DataFrame) -> DataFrame:
    """Projected revenue, margin and at-risk items per scenario by city, by
    channel and by category (one aggregation over three member columns)."""
    members = F.array(
        *[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("member")) for c in SCOPE]
    )
    return (
        projection.select(
            "scenario_id", "simulated_revenue", "simulated_margin", "stockout_risk", F.inline(members)
        )
        .filter(F.col("member").isNotNull())
        .groupBy("scenario_id", "dimension", "member")
        .agg(
            F.coalesce(F.sum("simulated_revenue"), F.lit(0.0)).alias("simulated_revenue"),
            F.coalesce(F.sum("simulated_margin"), F.lit(0.0)).alias("simulated_margin"),
            F.count_if("stockout_risk").cast("long").alias("stockout_items"),
        )
    )


def promo_waterfall(summary: DataFrame) -> DataFrame:
    """Revenue, -COGS, Gross Margin, -Promo Spend, Net Profit per scenario."""
    steps = F.array(
        *[
            F.struct(
                F.lit(i).alias("step_order"),
                F.lit(name).alias("step"),
                F.lit(measure).alias("measure"),
                value.alias("value"),
                shown.alias("shown"),
            )
            for i, name, measure, value, shown in (
                (1, "Revenue", "absolute", F.col("total_simulated_revenue"), F.col("total_simulated_revenue")),
                (2, "COGS", "relative", -F.col("total_simulated_cogs"), -F.col("total_simulated_cogs")),
                (3, "Gross Margin", "relative", F.lit(0.0), F.col("total_simulated_margin")),
                (4, "Promo Spend", "relative", -F.col("total_promo_spend"), -F.col("total_promo_spend")),
                (5, "Net Profit", "total", F.lit(0.0), F.col("profit_proxy")),
            )
        ]
    )
    return summary.select("scenario_id", F.inline(steps)).select(
        "scenario_id",
        F.col("step_order").cast("int"),
        "step",
        "measure",
        F.col("value").cast("double"),
        F.col("shown").cast("double"),
        format_money_short(F.col("shown")).alias("label"),
    )


def promo_recommendation(summary: DataFrame) -> DataFrame:
    """Advice codes per topic (first matching rule wins) and a verdict."""
    exceeded = F.col("budget_exceeded")
    util = F.col("budget_utilization_pct")
    margin_pct = F.col("total_margin_pct")
    floor = F.col("margin_floor_pct")
    risk = F.col("stockout_risk_pct")
    profit = F.col("profit_proxy")
    budget_advice = F.when(exceeded, "BUDGET_ALERT").when(util < 50, "BUDGET_OPPORTUNITY")
    margin_advice = F.when(margin_pct < floor, "MARGIN_WARNING").when(margin_pct > 35, "HEALTHY_MARGINS")
    stock_advice = F.when(risk > 20, "STOCKOUT_RISK").when(risk > 5, "INVENTORY_CHECK").otherwise(
        "INVENTORY_READY"
    )
    roi_advice = F.when(profit > 0, "POSITIVE_ROI").otherwise("ROI_CONCERN")
    verdict = (
        F.when(exceeded | (risk > 30) | (profit < 0), "red")
        .when((risk > 10) | (margin_pct < floor), "yellow")
        .otherwise("green")
    )
    overrun = F.col("total_promo_spend") - F.col("promo_budget")
    budget_text = (
        F.when(exceeded, F.concat(F.lit("Budget exceeded by "), format_money_short(overrun), F.lit(".")))
        .when(util < 50, F.concat(F.lit("Only "), format_percent(util), F.lit(" of the budget is used.")))
        .otherwise(F.concat(F.lit("Budget use "), format_percent(util), F.lit(".")))
    )
    message = F.concat_ws(
        " ",
        budget_text,
        F.concat(F.lit("Margin "), format_percent(margin_pct), F.lit(" against a floor of "), format_percent(floor), F.lit(".")),
        F.concat(F.lit("Stockout risk on "), format_percent(risk), F.lit(" of items.")),
        F.concat(F.lit("Profit after promo spend "), format_money_short(profit), F.lit(".")),
    )
    return summary.select(
        "scenario_id",
        budget_advice.alias("budget_advice"),
        margin_advice.alias("margin_advice"),
        stock_advice.alias("stock_advice"),
        roi_advice.alias("roi_advice"),
        verdict.alias("verdict"),
        message.alias("message"),
    )


def top_projected_demand(projection: DataFrame, k: int = 10) -> DataFrame:
    """Per scenario, the k pairs with the highest projected demand. The rank
    filter is planned as a window group limit, which keeps only k rows per
    scenario in each task before the shuffle."""
    w = Window.partitionBy("scenario_id").orderBy(
        F.desc("simulated_demand"), F.asc("product_id"), F.asc("store_id")
    )
    return (
        projection.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "scenario_id",
            F.col("rank").cast("int"),
            "product_id",
            "store_id",
            "city",
            "channel",
            "category",
            "simulated_demand",
            "available_stock",
            "stockout_risk",
        )
    )


def campaign_scenarios(campaigns: DataFrame, margin_floor_pct: float) -> DataFrame:
    """Clean campaigns as scenarios: complete ones whose end is not before
    their start, lasting whole days from start to end plus one."""
    ok = (
        F.col("discount_pct").isNotNull()
        & F.col("promo_budget_aed").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("end_date") >= F.col("start_date"))
    )
    # Whole days between the zone-less timestamps (no session time zone involved).
    days = F.timestamp_diff("DAY", F.col("start_date"), F.col("end_date"))
    return campaigns.filter(ok).select(
        F.col("campaign_id").alias("scenario_id"),
        F.col("discount_pct").cast("double").alias("discount_pct"),
        F.col("promo_budget_aed").cast("double").alias("promo_budget"),
        F.lit(float(margin_floor_pct)).alias("margin_floor_pct"),
        (days + 1).cast("int").alias("simulation_days"),
        "city",
        "channel",
        "category",
    )
