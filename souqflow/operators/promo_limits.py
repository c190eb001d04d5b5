"""How deep a promotion's discount can go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqflow.config import UPLIFT_CAP, UPLIFT_DISCOUNT_SLOPE
from souqflow.functions.numeric import round_even
from souqflow.operators.model import broadcast_if_small
from souqflow.operators.promo import SCOPE, member_uplift, scope_keys

LEAST_DISCOUNT, MOST_DISCOUNT = 5, 50


def deepest_affordable_discount(demand: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per scenario the deepest whole discount (5 to 50 percent) that keeps its
    spend within the budget and its margin at the floor or above, with the
    figures that `promo_summary` gives there; nulls if there is none.

    Demand grows with the discount until a product and store reach their limit
    (their stock, or the greatest uplift) and sell the same from there on. So
    each pair is added up once, by the discount that reaches its limit. The
    sums above and up to a discount then give the totals of all 46 discounts.
    """
    keys = [f"_k_{c}" for c in SCOPE]
    scen = scenarios.select(
        "scenario_id", F.col("promo_budget").cast("double").alias("budget"), F.col("margin_floor_pct").cast("double").alias("floor"),
        F.col("simulation_days").cast("int").alias("days"), *[F.col(c).alias(k) for c, k in zip(SCOPE, keys)],
    )
    asked = scen.select(*keys, "days").distinct()
    offered = demand.select("*", F.inline(F.array_distinct(scope_keys()))).join(broadcast_if_small(asked), keys)

    # Units are rate * (1 + gain), where the gain depends on the discount alone, up to the limit.
    base = F.col("baseline_daily_demand") * F.col("days")
    rate = base * member_uplift(F.col("city"), F.col("channel"), F.col("category"))
    limit = F.least(base * UPLIFT_CAP, F.coalesce(F.col("stock_on_hand").cast("double"), F.lit(0.0)))
    offered = offered.withColumns({"rate": rate, "limit": limit})
    # The gain d/100 * slope * (1 - d/200) solved for d.
    square = F.lit(10_000.0) - 20_000.0 / UPLIFT_DISCOUNT_SLOPE * (F.try_divide("limit", "rate") - 1)
    reached = F.when(F.col("limit") <= F.col("rate"), LEAST_DISCOUNT).when(square >= 0, F.ceil(100.0 - F.sqrt(square)))
    reached = F.least(F.greatest(F.coalesce(reached, F.lit(MOST_DISCOUNT + 1)), F.lit(LEAST_DISCOUNT)), F.lit(MOST_DISCOUNT + 1))
    price, cost = F.col("base_price_aed").cast("double"), F.coalesce(F.col("unit_cost_aed").cast("double"), F.lit(0.0))
    cost = F.when(price.isNotNull(), cost)  # without a price there is no margin either
    parts = {f"{units}_{name}": F.col(units) * worth for units in ("rate", "limit") for name, worth in (("price", price), ("cost", cost))}
    sums = offered.groupBy(*keys, "days", reached.cast("int").alias("discount")).agg(*[F.coalesce(F.sum(x), F.lit(0.0)).alias(n) for n, x in parts.items()])

    found = sums.select(*keys, "days").distinct()
    every = found.select(*keys, "days", F.explode(F.sequence(F.lit(LEAST_DISCOUNT), F.lit(MOST_DISCOUNT + 1))).alias("discount"), *[F.lit(0.0).alias(n) for n in parts])
    sums = sums.union(every).groupBy(*keys, "days", "discount").agg(*[F.sum(n).alias(n) for n in parts])
    by_discount = Window.partitionBy(*keys, "days").orderBy("discount")
    free, held = by_discount.rowsBetween(1, Window.unboundedFollowing), by_discount.rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.coalesce(F.sum(f"rate_{name}").over(free), F.lit(0.0)) * (1 + F.col("gain")) + F.sum(f"limit_{name}").over(held)
    d = F.col("discount") / 100.0
    figures = sums.withColumn("gain", UPLIFT_DISCOUNT_SLOPE * d * (1 - d / 2)).select(*keys, "days", "discount", total("price").alias("value"), total("cost").alias("cogs"))
    figures = figures.filter(F.col("discount") <= MOST_DISCOUNT).select(
        *keys, "days", "discount", (F.col("value") * (1 - d)).alias("revenue"), (F.col("value") * d).alias("spend"), "cogs"
    ).withColumn("margin", F.col("revenue") - F.col("cogs"))
    pct = F.when(F.col("revenue") > 0, round_even(F.lit(100.0) * F.col("margin") / F.col("revenue"))).otherwise(0.0)
    figures = figures.withColumn("pct", pct)

    fits = scen.join(figures, [*keys, "days"]).filter("spend <= budget and pct >= floor")
    best = fits.groupBy("scenario_id").agg(F.max(F.struct("discount", "revenue", "margin", "pct", "spend")).alias("best"))
    return scenarios.select("scenario_id").join(best, "scenario_id", "left").select(
        "scenario_id",
        F.col("best.discount").cast("int").alias("max_discount_pct"),
        F.col("best.revenue").alias("total_simulated_revenue"),
        F.col("best.margin").alias("total_simulated_margin"),
        F.col("best.pct").alias("total_margin_pct"),
        F.col("best.spend").alias("total_promo_spend"),
    )
