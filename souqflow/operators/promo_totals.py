"""Totals of many scenarios' projections without their rows.

Within one city, channel and category, a scenario multiplies every pair's
daily demand by the same number. Pairs whose stock lasts for fewer such days
sell their stock, the others their demand. So with the pairs in order of how
long their stock lasts, a scenario needs two running sums, however many pairs
there are. The margin floor is a place in the order of cost to price likewise.

Orders go by narrow cells of logarithms. Pairs in a scenario's own cell or
beside it are projected one by one, so rounding never decides a comparison
differently than in `promo_projection`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souqflow.operators.model import broadcast_if_small
from souqflow.operators.promo import SCOPE, project, scope_keys, uplift

CELL_WIDTH = 1e-9
TOTALS = ["_rev", "_cogs", "_margin", "_spend", "_risky", "_below_floor"]


def _cell(ratio: Column) -> Column:
    return F.floor(F.ln(F.greatest(ratio, F.lit(1e-300))) / CELL_WIDTH).cast("long")


def _beside(points: DataFrame, asked: DataFrame, lower: list[str], higher: list[str]) -> DataFrame:
    """Every row of `asked` with the sums of `lower` over its member's points in
    lower cells and of `higher` over those in higher ones, neighbours left out."""
    cells = Window.partitionBy("member")
    up = cells.orderBy("cell").rangeBetween(Window.unboundedPreceding, -2)
    down = cells.orderBy(F.desc("cell")).rangeBetween(Window.unboundedPreceding, -2)
    rows = points.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c).over(w), F.lit(0)).alias(c) for w, names in ((up, lower), (down, higher)) for c in names]
    return rows.select("asks", *asked.columns, *sums).filter("asks").drop("asks")


def _near(demand: DataFrame, asked: DataFrame) -> DataFrame:
    """The projection of the pairs in each asked cell and the two beside it."""
    cells = F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1)).alias("cell")
    wanted = asked.select("member", cells, "scenario_id", "_d", "_days", "_budget", "_floor")
    return project(demand.join(wanted, ["member", "cell"]))


def promo_totals(demand: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per scenario, the totals that `promo_summary` takes from its projection.
    `demand` is read several times. Demand and stock are not negative and
    discounts are below 100, as in clean tables."""
    daily, stock = F.col("baseline_daily_demand"), F.coalesce(F.col("stock_on_hand").cast("double"), F.lit(0.0))
    price, cost = F.col("base_price_aed").cast("double"), F.coalesce(F.col("unit_cost_aed").cast("double"), F.lit(0.0))
    earns = F.coalesce((daily > 0) & (stock > 0) & (price > 0), F.lit(False))
    demand = demand.withColumn("member", F.struct(*SCOPE))

    members = demand.groupBy("member").agg(F.count(F.lit(1)).alias("pairs"), F.count_if(~earns).alias("idle"))
    offered = members.select("*", "member.*").select("member", "pairs", "idle", F.inline(scope_keys()))
    inputs = {"_d": "discount_pct", "_days": "simulation_days", "_budget": "promo_budget", "_floor": "margin_floor_pct"}
    wanted = scenarios.select("scenario_id", *[F.col(c).cast("int" if k == "_days" else "double").alias(k) for k, c in inputs.items()], *SCOPE)
    same = [F.col(f"_k_{c}") == F.col(c) for c in SCOPE]
    asked = wanted.join(broadcast_if_small(offered), same[0] & same[1] & same[2]).drop(*SCOPE, *[f"_k_{c}" for c in SCOPE])
    asked = asked.withColumn("up", uplift(F.col("_d"), *[F.col(f"member.{c}") for c in SCOPE])).withColumn("times", F.col("up") * F.col("_days"))

    # How many days' plain demand the stock covers.
    by_stock = demand.withColumn("cell", _cell(F.when(daily > 0, stock / daily).otherwise(1e300)))
    priced_cost = F.when(price.isNotNull(), cost)
    amounts = {"value": price, "cost": cost, "priced_cost": priced_cost}
    sold_out, sold = [{f"{kind}_{k}": F.sum(units * v) for k, v in amounts.items()} for kind, units in (("stock", stock), ("daily", daily))]
    points = by_stock.groupBy("member", "cell").agg(F.count(F.lit(1)).alias("risky"), *[v.alias(k) for k, v in (sold_out | sold).items()])
    by_days = asked.withColumn("cell", _cell(F.col("times")))
    value, costs, priced = [F.col(f"stock_{k}") + F.col("times") * F.col(f"daily_{k}") for k in amounts]
    revenue = value * (F.lit(1.0) - F.col("_d") / 100.0)
    none = F.lit(0).cast("long")
    far = _beside(points, by_days, ["risky", *sold_out], [*sold]).select(
        "scenario_id", revenue.alias("_rev"), costs.alias("_cogs"), (revenue - priced).alias("_margin"), (value * F.col("_d") / 100.0).alias("_spend"),
        F.col("risky").alias("_risky"), F.when(F.col("_floor") > 0, F.col("idle")).otherwise(none).alias("_below_floor"),
        "pairs", (F.col("up") * F.col("pairs")).alias("ups"),
    )
    near = _near(by_stock, by_days).select(
        "scenario_id", F.col("simulated_revenue").alias("_rev"), F.col("simulated_cogs").alias("_cogs"), F.col("simulated_margin").alias("_margin"),
        F.col("discount_amount").alias("_spend"), F.col("stockout_risk").cast("long").alias("_risky"),
    )

    # Cost to price, above which a pair's margin is below the floor. What earns nothing has margin 0.
    by_cost = demand.filter(earns).withColumn("cell", _cell(cost / price))
    limit = (F.lit(1.0) - F.col("_floor") / 100.0) * (F.lit(1.0) - F.col("_d") / 100.0)
    by_limit = asked.withColumn("cell", _cell(limit))
    dear = _beside(by_cost.groupBy("member", "cell").agg(F.count(F.lit(1)).alias("_below_floor")), by_limit, [], ["_below_floor"])
    at_limit = _near(by_cost, by_limit).filter("simulated_margin_pct < margin_floor_pct").select("scenario_id", F.lit(1).cast("long").alias("_below_floor"))

    parts = far
    for part in (near, dear.select("scenario_id", "_below_floor"), at_limit):
        parts = parts.unionByName(part, allowMissingColumns=True)
    return parts.groupBy("scenario_id").agg(
        *[F.sum(c).alias(c) for c in TOTALS], F.sum("pairs").alias("_items"), (F.sum("ups") / F.sum("pairs")).alias("_uplift")
    )
