"""Totals of scenarios without their projection, against the projection itself."""

import random

from pyspark.sql import functions as F

from souqflow.config import CATEGORIES, CHANNELS, CITIES
from souqflow.operators.promo import promo_projection, promo_summary, summarise
from souqflow.operators.promo_totals import promo_totals

DEMAND = (
    "product_id string, store_id string, baseline_daily_demand double, stock_on_hand int, category string, "
    "base_price_aed decimal(18,2), unit_cost_aed decimal(18,2), city string, channel string"
)
SCENARIOS = (
    "scenario_id string, discount_pct double, promo_budget double, margin_floor_pct double, simulation_days int, "
    "city string, channel string, category string"
)


def test_totals_equal_those_of_the_projection(spark):
    """Made-up pairs and scenarios, many of them with stock that lasts exactly as
    long as the scenario, or a margin exactly at the floor."""
    rng = random.Random(5)
    pairs = []
    for i in range(1500):
        daily = rng.choice([0.0, 1.0, 2.0, 7 / 3, 10 / 3, 11 / 7, 20.0, rng.uniform(0.1, 9)])
        stock = rng.choice([None, 0, 7, 14, 28, 29, 70, 100, 203, round(daily * rng.choice([6, 14, 20, 29, 30]))])
        price = rng.choice([None, 0, 100, 100, 200, rng.randint(1, 900)])
        cost = rng.choice([None, 51, 60, 85, 102, rng.randint(1, 300)])
        place = rng.choice([*CITIES, "Sharjah", None]), rng.choice([*CHANNELS, "Web", None])
        pairs.append((f"p{i}", "s", daily, stock, rng.choice([*CATEGORIES, None]), price, cost, *place))
    scope = lambda names: rng.choice([*names, "All", "All", "elsewhere"])
    scenarios = [
        (f"c{i}", rng.choice([0.0, 10.0, 40.0, 50.0]), rng.choice([0.0, 5e3, 1e6]), rng.choice([0.0, 15.0]), rng.choice([1, 6, 14, 20, 30]),
         scope(CITIES), scope(CHANNELS), scope(CATEGORIES))
        for i in range(120)
    ]
    money = [F.col(c).cast("decimal(18,2)").alias(c) for c in ("base_price_aed", "unit_cost_aed")]
    demand = spark.createDataFrame(pairs, DEMAND.replace("decimal(18,2)", "int"))
    demand = demand.select(*[c for c in demand.columns if not c.endswith("_aed")], *money)
    asked = spark.createDataFrame(scenarios, SCENARIOS)
    want = {r.scenario_id: r for r in promo_summary(promo_projection(demand, asked), asked).collect()}
    got = {r.scenario_id: r for r in summarise(promo_totals(demand, asked), asked).collect()}
    assert want.keys() == got.keys()
    for key, row in want.items():
        for name, value in row.asDict().items():
            if isinstance(value, float):
                assert abs(got[key][name] - value) <= 1e-9 * max(1, abs(value)) + (0.01 if name.endswith(("_pct", "_factor")) else 0), (key, name)
            else:
                assert got[key][name] == value, (key, name)


def test_scenarios_do_not_multiply_the_rows_of_demand(spark):
    """The 2,000,000 rows of the projection are not made to add them up."""
    demand = spark.range(4000).selectExpr(
        "cast(id as string) product_id", "'s' store_id", "1.0D + id / 1000D baseline_daily_demand", "cast(id % 90 as int) stock_on_hand",
        "'Toys' category", "cast(100 as decimal(18,2)) base_price_aed", "cast(20 + id % 70 as decimal(18,2)) unit_cost_aed", "'Dubai' city", "'Web' channel",
    )
    asked = spark.range(500).selectExpr(
        "cast(id as string) scenario_id", "id / 11D discount_pct", "1e6D promo_budget", "15D margin_floor_pct", "cast(1 + id % 60 as int) simulation_days",
        "'All' city", "'All' channel", "'All' category",
    )
    totals = promo_totals(demand, asked)
    joins = []

    def walk(node):
        while node.nodeName() == "AdaptiveSparkPlan" or node.nodeName().endswith("QueryStage"):
            node = node.executedPlan() if node.nodeName() == "AdaptiveSparkPlan" else node.plan()
        if "Join" in node.nodeName():
            joins.append(node.metrics().apply("numOutputRows").value())
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    assert len(totals.collect()) == 500
    walk(totals._jdf.queryExecution().executedPlan())
    assert joins and max(joins) < 4000 * 500 / 50
