"""The deepest affordable discount against a projection of every discount."""

import pytest
from pyspark.sql import functions as F

from souqflow.operators import promo
from souqflow.operators.promo_limits import deepest_affordable_discount
from souqflow.sources.raw import read_reference


def test_equals_a_loop_over_all_discounts(spark, odd_dataset, odd_dir):
    clean = odd_dataset.clean
    demand = promo.demand_stock_join(clean["sales"], clean["inventory"], clean["products"], clean["stores"])
    demand = spark.createDataFrame(demand.collect(), demand.schema)
    scenarios = read_reference(spark, odd_dir, "scenarios")
    # Budgets and floors that only some discounts keep to.
    tight = scenarios.withColumns({
        "scenario_id": F.concat("scenario_id", F.lit(" tight")), "promo_budget": F.col("promo_budget") / 40, "margin_floor_pct": F.col("margin_floor_pct") + 12,
    })
    scenarios = scenarios.union(tight)
    found = {r.scenario_id: r for r in deepest_affordable_discount(demand, scenarios).collect()}

    candidate = F.explode(F.sequence(F.lit(5), F.lit(50))).alias("d")
    every = scenarios.select("*", candidate).withColumns({
        "discount_pct": F.col("d").cast("double"), "scenario_id": F.concat_ws("|", "scenario_id", "d"),
    }).drop("d")
    best = {}
    for r in promo.promo_summary(promo.promo_projection(demand, every), every).collect():
        name, d = r.scenario_id.split("|")
        floor = r.margin_floor_pct
        if r.total_items_simulated and not r.budget_exceeded and r.total_margin_pct >= floor and int(d) >= best.get(name, (0,))[0]:
            best[name] = (int(d), r.total_simulated_revenue, r.total_simulated_margin, r.total_margin_pct, r.total_promo_spend)
    assert len(found) == scenarios.count()
    for name, r in found.items():
        assert tuple(r)[1:] == (pytest.approx(best[name]) if name in best else (None,) * 5), name
    depths = {r.max_discount_pct for r in found.values()}
    assert None in depths and len(depths) > 4
