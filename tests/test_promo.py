"""Promotion projection on a hand-worked pair and scope rules."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souqflow.operators import promo

DEMAND_DDL = (
    "product_id string, store_id string, baseline_daily_demand double, stock_on_hand int, category string, "
    "base_price_aed decimal(18,2), unit_cost_aed decimal(18,2), city string, channel string"
)
SCEN_DDL = (
    "scenario_id string, discount_pct double, promo_budget double, margin_floor_pct double, "
    "simulation_days int, city string, channel string, category string"
)


@pytest.fixture()
def case(spark):
    # Demand rows and scenarios made up for the tests.
    demand = spark.createDataFrame(
        [
            ("P1", "S1", 2.0, 30, "Gadgets", Decimal("100"), Decimal("50"), "Sharjah", "Web"),
            ("P2", "S2", 1.0, None, "Books", Decimal("10"), None, None, "App"),
        ],
        DEMAND_DDL,
    )
    scenarios = spark.createDataFrame(
        [
            ("A", 20.0, 500.0, 15.0, 14, "Sharjah", "Web", "All"),
            ("EMPTY", 10.0, 1000.0, 20.0, 7, "Dubai", "Marketplace", "Toys"),
            ("ALL", 0.0, 1e6, 5.0, 7, "All", "All", "All"),
        ],
        SCEN_DDL,
    )
    return demand, scenarios


def test_worked_pair(case):
    demand, scenarios = case
    proj = promo.promo_projection(demand, scenarios)
    r = proj.filter(F.col("scenario_id") == "A").collect()
    assert len(r) == 1
    r = r[0]
    assert r.uplift_factor == pytest.approx(1.216)
    assert r.simulated_demand == pytest.approx(34.048)
    assert (r.simulated_qty_sold, r.simulated_revenue, r.simulated_cogs) == pytest.approx((30, 2400, 1500))
    assert (r.simulated_margin, r.simulated_margin_pct, r.discount_amount) == pytest.approx((900, 37.5, 600))
    assert r.stockout_risk is True
    viol = promo.promo_violations(proj, scenarios)
    kinds = sorted(v.violation_type for v in viol.filter(F.col("scenario_id") == "A").collect())
    assert kinds == ["BUDGET_EXCEEDED", "STOCKOUT_RISK"]
    summary = promo.promo_summary(proj, scenarios)
    s = summary.filter(F.col("scenario_id") == "A").first()
    assert s.profit_proxy == pytest.approx(300) and s.budget_exceeded and s.constraint_violations == 2
    advice = promo.promo_recommendation(summary).filter(F.col("scenario_id") == "A").first()
    assert advice.verdict == "red" and advice.budget_advice == "BUDGET_ALERT"
    steps = promo.promo_waterfall(summary).filter(F.col("scenario_id") == "A").orderBy("step_order").collect()
    assert [x.step for x in steps] == ["Revenue", "COGS", "Gross Margin", "Promo Spend", "Net Profit"]
    assert [x.shown for x in steps] == pytest.approx([2400, -1500, 900, -600, 300])


def test_scope_all_matches_null_members_and_named_does_not(case):
    demand, scenarios = case
    proj = promo.promo_projection(demand, scenarios)
    assert sorted(r.product_id for r in proj.filter(F.col("scenario_id") == "ALL").collect()) == ["P1", "P2"]
    p2 = proj.filter((F.col("scenario_id") == "ALL") & (F.col("product_id") == "P2")).first()
    assert p2.available_stock == 0.0 and p2.simulated_margin_pct == 0.0 and p2.stockout_risk


def test_empty_scope_is_all_zero_and_green(case):
    demand, scenarios = case
    proj = promo.promo_projection(demand, scenarios)
    viol = promo.promo_violations(proj, scenarios)
    summary = promo.promo_summary(proj, scenarios)
    s = summary.filter(F.col("scenario_id") == "EMPTY").first()
    assert (s.simulation_days, s.discount_pct, s.promo_budget, s.total_items_simulated) == (0, 0.0, 0.0, 0)
    assert s.budget_exceeded is False
    advice = promo.promo_recommendation(summary).filter(F.col("scenario_id") == "EMPTY").first()
    assert advice.verdict == "green"


def test_uplift_table_has_72_rows_per_scenario(case):
    _, scenarios = case
    table = promo.uplift_table(scenarios)
    assert table.count() == 3 * 72
    cap = table.agg(F.max("uplift")).first()[0]
    assert cap <= 3.0


def test_top_demand_ranks_per_scenario(case):
    demand, scenarios = case
    top = promo.top_projected_demand(promo.promo_projection(demand, scenarios)).filter(F.col("scenario_id") == "ALL")
    assert [r.rank for r in top.orderBy("rank").collect()] == [1, 2]


def test_campaigns_become_scenarios(spark):
    rows = [
        ("C1", "2024-03-01 00:00:00", "2024-03-14 00:00:00", 10.0, "5000"),
        ("C2", "2024-03-01 00:00:00", "2024-03-01 00:00:00", 10.0, "5000"),
        ("C3", "2024-03-02 00:00:00", "2024-03-01 00:00:00", 10.0, "5000"),
        ("C4", "2024-03-01 00:00:00", None, 10.0, "5000"),
        ("C5", "2024-03-01 00:00:00", "2024-03-05 00:00:00", None, "5000"),
    ]
    df = spark.createDataFrame(
        [(i, "n", s, e, "All", "Web", "All", d, b) for i, s, e, d, b in rows],
        "campaign_id string, campaign_name string, start_date string, end_date string, city string, "
        "channel string, category string, discount_pct double, promo_budget_aed string",
    ).select(
        "campaign_id", "campaign_name",
        F.col("start_date").cast("timestamp_ntz").alias("start_date"),
        F.col("end_date").cast("timestamp_ntz").alias("end_date"),
        "city", "channel", "category", "discount_pct",
        F.col("promo_budget_aed").cast("decimal(18,2)").alias("promo_budget_aed"),
    )
    got = {r.scenario_id: r for r in promo.campaign_scenarios(df, 15.0).collect()}
    assert sorted(got) == ["C1", "C2"]
    assert (got["C1"].simulation_days, got["C2"].simulation_days) == (14, 1)
    assert got["C1"].margin_floor_pct == 15.0 and got["C1"].promo_budget == 5000.0
