"""KPI families: worked examples on hand-built rows and brute-force checks."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souqflow.operators import kpis, reports
from souqflow.operators.model import Filters, enrich_sales, latest_inventory
from souqflow.plans.analytics_jobs import enriched
from souqflow.schemas import ENRICHED_COLUMNS

ENRICHED_DDL = (
    "order_id string, order_time timestamp_ntz, product_id string, store_id string, customer_id string, "
    "qty int, selling_price_aed decimal(18,2), discount_pct double, payment_status string, return_flag boolean, "
    "category string, brand string, base_price_aed decimal(18,2), unit_cost_aed decimal(18,2), city string, "
    "channel string, fulfillment_type string, _row bigint"
)


def lines(spark, rows):
    """Enriched-style order lines from (status, qty, price, cost, discount) tuples,
    made up for the tests."""
    data = []
    for i, (status, qty, price, cost, disc) in enumerate(rows):
        data.append(
            (f"O{i}", datetime(2024, 1, 1 + i % 28), "P1", "S1", f"C{i % 3}", qty,
             None if price is None else Decimal(str(price)), disc, status, False,
             "Books", "B", Decimal("100"), None if cost is None else Decimal(str(cost)),
             "Dubai", "App", "Own", i)
        )
    df = spark.createDataFrame(data, ENRICHED_DDL)
    from souqflow.operators.model import line_metrics

    return line_metrics(df)


def test_business_kpis_example(spark):
    df = lines(spark, [("Paid", 2, 100, 60, 10.0), ("Refunded", 1, 50, 60, 0.0), ("Failed", 1, 80, 60, 5.0)])
    r = kpis.business_kpis(df).first()
    assert (r.gross_revenue, r.refund_amount, r.net_revenue, r.cogs, r.gross_margin_aed) == (200, 50, 150, 120, 30)
    assert r.gross_margin_pct == 20.0 and r.avg_order_value == 200.0 and r.total_orders == 1
    assert r.revenue_growth_pct == 0.0 and r.avg_discount_pct == 5.0 and r.reference_margin_target == 25


def test_growth_positional_split(spark):
    df = lines(spark, [("Paid", 1, 1, 1, 0.0)] * 101)
    r = kpis.revenue_growth(df).first()
    assert (r.paid_rows, r.first_half_revenue, r.second_half_revenue, r.revenue_growth_pct) == (101, 50, 51, 2.0)


def test_growth_split_falls_inside_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(kpis, "GROWTH_BUCKET_ROWS", 7)
    rows = [("Paid", 1, 1 + (i % 5), 1, 0.0) for i in range(203)]
    df = lines(spark, rows)
    prices = [1 + (i % 5) for i in range(203)]
    first, second = sum(prices[:101]), sum(prices[101:])
    r = kpis.revenue_growth(df).first()
    assert (r.first_half_revenue, r.second_half_revenue) == (first, second)
    assert r.revenue_growth_pct == pytest.approx(round(100 * (second - first) / first, 2))


def test_growth_can_be_negative(spark):
    rows = [("Paid", 1, 10, 1, 0.0)] * 60 + [("Paid", 1, 5, 1, 0.0)] * 60
    r = kpis.revenue_growth(lines(spark, rows)).first()
    assert (r.first_half_revenue, r.second_half_revenue, r.revenue_growth_pct) == (600, 300, -50.0)
    assert kpis.business_kpis(lines(spark, rows)).first().revenue_growth_pct == -50.0


def test_growth_without_paid_rows(spark):
    r = kpis.revenue_growth(lines(spark, [("Failed", 1, 10, 1, 0.0)] * 3)).first()
    assert (r.paid_rows, r.first_half_revenue, r.second_half_revenue, r.revenue_growth_pct) == (0, 0.0, 0.0, 0.0)


def test_growth_needs_more_than_100_rows(spark):
    r = kpis.revenue_growth(lines(spark, [("Paid", 1, 5, 1, 0.0)] * 100)).first()
    assert (r.paid_rows, r.first_half_revenue, r.revenue_growth_pct) == (100, 0.0, 0.0)


def test_latest_inventory_takes_last_known_value(spark):
    df = spark.createDataFrame(
        [
            (datetime(2024, 12, 1), "P", "S", 5, 10, None, 0),
            (datetime(2024, 12, 2), "P", "S", None, 12, 3, 1),
            (datetime(2024, 12, 2), "P", "S", None, 14, None, 2),
        ],
        "snapshot_date timestamp_ntz, product_id string, store_id string, stock_on_hand int, "
        "reorder_point int, lead_time_days int, _row bigint",
    )
    r = latest_inventory(df).first()
    assert (r.stock_on_hand, r.reorder_point, r.lead_time_days, r.latest_date) == (5, 14, 3, datetime(2024, 12, 2))


def test_date_filter_conventions(spark):
    df = spark.createDataFrame([(datetime(2024, 6, 30),)], "order_time timestamp_ntz")
    assert Filters(date_end="2024-06-30").apply(df).count() == 0
    assert Filters(date_end="2024-06-30", end_inclusive=True).apply(df).count() == 1


def test_dimension_filter_all_and_lists(spark):
    df = spark.createDataFrame(
        [("Dubai", "App", "Books", "All"), ("Sharjah", "Web", None, "X")], "city string, channel string, category string, brand string"
    )
    assert Filters(city="All").apply(df).count() == 2
    assert Filters(city=["Dubai", "Sharjah"], channel="Web").apply(df).count() == 1
    assert Filters(category="Books").apply(df).count() == 1
    assert Filters(brand="All").apply(df).count() == 1
    assert Filters(city=[]).apply(df).count() == 2


# --------------------------------------------------------------------------- brute force on odd rows


@pytest.fixture(scope="module")
def odd_lines(odd_dataset):
    return enriched(odd_dataset)


@pytest.fixture(scope="module")
def py_lines(odd_lines):
    return [r.asDict() for r in odd_lines.collect()]


def _money(rows, pred, field="revenue"):
    return sum((r[field] for r in rows if pred(r) and r[field] is not None), Decimal(0))


def test_business_kpis_brute(odd_lines, py_lines):
    got = kpis.business_kpis(odd_lines).first()

    def paid(r):
        return r["payment_status"] == "Paid"

    gross = _money(py_lines, paid)
    refunds = _money(py_lines, lambda r: r["payment_status"] == "Refunded")
    cogs = _money(py_lines, paid, "cogs")
    net = gross - refunds
    assert got.gross_revenue == pytest.approx(float(gross))
    assert got.net_revenue == pytest.approx(float(net))
    assert got.gross_margin_aed == pytest.approx(float(net - cogs))
    assert got.total_orders == sum(1 for r in py_lines if paid(r))
    assert got.gross_margin_pct == pytest.approx(round(float(100 * (net - cogs) / net), 2))
    ordered = sorted((r for r in py_lines if paid(r)), key=lambda r: r["_row"])
    half = len(ordered) // 2
    first = sum(float(r["revenue"] or 0) for r in ordered[:half])
    second = sum(float(r["revenue"] or 0) for r in ordered[half:])
    assert got.revenue_growth_pct == pytest.approx(round(100 * (second - first) / first, 2))


def test_cube_and_breakdowns_add_up(odd_lines):
    whole = kpis.business_kpis(odd_lines).first()
    cube = kpis.kpi_cube(odd_lines)
    top = cube.filter((F.col("city") == "All") & (F.col("channel") == "All") & (F.col("category") == "All")).first()
    for c in ("gross_revenue", "refund_amount", "net_revenue", "cogs", "gross_margin_pct", "avg_order_value", "total_orders"):
        assert top[c] == pytest.approx(whole[c])
    months = kpis.monthly_business_kpis(odd_lines).agg(F.sum("gross_revenue"), F.sum("total_orders")).first()
    assert months[0] == pytest.approx(whole.gross_revenue) and months[1] == whole.total_orders
    pairs = kpis.margin_by_city_channel(odd_lines).agg(F.sum("gross_revenue")).first()[0]
    known = odd_lines.filter(F.col("city").isNotNull() & F.col("channel").isNotNull())
    assert pairs == pytest.approx(kpis.business_kpis(known).first().gross_revenue)


def test_channel_and_customer_kpis_brute(odd_lines, py_lines):
    paid = [r for r in py_lines if r["payment_status"] == "Paid" and r["channel"] is not None]
    rev = defaultdict(Decimal)
    for r in paid:
        rev[r["channel"]] += r["revenue"] or 0
    got = {r.channel: r for r in kpis.channel_kpis(odd_lines).collect()}
    assert set(got) == set(rev)
    best = sorted(rev, key=lambda c: (-rev[c], c))[0]
    assert [c for c, r in got.items() if r.is_best] == [best]
    for c, total in rev.items():
        assert got[c].revenue == pytest.approx(float(total))
    orders = defaultdict(set)
    for r in py_lines:
        if r["customer_id"] is not None:
            orders[r["customer_id"]].add(r["order_id"])
    cust = kpis.customer_kpis(odd_lines).first()
    assert cust.unique_customers == len(orders)
    assert cust.repeat_customers == sum(1 for o in orders.values() if len(o) > 1)


def test_inventory_kpis_brute(odd_dataset):
    inv = [r.asDict() for r in odd_dataset.clean["inventory"].collect()]
    latest = {}
    for r in sorted(inv, key=lambda r: (r["snapshot_date"], r["_row"])):
        key = (r["product_id"], r["store_id"])
        cur = latest.setdefault(key, {})
        for c in ("stock_on_hand", "reorder_point"):
            if r[c] is not None:
                cur[c] = r[c]
    got = kpis.inventory_kpis(odd_dataset.clean["inventory"]).first()
    stocks = [v["stock_on_hand"] for v in latest.values() if "stock_on_hand" in v]
    assert got.total_stock_units == sum(stocks)
    low = sum(1 for v in latest.values() if v.get("stock_on_hand") is not None and v.get("reorder_point") is not None and v["stock_on_hand"] <= v["reorder_point"])
    assert got.low_stock_items == low
    assert got.zero_stock_items == sum(1 for s in stocks if s == 0)


def test_daily_revenue_and_moving_average(odd_dataset):
    daily = reports.daily_revenue(odd_dataset.clean["sales"], None, None)
    ma = reports.revenue_moving_average(daily).orderBy("date").collect()
    assert all(r.revenue_ma7 is None for r in ma[:6])
    expected = sum(r.revenue for r in ma[:7]) / 7
    assert ma[6].revenue_ma7 == pytest.approx(expected)


def test_enriched_keeps_every_clean_line(odd_dataset):
    ds = odd_dataset
    en = enrich_sales(ds.clean["sales"], ds.clean["products"], ds.clean["stores"])
    assert en.count() == ds.clean["sales"].count()
    assert en.columns[: len(ENRICHED_COLUMNS)] == ENRICHED_COLUMNS


def test_issue_actions_add_up_to_the_log(odd_dataset):
    from souqflow.operators import audit

    rows = audit.issue_actions_by_table(odd_dataset.issues).collect()
    assert sum(r.issue_count for r in rows) == odd_dataset.issues.count()
    per_table = {}
    for r in rows:
        per_table[r.table] = per_table.get(r.table, 0) + r.share_pct
    assert all(abs(v - 100) < 0.5 for v in per_table.values())


def test_promotion_and_customer_averages_brute(odd_lines, py_lines):
    rev = [float(r["revenue"]) for r in py_lines if r["revenue"] is not None]
    disc = [r["discount_pct"] for r in py_lines if r["discount_pct"] is not None]
    discounted = sum(float(r["revenue"]) for r in py_lines if r["revenue"] is not None and (r["discount_pct"] or 0) > 0)
    given = sum(rev) * (sum(disc) / len(disc)) / 100
    p = kpis.promotion_kpis(odd_lines).first()
    assert p.discounted_revenue == pytest.approx(discounted)
    assert p.total_discount_given == pytest.approx(round(given, 2))
    assert p.promo_roi == pytest.approx(round(discounted / given, 2))
    assert p.budget_utilization_pct == pytest.approx(round(min(100 * given / 1_000_000, 100), 2))
    paid_rev = defaultdict(float)
    for r in py_lines:
        if r["customer_id"] is not None and r["payment_status"] == "Paid":
            paid_rev[r["customer_id"]] += float(r["revenue"] or 0)
    c = kpis.customer_kpis(odd_lines).first()
    assert c.avg_revenue_per_customer == pytest.approx(round(sum(paid_rev.values()) / len(paid_rev), 2))
