"""Report jobs against the same figures worked out in plain Python."""

from collections import Counter, defaultdict

import pytest

from souqflow.plans import analytics_jobs as aj
from souqflow.plans import cleaning_jobs as cj


@pytest.fixture(scope="module")
def issues(odd_dataset):
    return odd_dataset.issues.collect()


@pytest.fixture(scope="module")
def lines(odd_dataset):
    return odd_dataset.enriched.collect()


def ranked(values) -> list[tuple[str, int]]:
    """Members by falling count, ties by name."""
    return sorted(Counter(v for v in values if v is not None).items(), key=lambda x: (-x[1], x[0]))


def near(value, places=2):
    return pytest.approx(value, abs=0.5001 * 10**-places)


def test_issue_pareto(spark, odd_dir, issues):
    got = sorted(aj.issue_pareto(spark, odd_dir).collect(), key=lambda r: r.rank)
    expected = ranked(i.issue_type for i in issues)
    assert [(r.issue_type, r.issue_count) for r in got] == expected
    running = 0
    for r in got:
        running += r.issue_count
        assert r.cumulative_pct == near(100 * running / len(issues), 1)


def test_department_issues(spark, odd_dir, issues):
    got = {r.department: r for r in aj.department_issues(spark, odd_dir).collect()}
    expected = dict(ranked(i.department for i in issues))
    corrected = Counter(i.department for i in issues if i.action_taken == "Corrected")
    assert {d: r.total_issues for d, r in got.items()} == expected
    for d, r in got.items():
        assert (r.auto_corrected, r.manual_review) == (corrected[d], expected[d] - corrected[d])
        assert r.share_pct == pytest.approx(100 * expected[d] / len(issues))


def test_top_issue_counts(spark, odd_dir, issues):
    got = {(r.list, r["rank"]): (r.member, r.issue_count) for r in aj.top_issue_counts(spark, odd_dir).collect()}
    expected = {("issue_type", i): x for i, x in enumerate(ranked(i.issue_type for i in issues)[:10], 1)}
    expected |= {("department", i): x for i, x in enumerate(ranked(i.department for i in issues), 1)}
    assert got == expected


def test_cleaning_summary(spark, odd_dir, odd_dataset, issues):
    got = {(r.dimension, r.member): r.value for r in cj.cleaning_summary(spark, odd_dir).collect()}
    raw_rows = sum(rows.count() for rows in odd_dataset.annotated.values())
    outliers = sum("OUTLIER" in (i.issue_type or "") for i in issues)
    assert got.pop(("outlier_percentage", "all")) == near(100 * outliers / raw_rows)
    expected = {("total", "all"): len(issues)}
    for column in ("issue_type", "table", "action_taken", "department"):
        expected |= {(column, member): n for member, n in ranked(i[column] for i in issues)}
    assert got == expected


def test_daily_revenue(spark, odd_dir, odd_dataset):
    revenue, units, orders = defaultdict(float), Counter(), defaultdict(set)
    for r in odd_dataset.clean["sales"].collect():
        if r.payment_status == "Paid" and r.order_time and r.order_time.year == 2024:
            day = r.order_time.date()
            revenue[day] += float(r.selling_price_aed or 0)
            units[day] += r.qty or 0
            orders[day] |= {r.order_id} - {None}
    got = aj.daily_revenue(spark, odd_dir).collect()
    assert {r.date for r in got} == set(revenue)
    for r in got:
        assert r.revenue == pytest.approx(revenue[r.date])
        assert (r.units, r.orders) == (units[r.date], len(orders[r.date]))


def test_data_quality_kpis(spark, odd_dir, lines, issues):
    (got,) = aj.data_quality_kpis(spark, odd_dir).collect()
    nulls = sum(value is None for r in lines for name, value in r.asDict().items() if name != "_row")
    assert (got.total_records, got.total_data_issues) == (len(lines), len(issues))
    assert got.null_rate_pct == near(100 * nulls / (20 * len(lines)), 4)
    assert got.payment_failure_rate == near(100 * sum(r.payment_status == "Failed" for r in lines) / len(lines))
    assert got.return_rate == near(100 * sum(bool(r.return_flag) for r in lines) / len(lines))


def test_segments(spark, odd_dir, odd_dataset, lines):
    segment = {r.customer_id: r.customer_segment for r in odd_dataset.clean["customers"].collect()}
    buyers = {r.customer_id for r in lines if r.customer_id is not None}
    got = {r.customer_segment: r.customers for r in aj.segment_breakdown(spark, odd_dir).collect()}
    assert got == Counter(segment[b] for b in buyers if segment.get(b) is not None)

    attached = aj.attach_segment_job(spark, odd_dir).collect()
    assert Counter(map(tuple, attached)) == Counter((r.order_id, r.customer_id, segment.get(r.customer_id)) for r in lines)


def latest_stock(odd_dataset) -> dict:
    """The last stock figure of each product and store, by date, then place in the export."""
    stock = {}
    rows = odd_dataset.clean["inventory"].collect()
    for r in sorted((r for r in rows if r.snapshot_date), key=lambda r: (r.snapshot_date, r._row)):
        if r.product_id is not None and r.store_id is not None:
            pair = (r.product_id, r.store_id)
            stock[pair] = stock.get(pair) if r.stock_on_hand is None else r.stock_on_hand
    return stock


def test_inventory_turnover(spark, odd_dir, odd_dataset, lines):
    stock = [x for x in latest_stock(odd_dataset).values() if x is not None]
    units = sum(r.qty or 0 for r in lines)
    (got,) = aj.inventory_turnover(spark, odd_dir).collect()
    assert got.units_sold == units
    assert got.avg_stock == near(sum(stock) / len(stock))
    assert got.inventory_turnover == near(units / got.avg_stock)


def test_dashboard_repeats_every_family(spark, odd_dir, issues):
    rows = aj.kpi_dashboard(spark, odd_dir).collect()
    got = {(r.family, r.metric, r.member): r.value_text or r.value for r in rows}
    assert len(got) == len(rows)
    expected = {}
    for family, job in {
        "business": aj.business_kpis, "inventory": aj.inventory_kpis, "customer": aj.customer_kpis,
        "promotion": aj.promotion_kpis, "data_quality": aj.data_quality_kpis,
    }.items():
        (row,) = job(spark, odd_dir).collect()
        expected |= {(family, name, None): value for name, value in row.asDict().items()}
    expected["inventory", "inventory_turnover", None] = aj.inventory_turnover(spark, odd_dir).first().inventory_turnover
    channels = aj.channel_kpis(spark, odd_dir).collect()
    for r in channels:
        expected |= {("channel", name, r.channel): r[name] for name in ("revenue", "share_pct", "orders", "aov")}
    expected["channel", "total_channels", None] = len(channels)
    expected["channel", "best_performing_channel", None] = next(r.channel for r in channels if r.is_best)
    for r in aj.segment_breakdown(spark, odd_dir).collect():
        expected["customer", "segment_customers", r.customer_segment] = r.customers
    expected |= {("data_quality", "issues_by_type", m): n for m, n in ranked(i.issue_type for i in issues)}
    expected |= {("data_quality", "issues_by_department", m): n for m, n in ranked(i.department for i in issues)}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == (value if isinstance(value, str) else pytest.approx(value)), key


def test_issue_log_filter(spark, odd_dir, issues):
    chosen = {"tables": ["sales", "inventory"], "departments": [issues[0].department]}
    (got,) = cj.issue_log_filter(spark, odd_dir, **chosen).collect()
    shown = sum(i.table in chosen["tables"] and i.department in chosen["departments"] for i in issues)
    assert (got.shown, got.total) == (shown, len(issues))
