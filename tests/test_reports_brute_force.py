"""Report and promotion-input jobs against brute-force recomputation on the odd rows."""

from collections import Counter, defaultdict
from datetime import datetime
from statistics import median

import pytest

from souqflow.plans import analytics_jobs as aj
from souqflow.plans.analytics_jobs import enriched


@pytest.fixture(scope="module")
def lines(odd_dataset):
    return [r.asDict() for r in enriched(odd_dataset).collect()]


@pytest.fixture(scope="module")
def paid(lines):
    return [r for r in lines if r["payment_status"] == "Paid"]


def _price(r):
    return float(r["selling_price_aed"] or 0)


def test_revenue_hierarchy(spark, odd_dir, paid):
    leaves = defaultdict(float)
    for r in paid:
        if r["city"] and r["channel"] and r["category"]:
            leaves[(r["city"], r["channel"], r["category"])] += _price(r)
    got = {(r.level, r.city, r.channel, r.category): r.revenue for r in aj.revenue_hierarchy(spark, odd_dir).collect()}
    for (c, ch, cat), v in leaves.items():
        assert got[(3, c, ch, cat)] == pytest.approx(v)
    for c in {k[0] for k in leaves}:
        assert got[(1, c, None, None)] == pytest.approx(sum(v for k, v in leaves.items() if k[0] == c))
    assert len(got) == len(leaves) + len({k[:2] for k in leaves}) + len({k[0] for k in leaves})


def test_category_channel_pivot(spark, odd_dir, paid):
    rows = [r for r in paid if r["category"] and r["channel"]]
    cells = defaultdict(float)
    for r in rows:
        cells[(r["category"], r["channel"])] += _price(r)
    cats, chans = {r["category"] for r in rows}, {r["channel"] for r in rows}
    got = {(r.category, r.channel): r for r in aj.category_channel_pivot(spark, odd_dir).collect()}
    assert set(got) == {(a, b) for a in cats for b in chans}
    for key, r in got.items():
        assert r.revenue == pytest.approx(cells.get(key, 0.0))
        assert r.label.startswith("AED") or r.label.startswith("-AED")


def test_category_margin_and_bands(spark, odd_dir, paid):
    rev, margin = defaultdict(float), defaultdict(float)
    for r in paid:
        if r["category"]:
            rev[r["category"]] += float(r["revenue"] or 0)
            if r["revenue"] is not None and r["cogs"] is not None:
                margin[r["category"]] += float(r["revenue"] - r["cogs"])
    got = {r.category: r for r in aj.category_margin(spark, odd_dir).collect()}
    order = sorted(rev, key=lambda c: (round(100 * margin[c] / rev[c], 1), c))
    for rank, c in enumerate(order, start=1):
        pct = round(100 * margin[c] / rev[c], 1)
        assert got[c].margin_pct == pytest.approx(pct) and got[c].rank == rank
        assert got[c].band == ("good" if pct >= 30 else "warning" if pct >= 20 else "danger")


def test_growth_share_matrix(spark, odd_dir, paid):
    split = datetime(2024, 7, 1)
    before, after, rev = defaultdict(float), defaultdict(float), defaultdict(float)
    for r in paid:
        if r["channel"]:
            rev[r["channel"]] += _price(r)
            (after if r["order_time"] >= split else before)[r["channel"]] += _price(r)
    total = sum(rev.values())
    for r in aj.channel_bcg_matrix(spark, odd_dir).collect():
        share = 100 * rev[r.channel] / total
        growth = 100 * (after[r.channel] - before[r.channel]) / before[r.channel]
        assert r.market_share == pytest.approx(share) and r.growth_rate == pytest.approx(growth)
        want = {(True, True): "Stars", (False, True): "Question Marks", (True, False): "Cash Cows", (False, False): "Dogs"}
        assert r.quadrant == want[(share >= 50, growth >= 10)]


def test_city_and_channel_revenue(spark, odd_dir, paid):
    city = defaultdict(float)
    for r in paid:
        if r["city"]:
            city[r["city"]] += _price(r)
    got = {r.city: r.revenue for r in aj.revenue_by_city(spark, odd_dir).collect()}
    assert got == pytest.approx(dict(city))
    shares = [r.share_pct for r in aj.revenue_share_by_channel(spark, odd_dir).collect()]
    assert sum(shares) == pytest.approx(100.0)


def test_stock_risk_and_lowest_coverage(spark, odd_dir, odd_dataset):
    latest = {(r.product_id, r.store_id): r for r in aj.latest_inventory_job(spark, odd_dir).collect()}
    stores = {r.store_id: r for r in odd_dataset.clean["stores"].collect()}
    counts = Counter()
    risky = Counter()
    for (p, s), r in latest.items():
        if s not in stores:
            continue
        at_risk = r.stock_on_hand is not None and r.reorder_point is not None and r.stock_on_hand <= r.reorder_point
        for dim in ("city", "channel"):
            member = getattr(stores[s], dim)
            counts[(dim, member)] += 1
            risky[(dim, member)] += at_risk
    for r in aj.stock_risk_distribution(spark, odd_dir).collect():
        assert (r.total, r.at_risk_count) == (counts[(r.dimension, r.member)], risky[(r.dimension, r.member)])
    low = sorted(
        ((r.stock_on_hand / (r.reorder_point or 1), p, s) for (p, s), r in latest.items()
         if r.stock_on_hand is not None and r.reorder_point is not None and r.stock_on_hand <= r.reorder_point),
    )[:10]
    got = [(r.stock_coverage, r.product_id, r.store_id) for r in aj.lowest_stock_coverage(spark, odd_dir).orderBy("rank").collect()]
    assert [g[1:] for g in got] == [w[1:] for w in low]
    assert [g[0] for g in got] == pytest.approx([w[0] for w in low])


def test_filter_options(spark, odd_dir, odd_dataset):
    stores = odd_dataset.clean["stores"].collect()
    products = odd_dataset.clean["products"].collect()
    got = defaultdict(list)
    for r in aj.filter_options(spark, odd_dir).orderBy("dimension", "position").collect():
        got[r.dimension].append(r.value)
    assert got["city"] == ["All"] + sorted({s.city for s in stores})
    assert got["category"] == ["All"] + sorted({p.category for p in products})
    assert got["brand"] == ["All"] + sorted({p.brand for p in products if p.brand is not None})[:20]


def test_approximate_aggregates_within_bounds(spark, odd_dir, lines, odd_dataset):
    exact = defaultdict(set)
    for r in lines:
        if r["customer_id"] and r["city"] and r["channel"]:
            exact[(r["city"], r["channel"])].add(r["customer_id"])
    for r in aj.approx_unique_customers(spark, odd_dir).collect():
        n = len(exact[(r.city, r.channel)])
        assert abs(r.customers_est - n) <= 0.05 * n
    survivors = odd_dataset.annotated["sales"].filter("_drop is null and raw_discount_pct is not null").collect()
    by_store = defaultdict(list)
    for r in survivors:
        by_store[r.store_id].append(r.raw_discount_pct)
    for r in aj.approx_store_discount_median(spark, odd_dir).collect():
        vals = by_store[r.store_id]
        assert r.rows == len(vals)
        assert sum(v <= r.median_est for v in vals) >= 0.49 * len(vals)
        assert sum(v >= r.median_est for v in vals) >= 0.49 * len(vals)
        assert r.median_est in vals or r.median_est == median(vals)


def test_raw_clean_comparison(spark, odd_dir, odd_dataset):
    got = aj.raw_clean_comparison(spark, odd_dir).collect()
    raw = [r for r in got if r.side == "raw"]
    clean = sorted((r for r in got if r.side == "clean"), key=lambda r: r.position)
    assert [r.position for r in sorted(raw, key=lambda r: r.position)] == list(range(100))
    first_clean = odd_dataset.clean["sales"].orderBy("_row").limit(100).collect()
    assert [r.order_id for r in clean] == [r.order_id for r in first_clean]
