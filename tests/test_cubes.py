"""Cubes and running totals against the single KPI jobs, and retention against a loop."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from souqflow.operators import cubes, kpis


@pytest.fixture(scope="module")
def lines(spark, odd_dataset):
    return spark.createDataFrame(odd_dataset.enriched.collect(), odd_dataset.enriched.schema).repartition(4).cache()


def test_any_range_is_the_difference_of_two_days(lines):
    totals = cubes.kpi_running_totals(lines).cache()
    last = totals.agg(F.max("date")).first()[0]
    for first, end, where in [
        (date(2020, 1, 1), last, "true"),
        (date(2024, 3, 5), date(2024, 7, 9), "city = 'Dubai'"),
        (date(2024, 11, 2), date(2024, 11, 2), "channel = 'Web' and category = 'Toys'"),
    ]:
        sign = F.when(F.col("date") == end, 1).when(F.col("date") == F.date_sub(F.lit(first), 1), -1)
        names = totals.columns[5:]
        got = totals.filter(where).filter(sign.isNotNull()).agg(*[F.sum(sign * F.col(c)).alias(c) for c in names]).first()
        rows = lines.filter(where).filter(F.to_date("order_time").between(first, end))
        want = kpis.finance_figures(rows).first()
        for c in ("gross_revenue", "refund_amount", "cogs", "total_orders"):
            assert got[c] == pytest.approx(want[c]), c
        assert got.gross_revenue / (got.revenue_rows or 1) == pytest.approx(want.avg_order_value, abs=0.006)
        assert got.discount_sum / (got.discount_rows or 1) == pytest.approx(want.avg_discount_pct, abs=0.006)


def test_customer_cube_equals_the_customer_kpis_of_each_filter(lines):
    cube = {tuple(r)[:4]: tuple(r)[4:] for r in cubes.customer_kpi_cube(lines).collect()}
    brand = lines.filter("brand is not null").first().brand
    choices = [("All", "All", "All", None), ("Dubai", "All", "All", None), ("All", "Web", "Toys", None), ("Sharjah", "App", "Books", None), ("All", "All", "All", brand)]
    for choice in choices:
        rows = lines
        for name, member in zip(cubes.DIMENSIONS, choice):
            rows = rows if member in ("All", None) else rows.filter(F.col(name) == member)
        orders = rows.filter("payment_status = 'Paid'").select("order_id").distinct().filter("order_id is not null").count()
        assert cube[choice] == (*kpis.customer_kpis(rows).first(), orders), choice
    assert len(cube) == len(set(cube)) > 100


def test_retention_equals_a_loop(odd_dataset):
    sales = [r for r in odd_dataset.clean["sales"].collect() if r.customer_id is not None]
    month = lambda r: r.order_time.year * 12 + r.order_time.month
    won, active, paid = {}, defaultdict(set), defaultdict(float)
    for r in sales:
        won[r.customer_id] = min(month(r), won.get(r.customer_id, 1 << 30))
    for r in sales:
        key = won[r.customer_id], month(r)
        active[key].add(r.customer_id)
        if r.payment_status == "Paid" and None not in (r.selling_price_aed, r.qty):
            paid[key] += float(r.selling_price_aed * r.qty)
    last = max(month(r) for r in odd_dataset.clean["sales"].collect())
    size = defaultdict(int)
    for m in won.values():
        size[m] += 1
    expected = {(m, k): (n, len(active[m, m + k]), paid[m, m + k]) for m, n in size.items() for k in range(last - m + 1)}
    found = cubes.customer_retention(odd_dataset.clean["sales"]).collect()
    assert len(found) == len(expected)
    for r in found:
        n, k, revenue = expected[r.cohort_month.year * 12 + r.cohort_month.month, r.months_since]
        assert (r.cohort_customers, r.active_customers) == (n, k)
        assert (r.retention_pct, r.paid_revenue) == pytest.approx((100 * k / n, revenue))
    assert sum(size.values()) == kpis.customer_kpis(odd_dataset.enriched).first().unique_customers


def test_empty_tables(lines, odd_dataset):
    none = lines.limit(0)
    for job in (cubes.kpi_running_totals, cubes.customer_kpi_cube):
        assert job(none).count() == 0
    assert cubes.customer_retention(odd_dataset.clean["sales"].limit(0)).count() == 0


def test_choices_of_the_customer_cube_stay_where_their_customer_is(lines):
    """The 16 rows that each customer's sums become are added up before any exchange."""
    plan = cubes.customer_kpi_cube(lines)._jdf.queryExecution().executedPlan().toString()
    after_choices, found, _ = plan.partition("Generate explode")
    assert found and after_choices.count("Exchange hashpartitioning") == 1
