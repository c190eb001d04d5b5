"""Stockout episodes and the stock at each order against sorted loops."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from souqflow.operators.kpis import inventory_kpis
from souqflow.operators.stock_history import stock_at_order, stockout_episodes

SNAPSHOT = "product_id string, store_id string, snapshot_date timestamp_ntz, stock_on_hand int, _row long"
SALE = "order_id string, product_id string, store_id string, order_time timestamp_ntz, qty int, payment_status string, _row long"
DAY = datetime(2024, 12, 1)


def test_unknown_days_neither_end_nor_lengthen_an_episode(spark):
    stock = [0, None, 0, 4, 0]
    rows = [("P", "S", DAY + timedelta(i), x, i) for i, x in enumerate(stock)]
    rows += [("P", "T", DAY, 0, 1), ("P", "T", DAY, 3, 2), ("P", "T", DAY, None, 3)]  # the later row wins
    found = sorted(map(tuple, stockout_episodes(spark.createDataFrame(rows, SNAPSHOT)).collect()))
    day = lambda i: (DAY + timedelta(i)).date()
    assert found == [("P", "S", day(0), day(2), 2, False), ("P", "S", day(4), day(4), 1, True)]


def test_episodes_equal_a_loop_and_the_stock_kpis(odd_dataset):
    inventory = odd_dataset.clean["inventory"]
    days = defaultdict(dict)
    for r in sorted(inventory.collect(), key=lambda r: (r.snapshot_date, r._row)):
        if r.stock_on_hand is not None:
            days[r.product_id, r.store_id][r.snapshot_date.date()] = r.stock_on_hand
    expected = []
    for pair, known in days.items():
        run = []
        for day, stock in [*known.items(), (None, 1)]:
            if stock == 0:
                run.append(day)
            elif run:
                expected.append((*pair, run[0], run[-1], len(run), run[-1] == max(known)))
                run = []
    found = sorted(map(tuple, stockout_episodes(inventory).collect()))
    assert found == sorted(expected) and found
    assert sum(r[-1] for r in found) == inventory_kpis(inventory).first().zero_stock_items


def at_order(sales, inventory):
    reports = defaultdict(list)
    for r in inventory:
        if r.stock_on_hand is not None:
            reports[r.product_id, r.store_id].append((r.snapshot_date, r._row, r.stock_on_hand))
    paid = [r for r in sales if r.payment_status == "Paid"]
    sold = defaultdict(list)
    for r in paid:
        sold[r.product_id, r.store_id].append((r.order_time, r.qty or 0))
    for r in paid:
        earlier = [x for x in reports[r.product_id, r.store_id] if x[0] <= r.order_time]
        if earlier:
            at, _, stock = max(earlier)
            since = sum(q for t, q in sold[r.product_id, r.store_id] if at <= t <= r.order_time)
            yield (r.order_id, at, stock, since, since > stock)
        else:
            yield (r.order_id, None, None, None, None)


def test_stock_at_order_equals_a_loop(spark):
    # Made-up orders of a best seller and others, over months with and without reports.
    import random

    rng = random.Random(9)
    moment = lambda: datetime(2024, 1, 1) + timedelta(hours=12 * rng.randrange(700))
    pairs = [("P1", "S1")] * 6 + [("P1", "S2"), ("P2", "S1"), ("P3", "S1"), (None, "S1")]
    sales = [(f"O{i}", *rng.choice(pairs), moment(), rng.choice([1, 2, 5, None]), rng.choice(["Paid", "Paid", "Failed"]), i) for i in range(900)]
    reports = [(*rng.choice(pairs[:8]), moment(), rng.choice([0, 3, 8, None]), i) for i in range(60)]
    sales, reports = spark.createDataFrame(sales, SALE), spark.createDataFrame(reports, SNAPSHOT)
    found = sorted(map(tuple, stock_at_order(sales, reports).collect()))
    assert found == sorted(at_order(sales.collect(), reports.collect()))
    assert any(r[-1] for r in found) and any(r[-1] is False for r in found)


def test_stock_at_order_of_the_odd_tables(odd_dataset):
    sales, inventory = odd_dataset.clean["sales"], odd_dataset.clean["inventory"]
    found = sorted(map(tuple, stock_at_order(sales, inventory).collect()), key=str)
    assert found == sorted(at_order(sales.collect(), inventory.collect()), key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SNAPSHOT)
    assert stockout_episodes(none).count() == 0
    assert stock_at_order(spark.createDataFrame([], SALE), none).count() == 0
    one = spark.createDataFrame([("O", "P", "S", DAY, 1, "Paid", 0)], SALE)
    assert [tuple(r) for r in stock_at_order(one, none).collect()] == [("O", None, None, None, None)]
