"""Differences between cleaning runs."""

from souqflow.operators.run_changes import cell_changes, unequal_ranges
from souqflow.plans.cleaning_jobs import STRICTER_RULES, compare_cleaning_runs
from souqflow.config import CleaningRules
from souqflow.schemas import CLEAN_COLUMNS

SCHEMA = "_row long, name string, size double"


def changes(spark, first, second):
    sides = spark.createDataFrame(first, SCHEMA), spark.createDataFrame(second, SCHEMA), ["name", "size"]
    ranges = unequal_ranges(*sides, range_rows=10)
    found = {tuple(r) for r in cell_changes(*sides, ranges, range_rows=10).collect()}
    return sorted(r[0] for r in ranges.collect()), found


def test_exactly_the_planted_changes(spark):
    first = [(i, f"n{i}", float(i)) for i in range(100)]
    second = list(first)
    second[5], second[7], second[42] = (5, None, 5.0), (7, "N7", 8.0), (42, "n42", None)
    del second[99]
    first[20], second[20] = (20, None, -0.0), (20, None, 0.0)
    ranges, found = changes(spark, first, second)
    assert set(ranges) - {2} == {0, 4, 9}
    expected = {
        (5, "name", "changed", "n5", None), (7, "name", "changed", "n7", "N7"), (7, "size", "changed", "7.0", "8.0"),
        (42, "size", "changed", "42.0", None), (99, None, "only_first", None, None),
    }
    assert found == expected
    swap = {"only_first": "only_second"}
    assert changes(spark, second, first)[1] == {(r, c, swap.get(k, k), b, a) for r, c, k, a, b in expected}
    assert changes(spark, first, first) == ([], set()) and changes(spark, [], []) == ([], set())


def test_a_value_that_moves_to_another_column(spark):
    schema = "_row long, a string, b string"
    sides = spark.createDataFrame([(0, "x", None)], schema), spark.createDataFrame([(0, None, "x")], schema), ["a", "b"]
    assert cell_changes(*sides, unequal_ranges(*sides)).count() == 2


def test_changed_rules_against_the_published_run(spark, odd_dir, odd_dataset):
    found = compare_cleaning_runs(spark, odd_dir).collect()
    by_cell = {(r.table_name, r.row_number, r.column_name): r for r in found}
    assert len(by_cell) == len(found)
    stock = {r._row: r for r in odd_dataset.clean["inventory"].collect()}
    capped = {k for k, r in stock.items() if (r.stock_on_hand or 0) > STRICTER_RULES.stock_max and r.snapshot_date.year == 2024}
    assert capped == {r.row_number for r in found if r.table_name == "inventory" and r.column_name == "stock_on_hand"}
    gone = {r.row_number for r in found if r.table_name == "inventory" and r.change == "only_first"}
    assert gone == {k for k, r in stock.items() if r.snapshot_date.year != 2024}
    sales = {r._row: r for r in odd_dataset.clean["sales"].collect()}
    lower = {r.row_number for r in found if r.table_name == "sales" and r.column_name == "qty"}
    assert lower and lower == {k for k, r in sales.items() if (r.qty or 0) > 10 and r.order_time.year == 2024}
    assert {r.column_name for r in found} - {None} <= set(sum(CLEAN_COLUMNS.values(), []))
    assert compare_cleaning_runs(spark, odd_dir, CleaningRules()).count() == 0
