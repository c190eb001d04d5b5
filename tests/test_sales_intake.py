"""Sales exports taken in one after another against one cleaning of them all."""

import pytest

from souqflow.operators import cleaning
from souqflow.plans.sales_intake import COLUMNS, SalesIntake
from souqflow.sources.raw import read_raw


def rows(df):
    return sorted(map(repr, df.collect()))


def test_each_export_leaves_what_a_full_cleaning_gives(spark, odd_dir, odd_dataset):
    raw, products = read_raw(spark, odd_dir, "sales"), odd_dataset.clean["products"]
    n = raw.count()
    cuts = [0, n // 3, n // 3, n // 2, n]  # the second export is empty
    intake, before = SalesIntake(spark, products), {}
    for no, (start, end) in enumerate(zip(cuts, cuts[1:]), 1):
        if no == 3:
            intake = SalesIntake(spark, products, intake.root)
        intake.add(raw.filter(f"_row >= {start} and _row < {end}"))
        so_far = cleaning.annotate_sales(cleaning.annotate_sales_rows(raw.filter(f"_row < {end}")), products)
        expected = cleaning.clean_rows(so_far, COLUMNS).collect()
        assert rows(intake.clean()) == sorted(map(repr, expected))
        log = cleaning.issue_rows(so_far, "").drop("timestamp")
        assert rows(intake.issues().drop("timestamp")) == rows(log)
        after = {r._row: r for r in expected}
        restated = sum(before[k] != after[k] for k in before)
        last = intake.report().filter(f"export_no = {no}").first()
        assert tuple(last) == (no, end, len(after), log.count(), len(after) - len(before), restated)
        before = after
    assert sum(r.restated_rows for r in intake.report().collect()) > 0


def test_a_failed_export_can_be_added_again(spark, odd_dir, odd_dataset):
    raw = read_raw(spark, odd_dir, "sales").filter("_row < 50")
    intake = SalesIntake(spark, odd_dataset.clean["products"].drop("base_price_aed"))
    with pytest.raises(Exception, match="base_price_aed"):
        intake.add(raw)
    intake.products = odd_dataset.clean["products"]
    intake.add(raw)
    assert intake.exports == 1 and intake.report().first().original_rows == 50
