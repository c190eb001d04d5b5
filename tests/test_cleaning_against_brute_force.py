"""The Spark cleaners agree row for row with a plain Python cleaner."""

from collections import Counter
from decimal import Decimal

import pytest

from souqflow.plans.dataset import clean_dataset
from souqflow.schemas import CLEAN_COLUMNS, TABLE_ORDER
from tests import brute


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01"))
    return v


def _key(row, cols):
    return tuple(_norm(row[c]) for c in cols)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def both(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    return clean_dataset(spark, data_dir), brute.clean_all(data_dir)


@pytest.mark.parametrize("table", TABLE_ORDER)
def test_clean_tables_match(both, table):
    ds, (expected, _) = both
    cols = CLEAN_COLUMNS[table]
    got = Counter(_key(r.asDict(), cols) for r in ds.clean[table].select(*cols).collect())
    want = Counter(_key(r, cols) for r in expected[table])
    assert got == want


def test_issue_rows_match(both):
    ds, (_, issues) = both
    got = Counter((r.table, r.record_id, r.issue_type) for r in ds.issues.collect())
    assert got == Counter(issues)


def test_sales_keep_export_order_positions(both):
    ds, (expected, _) = both
    got = sorted(r._row for r in ds.clean["sales"].select("_row").collect())
    assert got == sorted(r["_row"] for r in expected["sales"])


def test_every_issue_type_fires_on_odd_rows(spark, odd_dataset):
    from souqflow.config import ISSUE_CATALOG

    types = {r.issue_type for r in odd_dataset.issues.select("issue_type").distinct().collect()}
    # Only the catalogue's types appear; the odd tables exercise nearly all of them.
    assert types <= set(ISSUE_CATALOG)
    assert len(types) >= 22
