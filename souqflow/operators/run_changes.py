"""Differences between two versions of a clean table, cell by cell.

Rows belong together by `_row`, their position in the export. Ranges of rows
are compared by digests first, so only rows of unequal ranges are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqflow.operators.model import broadcast_if_small

RANGE_ROWS = 4096


def _with_range(rows: DataFrame, range_rows: int) -> DataFrame:
    return rows.withColumn("_range", F.expr(f"_row div {range_rows}"))


def unequal_ranges(first: DataFrame, second: DataFrame, columns: list[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """`_range` of every range of `range_rows` positions whose rows differ.

    A range's digest is its row count and two 64-bit hashes over all its
    values. Hashes skip nulls, so where the nulls are is hashed as well.
    """
    nulls = [F.col(c).isNull() for c in columns]

    def digests(rows: DataFrame, side: str) -> DataFrame:
        hashes = [F.xxhash64("_row", *columns, *nulls), F.xxhash64(*nulls, *columns, "_row")]
        digest = F.struct(F.count(F.lit(1)), *map(F.bit_xor, hashes))
        return _with_range(rows, range_rows).groupBy("_range").agg(digest.alias(side))

    both = digests(first, "one").join(digests(second, "other"), "_range", "full")
    return both.filter(~F.col("one").eqNullSafe(F.col("other"))).select("_range")


def cell_changes(
    first: DataFrame, second: DataFrame, columns: list[str], ranges: DataFrame, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """One row per difference within `ranges`: `row_number`, `column_name`,
    `change`, `first_value` and `second_value` (as text).

    `change` is only_first or only_second for a row that one side lacks, with
    no column name, and changed for a value. Null equals null.
    """
    ranges = broadcast_if_small(ranges)

    def side(rows: DataFrame, name: str) -> DataFrame:
        rows = _with_range(rows, range_rows).join(ranges, "_range", "left_semi")
        return rows.select("_row", F.struct(*columns).alias(name))

    both = side(first, "one").join(side(second, "other"), "_row", "full")

    def change(kind: str, column: str | None = None):
        text = lambda side: (F.col(side)[column] if column else F.lit(None)).cast("string")
        return F.struct(
            F.lit(column).cast("string").alias("column_name"), F.lit(kind).alias("change"),
            text("one").alias("first_value"), text("other").alias("second_value"),
        )

    cells = [F.when(~F.col("one")[c].eqNullSafe(F.col("other")[c]), change("changed", c)) for c in columns]
    found = (
        F.when(F.col("other").isNull(), F.array(change("only_first")))
        .when(F.col("one").isNull(), F.array(change("only_second")))
        .otherwise(F.array_compact(F.array(*cells)))
    )
    return both.select(F.col("_row").alias("row_number"), F.inline(found))
