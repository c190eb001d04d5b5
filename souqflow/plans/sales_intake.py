"""Clean sales exports one after another, without parsing earlier ones again.

Most clean rows never change once their export is in. Two kinds can: a row
without a discount takes its store's median, which moves with later orders, and
a dropped copy of an order tells the size of its group. These open rows are
kept apart with their parsed values and completed anew after each export; all
others are written once.

What later exports need of earlier ones is kept as counts that add up: the first
position and number of rows of each order, and how often each store gave each
discount.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqflow.functions.timestamps import with_date_rules
from souqflow.operators import cleaning
from souqflow.operators.model import broadcast_if_small
from souqflow.plans.workspace import new_run_id, stage, work_root
from souqflow.schemas import CLEAN_COLUMNS

COLUMNS = CLEAN_COLUMNS["sales"]
REPORT = "export_no int, original_rows long, cleaned_rows long, issues long, new_rows long, restated_rows long"
# Also in a written report: when it was written, and the totals of all settled rows.
TOTALS = "run_time string, settled_rows long, settled_issues long"


class SalesIntake:
    """The clean sales table and its issue log, brought up to date by `add`.

    Each export has a folder of its own under `root`, and its one-row `report`
    is written last. A stopped `add` leaves no report: the intake opened again
    is as it was before, and the same export can be added once more.
    """

    def __init__(self, spark: SparkSession, products: DataFrame, root: str | None = None):
        """`products` is the clean catalogue. Pass the `root` of an earlier
        intake to continue it."""
        self.spark, self.products = spark, products
        self.exports = 0
        if root:
            self.exports = spark.read.schema(REPORT).parquet(f"{root}/*/report").agg(F.max("export_no")).first()[0]
        self.root = root or f"{work_root(spark)}/sales_intake/{new_run_id()}"

    def _path(self, name: str, export: int) -> str:
        return f"{self.root}/{export:06d}/{name}"

    def _all(self, name: str) -> DataFrame:
        """A table that every export has written a part of."""
        return self.spark.read.parquet(*[self._path(name, i) for i in range(1, self.exports + 1)])

    def _annotated(self) -> DataFrame:
        return self._all("settled").unionByName(self.spark.read.parquet(self._path("open", self.exports)))

    def clean(self) -> DataFrame:
        """The clean sales of all exports so far, with their position `_row`."""
        return cleaning.clean_rows(self._annotated(), COLUMNS)

    def issues(self) -> DataFrame:
        """The issue log of all exports so far, as of the last one."""
        added = self.spark.read.parquet(self._path("report", self.exports)).first().run_time
        return cleaning.issue_rows(self._annotated(), added)

    def report(self) -> DataFrame:
        """One row per export: totals after it, its own clean rows, and the
        clean rows of earlier exports that it changed."""
        return self._all("report").drop("run_time", "settled_rows", "settled_issues")

    def add(self, raw: DataFrame) -> None:
        """Take in an export. `_row` continues the positions of earlier ones."""
        before, no = self.exports, self.exports + 1
        keep = lambda df, name: stage(df, self._path(name, no))
        parsed = keep(cleaning.parse_sales(raw).drop("ot_parse_issue", "ot_repaired", "ot_year_issue"), "parsed")
        parsed = cleaning.with_order_keys(with_date_rules(parsed, "order_time", "ot"))
        orders = parsed.filter("_k2 = -1").groupBy("_k1", "_k2")
        new_orders = keep(orders.agg(F.min("_row").alias("first"), F.count(F.lit(1)).alias("n")), "orders")
        self.exports = no
        try:
            repeated = keep(self._repeated(new_orders), "repeated")
            rows = cleaning.dedupe_sales(parsed, broadcast_if_small(repeated))
            alive = F.col("_drop").isNull()
            given = rows.filter(alive & F.col("discount_pct").isNotNull())
            keep(given.groupBy("store_id", "discount_pct").agg(F.count(F.lit(1)).alias("n")), "discounts")
            medians = keep(self._medians(), "medians")
            may_change = (alive & F.col("discount_pct").isNull()) | F.coalesce(F.col("_drop") == "DUPLICATE_ORDER", F.lit(False))
            open_rows = rows.filter(may_change)
            if before:
                open_rows = open_rows.unionByName(self._regrouped(self._path("open_rows", before), repeated))
            open_rows = keep(open_rows, "open_rows")
            annotated = lambda some: cleaning.annotate_sales(some, self.products, medians).select(*COLUMNS, "_row", "_drop", "_issues")
            settled = keep(annotated(rows.filter(~may_change)), "settled")
            opened = keep(annotated(open_rows), "open")
            counts = parsed.count(), rows.filter(alive).count(), self._restated(opened, before)
            self._write_report(before, *counts, settled, opened)
        except BaseException:
            self.exports = before
            raise

    def _repeated(self, new_orders: DataFrame) -> DataFrame:
        """The orders of this export that several rows of any export share."""
        touched = self._all("orders").join(new_orders.select("_k1", "_k2"), ["_k1", "_k2"], "left_semi")
        groups = touched.groupBy("_k1", "_k2").agg(F.min("first").alias("kept_row_number"), F.sum("n").alias("group_size"))
        return groups.filter("group_size > 1")

    def _medians(self) -> DataFrame:
        counts = self._all("discounts").groupBy("store_id", "discount_pct").agg(F.sum("n").alias("n"))
        return counts.groupBy("store_id").agg(F.percentile("discount_pct", F.lit(0.5), F.col("n")).alias("_store_median"))

    def _regrouped(self, path: str, repeated: DataFrame) -> DataFrame:
        """Earlier open rows; dropped copies with the new size of their group."""
        rows = self.spark.read.parquet(path)
        grown = repeated.select(F.col("kept_row_number"), F.col("group_size").alias("_grown"))
        out = rows.join(broadcast_if_small(grown), "kept_row_number", "left")
        return out.withColumn("group_size", F.coalesce("_grown", "group_size")).select(*rows.columns)

    def _restated(self, opened: DataFrame, before: int) -> int:
        if not before:
            return 0
        side = lambda df, name: df.filter("_drop is null").select("_row", F.struct(*COLUMNS).alias(name))
        both = side(self.spark.read.parquet(self._path("open", before)), "old").join(side(opened, "new"), "_row")
        return both.filter(~F.col("old").eqNullSafe(F.col("new"))).count()

    def _write_report(
        self, before: int, rows: int, new_rows: int, restated: int, settled: DataFrame, opened: DataFrame
    ) -> None:
        """Settled rows stay as they are, so only this export's are counted and added to the last totals."""
        last = self.spark.read.parquet(self._path("report", before)).first() if before else None
        clean_and_issues = [
            F.count(F.when(F.col("_drop").isNull(), 1)), F.coalesce(F.sum(F.size("_issues")), F.lit(0)).cast("long")
        ]
        done, done_issues = settled.agg(*clean_and_issues).first()
        if last:
            rows, done, done_issues = rows + last.original_rows, done + last.settled_rows, done_issues + last.settled_issues
        still, still_issues = opened.agg(*clean_and_issues).first()
        now = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        row = (before + 1, rows, done + still, done_issues + still_issues, new_rows, restated, now, done, done_issues)
        stage(self.spark.createDataFrame([row], f"{REPORT}, {TOTALS}").coalesce(1), self._path("report", before + 1))


def take_in_exports(spark: SparkSession, exports: list[DataFrame], products: DataFrame) -> SalesIntake:
    """Add sales exports in turn to a new intake."""
    intake = SalesIntake(spark, products)
    for export in exports:
        intake.add(export)
    return intake
