"""Audit reports over annotated tables and the issue log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqflow.functions.numeric import round_even
from souqflow.schemas import TABLE_ORDER


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def cleaning_stats(annotated: dict[str, DataFrame]) -> DataFrame:
    """Per table: raw rows, clean rows and removed rows; for sales also the
    rows dropped for their time (`timestamps_fixed`) and the number of order ids
    repeated among time-valid rows (`duplicates_removed`)."""
    frames = []
    for t in TABLE_ORDER:
        df = annotated[t]
        alive = F.col("_drop").isNull()
        if t == "sales":
            extra = [
                F.count_if(F.col("_drop") == "NO_VALID_DATE").alias("timestamps_fixed"),
                F.count_if(
                    (F.col("group_size") > 1) & (F.col("_row") == F.col("kept_row_number"))
                ).alias("duplicates_removed"),
            ]
        else:
            extra = [
                F.lit(None).cast("long").alias("timestamps_fixed"),
                F.lit(None).cast("long").alias("duplicates_removed"),
            ]
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("original"),
                F.count_if(alive).alias("cleaned"),
                *extra,
            ).select(
                F.lit(t).alias("table_name"),
                "original",
                "cleaned",
                (F.col("original") - F.col("cleaned")).alias("removed"),
                F.col("timestamps_fixed").cast("long"),
                F.col("duplicates_removed").cast("long"),
            )
        )
    return _union(frames)


def cleaning_summary(issues: DataFrame, stats: DataFrame) -> DataFrame:
    """Issue totals by type, table, action and department, plus the share of
    outlier issues among all raw rows (`outlier_percentage`)."""
    members = F.array(
        *[
            F.struct(F.lit(dim).alias("dimension"), F.col(dim).alias("member"))
            for dim in ("issue_type", "table", "action_taken", "department")
        ]
    )
    breakdown = (
        issues.select(F.inline(members))
        .filter(F.col("member").isNotNull())
        .groupBy("dimension", "member")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
    )
    totals = issues.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("issue_type").contains("OUTLIER")).alias("outliers"),
    )
    raw_rows = stats.agg(F.sum("original").alias("raw_rows"))
    head = totals.crossJoin(raw_rows).select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("total").alias("dimension"),
                    F.lit("all").alias("member"),
                    F.col("n").cast("double").alias("value"),
                ),
                F.struct(
                    F.lit("outlier_percentage").alias("dimension"),
                    F.lit("all").alias("member"),
                    round_even(
                        F.lit(100.0) * F.col("outliers")
                        / F.greatest(F.coalesce(F.col("raw_rows"), F.lit(0)), F.lit(1))
                    ).alias("value"),
                ),
            )
        )
    )
    return head.unionByName(breakdown)


def filter_issues(
    issues: DataFrame,
    tables: list[str] | None = None,
    issue_types: list[str] | None = None,
    departments: list[str] | None = None,
) -> DataFrame:
    """Issue rows whose table, type and department are each in their list
    (an empty or absent list does not filter; matching is exact)."""
    cond = F.lit(True)
    for col, values in (("table", tables), ("issue_type", issue_types), ("department", departments)):
        if values:
            cond = cond & F.col(col).isin(*values)
    return issues.filter(cond)


def issue_log_counts(issues: DataFrame, **filters) -> DataFrame:
    """One row: issues shown after the filters, and all issues."""
    cond = F.lit(True)
    for col, key in (("table", "tables"), ("issue_type", "issue_types"), ("department", "departments")):
        values = filters.get(key)
        if values:
            cond = cond & F.col(col).isin(*values)
    return issues.agg(
        F.count_if(F.coalesce(cond, F.lit(False))).alias("shown"),
        F.count(F.lit(1)).alias("total"),
    )


def department_issues(issues: DataFrame) -> DataFrame:
    """Issues per department: total, auto-corrected (action exactly
    Corrected), manual review (the rest) and share of all issues."""
    per = issues.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_issues"),
        F.count_if(F.col("action_taken") == "Corrected").alias("auto_corrected"),
    )
    all_rows = issues.agg(F.count(F.lit(1)).alias("_all"))
    return (
        per.filter(F.col("department").isNotNull())
        .crossJoin(all_rows)
        .select(
            "department",
            "total_issues",
            "auto_corrected",
            (F.col("total_issues") - F.col("auto_corrected")).alias("manual_review"),
            (F.lit(100.0) * F.col("total_issues") / F.col("_all")).alias("share_pct"),
        )
    )


def issue_pareto(issues: DataFrame) -> DataFrame:
    """Issue counts by type, most frequent first, with the cumulative share."""
    counts = issues.groupBy("issue_type").agg(F.count(F.lit(1)).alias("issue_count"))
    # The window runs over one row per issue type (a fixed catalogue), not over issues.
    order = Window.orderBy(F.desc("issue_count"), F.asc("issue_type"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    return counts.select(
        "issue_type",
        "issue_count",
        F.row_number().over(order).cast("int").alias("rank"),
        round_even(
            F.lit(100.0) * F.sum("issue_count").over(running) / F.sum("issue_count").over(everything),
            1,
        ).alias("cumulative_pct"),
    )


def top_issue_counts(issues: DataFrame, table: str | None = None, k: int = 10) -> DataFrame:
    """The k most frequent issue types and every department, by count."""
    if table is not None:
        issues = issues.filter(F.col("table") == table)

    def ranked(col: str, name: str, limit: int | None) -> DataFrame:
        counts = issues.filter(F.col(col).isNotNull()).groupBy(col).agg(
            F.count(F.lit(1)).alias("issue_count")
        )
        w = Window.orderBy(F.desc("issue_count"), F.asc(col))
        out = counts.select(
            F.lit(name).alias("list"),
            F.row_number().over(w).cast("int").alias("rank"),
            F.col(col).alias("member"),
            "issue_count",
        )
        return out.filter(F.col("rank") <= limit) if limit is not None else out

    return ranked("issue_type", "issue_type", k).unionByName(ranked("department", "department", None))


def issue_actions_by_table(issues: DataFrame) -> DataFrame:
    """Issue rows per (table, action taken), with each action's share of the
    table's issues: what the cleaning did to each table, at a glance."""
    per = issues.filter(F.col("action_taken").isNotNull()).groupBy("table", "action_taken").agg(
        F.count(F.lit(1)).alias("issue_count")
    )
    # One row per (table, action): at most six tables times six actions.
    table_total = F.sum("issue_count").over(Window.partitionBy("table"))
    return per.select(
        "table",
        "action_taken",
        F.col("issue_count").cast("long"),
        round_even(F.lit(100.0) * F.col("issue_count") / table_total, 1).alias("share_pct"),
    )


def unmatched_references(
    rows: DataFrame, column: str, source: str, master: DataFrame, raw_master: DataFrame, with_revenue: bool
) -> DataFrame:
    """Ids in `column` that the clean master table lacks, with their rows.

    `paid_revenue` is the value of their Paid rows (null where rows carry no
    price); `dropped_by_cleaning` tells ids that the raw master table had from
    ids that never existed. Rows are counted per id before any join.
    """
    worth = F.when(F.col("payment_status") == "Paid", F.col("selling_price_aed").cast("decimal(18,2)") * F.col("qty"))
    revenue = F.coalesce(F.sum(worth).cast("double"), F.lit(0.0)) if with_revenue else F.lit(None).cast("double")
    used = rows.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count("*").alias("row_count"), (revenue if with_revenue else F.first(revenue)).alias("paid_revenue")
    )
    known = raw_master.select(column, F.lit(True).alias("_raw")).distinct()
    return used.join(master.select(column), column, "left_anti").join(known, column, "left").select(
        F.lit(f"{source}.{column}").alias("source_column"),
        F.col(column).alias("id"),
        "row_count",
        "paid_revenue",
        F.coalesce("_raw", F.lit(False)).alias("dropped_by_cleaning"),
    )
