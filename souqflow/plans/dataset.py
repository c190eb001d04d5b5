"""The cleaning run: all six raw tables to clean tables, an issue log and a summary.

A run writes everything into its own folder and publishes it last, through a
one-row completion marker. Readers only ever follow the marker, so they never
see a partly written run; a stopped run leaves an unpublished folder that the
next run ignores. Runs are keyed by a fingerprint of the raw files, so changed
inputs never reuse an old output.

A job that reads a few clean tables names them. If no run of all tables is
published, these tables alone are cleaned, by the same rules, and published as a
run of their own.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from souqflow.config import DEFAULT_RULES, CleaningRules
from souqflow.operators import audit, cleaning
from souqflow.operators.model import broadcast_if_small, enrich_sales, line_metrics
from souqflow.plans.workspace import input_fingerprint, new_run_id, stage, work_root
from souqflow.schemas import CLEAN_COLUMNS, ENRICHED_COLUMNS, RAW_SCHEMAS, TABLE_ORDER
from souqflow.sources.raw import read_all_raw, table_path

# Folder layout of a published run; a new layout never reads an older one.
LAYOUT_VERSION = "v6"
# Spark jobs submitted at once while writing a run's independent tables.
PARALLEL_WRITES = 4

MARKER_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("run_id", "run_time", "data_dir")]
)


@dataclass
class CleanDataset:
    """Handles on one complete cleaning run (all lazily read from storage)."""

    run_dir: str
    run_time: str
    annotated: dict[str, DataFrame]
    clean: dict[str, DataFrame]
    issues: DataFrame | None
    reused: bool = False
    enriched: DataFrame | None = None


def dataset_root(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", tables: Collection[str] = TABLE_ORDER
) -> str:
    paths = [table_path(data_dir, t, "_raw", fmt) for t in RAW_SCHEMAS if t in tables]
    return f"{work_root(spark)}/clean/{LAYOUT_VERSION}/{input_fingerprint(spark, paths)}"


# Published runs opened in this process, by (session, dataset root). The root
# embeds the input fingerprint, so changed raw files never hit a stale entry.
_OPENED: dict[tuple[int, str], CleanDataset] = {}


# Products of other columns: as wide decimals they cost more to write than to multiply again.
LINE_METRICS = ("revenue", "cogs", "gross_margin")


def _with_line_metrics(stored: DataFrame) -> DataFrame:
    """The enriched order lines of their written copy, which lacks the line metrics."""
    return line_metrics(stored).select(*ENRICHED_COLUMNS, "_row")


def settle_sales(raw: DataFrame, work_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Steps 1-3 of sales cleaning. The repeated orders are found from ids and
    times alone and written to `work_dir`, so they are looked up once."""
    keyed = cleaning.with_order_keys(cleaning.parse_sales(raw, rules))
    repeated = stage(cleaning.repeated_orders(keyed), f"{work_dir}/repeated_orders")
    return cleaning.dedupe_sales(keyed, broadcast_if_small(repeated))


def _open(spark: SparkSession, run_dir: str, run_time: str, reused: bool, tables: Collection[str]) -> CleanDataset:
    clean = {t: spark.read.parquet(f"{run_dir}/clean/{t}") for t in tables}
    annotated = {t: spark.read.parquet(f"{run_dir}/annotated/{t}") for t in tables if t != "sales"}
    if "sales" in tables:
        rows, medians = (spark.read.parquet(f"{run_dir}/work/{name}") for name in ("parsed_sales", "store_medians"))
        annotated["sales"] = cleaning.annotate_sales(cleaning.unpack_sales(rows), clean["products"], medians)
    if len(tables) < len(TABLE_ORDER):
        return CleanDataset(run_dir, run_time, annotated, clean, None, reused)
    issues = spark.read.parquet(f"{run_dir}/issues")
    enriched = _with_line_metrics(spark.read.parquet(f"{run_dir}/enriched/sales"))
    return CleanDataset(run_dir, run_time, annotated, clean, issues, reused, enriched)


def _published(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """The first published run: the earliest readable marker. A marker that a
    stopped run left half-written holds no row and counts for nothing."""
    try:
        markers = spark.read.schema(MARKER_SCHEMA).option("ignoreCorruptFiles", True).parquet(f"{root}/complete/*")
        first = markers.orderBy("run_time", "run_id").first()
    except AnalysisException:
        return None
    return (first.run_id, first.run_time) if first else None


def run_cleaning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run_time: str | None = None,
    fmt: str = "parquet",
    rules: CleaningRules = DEFAULT_RULES,
    tables: Collection[str] = TABLE_ORDER,
) -> CleanDataset:
    """Clean the raw tables of `data_dir` into `out_dir`.

    Writes `annotated/<table>` (every raw row with its clean values, drop
    reason and audit rows), `clean/<table>`, `issues`, `summary` and
    `enriched/sales` (clean order lines joined once to products and stores;
    the line metrics are multiplied when it is read). Annotated sales, the
    widest table by far, are worked out when they are read, from
    `work/parsed_sales`: the raw rows with their times and drop reasons.
    Products are cleaned before sales, which are priced against the clean
    catalogue. All raw schemas are checked before any work starts.
    Independent tables are written by concurrent Spark jobs. CSV exports are
    parsed once and written typed to `raw/<table>` first.

    With fewer `tables` (sales need products), only these are cleaned; the issue
    log, its summary and the enriched sales belong to runs of all tables.
    """
    run_time = run_time or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    raw = read_all_raw(spark, data_dir, fmt, tables)
    if fmt == "csv":
        with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
            raw = dict(zip(raw, pool.map(lambda t: stage(raw[t], f"{out_dir}/raw/{t}"), list(raw))))
    annotate = {
        "products": cleaning.annotate_products,
        "stores": cleaning.annotate_stores,
        "customers": partial(cleaning.annotate_customers, rules=rules),
        "inventory": partial(cleaning.annotate_inventory, rules=rules),
        "campaigns": partial(cleaning.annotate_campaigns, rules=rules),
    }
    ann: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        pending = {
            t: pool.submit(stage, fn(raw[t]), f"{out_dir}/annotated/{t}") for t, fn in annotate.items() if t in raw
        }
        if "sales" in raw:
            # Later steps join only small tables to the written rows.
            rows = cleaning.pack_sales(settle_sales(raw["sales"], f"{out_dir}/work", rules))
            rows = cleaning.unpack_sales(stage(rows, f"{out_dir}/work/parsed_sales"), rules)
            medians = stage(cleaning.store_discount_medians(rows), f"{out_dir}/work/store_medians")
        ann.update({t: f.result() for t, f in pending.items()})
        if "sales" in raw:
            clean_products = cleaning.clean_rows(ann["products"], CLEAN_COLUMNS["products"])
            ann["sales"] = cleaning.annotate_sales(rows, clean_products, medians, rules)
        pending = {
            t: pool.submit(stage, cleaning.clean_rows(ann[t], CLEAN_COLUMNS[t]), f"{out_dir}/clean/{t}") for t in ann
        }
        if len(ann) < len(TABLE_ORDER):
            return CleanDataset(out_dir, run_time, ann, {t: f.result() for t, f in pending.items()}, None)
        issues = None
        for t in TABLE_ORDER:
            part = cleaning.issue_rows(ann[t], run_time)
            issues = part if issues is None else issues.unionByName(part)
        issues_f = pool.submit(stage, issues, f"{out_dir}/issues")
        clean = {t: f.result() for t, f in pending.items()}
        enriched_f = pool.submit(
            stage,
            enrich_sales(clean["sales"], clean["products"], clean["stores"]).drop(*LINE_METRICS),
            f"{out_dir}/enriched/sales",
        )
        issues = issues_f.result()
        stats = audit.cleaning_stats(ann)
        audit.cleaning_summary(issues, stats).write.mode("overwrite").parquet(f"{out_dir}/summary")
        enriched = _with_line_metrics(enriched_f.result())
    return CleanDataset(out_dir, run_time, ann, clean, issues, enriched=enriched)


def _find(spark: SparkSession, root: str, tables: Collection[str]) -> CleanDataset | None:
    """The published run under `root`, opened once per session."""
    key = (id(spark), root)
    if key not in _OPENED:
        found = _published(spark, root)
        if found is None:
            return None
        run_id, run_time = found
        _OPENED[key] = _open(spark, f"{root}/runs/{run_id}", run_time, True, tables)
    return _OPENED[key]


def clean_dataset(
    spark: SparkSession,
    data_dir: str,
    reuse: bool = True,
    fmt: str = "parquet",
    tables: Collection[str] = TABLE_ORDER,
) -> CleanDataset:
    """The published cleaning run of `data_dir`, running it first when needed.

    With `reuse`, a complete earlier run of the same raw files is read back
    and nothing is cleaned again. Otherwise, or when none exists, a new run is
    written into its own folder and then published through a marker of its
    own; of several published runs, later processes read the first.

    Name the `tables` that a job reads, if these are not all: a run of all
    tables is used if there is one, else these tables alone are cleaned.
    """
    root = dataset_root(spark, data_dir, fmt)
    found = _find(spark, root, TABLE_ORDER) if reuse else None
    if found is None and len(tables) < len(TABLE_ORDER):
        root = dataset_root(spark, data_dir, fmt, tables)
        found = _find(spark, root, tables) if reuse else None
    if found is not None:
        return found
    run_id = new_run_id()
    run_dir = f"{root}/runs/{run_id}"
    result = run_cleaning(spark, data_dir, run_dir, fmt=fmt, tables=tables)
    marker = spark.createDataFrame([(run_id, result.run_time, data_dir)], MARKER_SCHEMA)
    marker.coalesce(1).write.parquet(f"{root}/complete/{run_id}")
    opened = _open(spark, run_dir, result.run_time, False, tables)
    _OPENED.setdefault((id(spark), root), opened)
    return opened


def cleaning_report(ds: CleanDataset) -> DataFrame:
    """One row per table: raw rows, clean rows, removed rows and issue rows."""
    stats = audit.cleaning_stats(ds.annotated)
    issues = ds.issues.groupBy(F.col("table").alias("table_name")).agg(
        F.count(F.lit(1)).alias("issues")
    )
    return (
        stats.join(issues, "table_name", "left")
        .select(
            "table_name",
            F.col("original").alias("original_rows"),
            F.col("cleaned").alias("cleaned_rows"),
            F.col("removed").alias("removed_rows"),
            F.coalesce(F.col("issues"), F.lit(0)).cast("long").alias("issues"),
        )
    )
