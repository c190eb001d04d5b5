"""User-supplied table files: name them, rename columns, route each to its cleaner."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqflow.operators import cleaning
from souqflow.plans.dataset import settle_sales
from souqflow.plans.workspace import new_run_id, stage, work_root
from souqflow.schemas import CLEAN_COLUMNS, RAW_SCHEMAS
from souqflow.sources.raw import cast_to, check_columns, load, with_row_ordinal

# Name fragments that pick a table's kind, in the order they are tried.
KIND_BY_FRAGMENT = (
    ("product", "products"),
    ("store", "stores"),
    ("customer", "customers"),
    ("sale", "sales"),
    ("inventory", "inventory"),
    ("campaign", "campaigns"),
)


class MissingProductsError(ValueError):
    """Sales were supplied without a product table to price them against."""


def table_name_of(path: str) -> str:
    """Lower-cased file name up to the first dot, without a trailing _raw or _clean."""
    name = os.path.basename(path.rstrip("/")).lower().split(".", 1)[0]
    for suffix in ("_raw", "_clean"):
        if name.endswith(suffix):
            return name[: -len(suffix)]
    return name


def kind_of(name: str) -> str:
    for fragment, kind in KIND_BY_FRAGMENT:
        if fragment in name:
            return kind
    return "passthrough"


def _format_of(path: str) -> str:
    ext = os.path.splitext(path.rstrip("/"))[1].lower().lstrip(".")
    return {"csv": "csv", "json": "json", "orc": "orc"}.get(ext, "parquet")


def _read(spark: SparkSession, path: str, rename: dict[str, str] | None) -> tuple[DataFrame, str]:
    fmt = _format_of(path)
    df = load(spark, path, fmt)
    if rename:
        df = df.withColumnsRenamed(rename)
    return df, fmt


def _conform(df: DataFrame, kind: str, name: str, fmt: str) -> DataFrame:
    schema = RAW_SCHEMAS[kind]
    check_columns(name, df.columns, schema)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [cast_to(F.col(f"`{f.name}`"), types[f.name], f.dataType).alias(f.name) for f in schema.fields]
    return with_row_ordinal(df, cols, fmt)


def ingest_custom_tables(
    spark: SparkSession,
    paths: list[str],
    column_mapping: dict[str, dict[str, str]] | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load each file, apply its column mapping, clean it by kind (products
    before sales) and report one row per file: table_name, kind, input_rows,
    output_rows and the output columns. Returns the report and the output
    tables by name. Sales without products fail before any work."""
    mapping = column_mapping or {}
    entries = []
    for path in paths:
        name = table_name_of(path)
        entries.append((name, kind_of(name), path))
    kinds = {k for _, k, _ in entries}
    if "sales" in kinds and "products" not in kinds:
        raise MissingProductsError("sales tables need a products table to be cleaned against")
    order = {k: i for i, (_, k) in enumerate(KIND_BY_FRAGMENT)}
    entries.sort(key=lambda e: order.get(e[1], len(order)))

    outputs: dict[str, DataFrame] = {}
    report = []
    clean_products = None
    for name, kind, path in entries:
        df, fmt = _read(spark, path, mapping.get(name))
        if kind == "passthrough":
            inp = out = df.drop("_row") if fmt == "csv" else df
        else:
            inp = _conform(df, kind, name, fmt)
            if kind == "products":
                ann = cleaning.annotate_products(inp)
            elif kind == "stores":
                ann = cleaning.annotate_stores(inp)
            elif kind == "customers":
                ann = cleaning.annotate_customers(inp)
            elif kind == "sales":
                work_dir = f"{work_root(spark)}/ingest/{new_run_id()}"
                rows = settle_sales(inp, work_dir)
                medians = stage(cleaning.store_discount_medians(rows), f"{work_dir}/store_medians")
                ann = cleaning.annotate_sales(rows, clean_products, medians)
            elif kind == "inventory":
                ann = cleaning.annotate_inventory(inp)
            else:
                ann = cleaning.annotate_campaigns(inp)
            out = cleaning.clean_rows(ann, CLEAN_COLUMNS[kind])
            if kind == "products":
                clean_products = out
            out = out.drop("_row")
        outputs[name] = out
        counts = inp.agg(F.count(F.lit(1)).alias("input_rows")).crossJoin(
            out.agg(F.count(F.lit(1)).alias("output_rows"))
        )
        report.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.lit(kind).alias("kind"),
                F.col("input_rows").cast("long"),
                F.col("output_rows").cast("long"),
                F.lit(",".join(out.columns)).alias("columns"),
            )
        )
    return reduce(DataFrame.unionByName, report), outputs
