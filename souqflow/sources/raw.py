"""Readers for the raw exports and the reference tables.

Each table is read with its declared schema: columns are selected and cast by
name, extra columns are ignored, and missing required columns stop the job
before any work starts. Every raw row can carry its 0-based position in the
export (`_row`): files in name order, rows in stored order.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souqflow.config import NA_TOKENS
from souqflow.schemas import RAW_SCHEMAS, REFERENCE_SCHEMAS
from souqflow.sources.csv_records import read_csv_records

# Largest number of files whose row offsets are broadcast to the scan; beyond
# it the offsets are joined with a shuffle.
MAX_BROADCAST_FILES = 200_000


class MissingColumnsError(ValueError):
    """A table lacks columns its declared schema requires."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = missing
        super().__init__(f"table {table!r} is missing required columns: {', '.join(missing)}")


def table_path(data_dir: str, name: str, suffix: str = "_raw", fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}{suffix}.{fmt}"


def load(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """A table as stored. CSV fields are text, missing-value tokens null, and
    `_row` is the record's position."""
    if fmt != "csv":
        return spark.read.format(fmt).load(path)
    df = read_csv_records(spark, path)
    return df.select(*[token_to_null(F.col(f"`{c}`")).alias(c) for c in df.columns if c != "_row"], "_row")


def token_to_null(text: Column) -> Column:
    """Text that is exactly a missing-value token, as null."""
    return F.when(~text.isin(*NA_TOKENS), text)


def cast_to(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast a column read as `source` to the declared `target` type."""
    if source == target:
        return col
    if isinstance(source, T.StringType) and isinstance(
        target, (T.IntegerType, T.LongType, T.DoubleType, T.DecimalType)
    ):
        # Text such as '5.0' is read through a double so it still becomes 5.
        return col.try_cast("double").try_cast(target)
    if isinstance(source, T.StringType) and isinstance(target, T.BooleanType):
        return F.lower(col).try_cast("boolean")
    return col.cast(target)


def check_columns(name: str, present: list[str], schema: T.StructType) -> None:
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(name, missing)


def read_declared(
    spark: SparkSession,
    path: str,
    name: str,
    schema: T.StructType,
    fmt: str = "parquet",
    with_row: bool = False,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Read one table file (or folder) and conform it to `schema` by column name."""
    df = load(spark, path, fmt)
    if rename:
        df = df.withColumnsRenamed(rename)
    check_columns(name, df.columns, schema)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [cast_to(F.col(f"`{f.name}`"), types[f.name], f.dataType).alias(f.name) for f in schema.fields]
    if not with_row:
        return df.select(*cols)
    return with_row_ordinal(df, cols, fmt)


def with_row_ordinal(df: DataFrame, cols: list[Column], fmt: str = "parquet") -> DataFrame:
    """Select `cols` plus `_row`, the row's 0-based position in the export.

    Positions come from the scan's file metadata, so they never depend on
    partitioning. A multi-file export adds each file's offset: per-file row
    counts (one row per file) are prefix-summed and joined back, broadcast when
    the number of files is small enough.
    """
    if fmt == "csv":
        return df.select(*cols, "_row")
    scan = df.select(
        *cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_idx"),
    )
    files = df.inputFiles()
    if len(files) <= 1:
        return scan.withColumn("_row", F.col("_idx")).drop("_file", "_idx")
    counts = scan.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    by_name = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(by_name), F.lit(0)).alias("_offset"))
    if len(files) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return (
        scan.join(offsets, "_file")
        .withColumn("_row", F.col("_offset") + F.col("_idx"))
        .drop("_file", "_idx", "_offset")
    )


def read_raw(
    spark: SparkSession,
    data_dir: str,
    table: str,
    with_row: bool = True,
    fmt: str = "parquet",
    na_tokens: bool = False,
) -> DataFrame:
    """Read `<table>_raw` from `data_dir` with its declared schema.

    With `na_tokens`, text cells holding a missing-value token ('NULL', 'NaN',
    'n/a', ...) and numeric NaN become null, as they always are in CSV.
    """
    schema = RAW_SCHEMAS[table]
    df = read_declared(
        spark, table_path(data_dir, table, "_raw", fmt), table, schema, fmt, with_row
    )
    if with_row:
        scan = "text" if fmt == "csv" else fmt
        df = spread(df, spark.read.format(scan).load(table_path(data_dir, table, "_raw", fmt)))
    if na_tokens:
        df = null_tokens(df, schema)
    return df


def spread(df: DataFrame, scan: DataFrame) -> DataFrame:
    """Spread rows over all cores if their bare `scan` yields fewer partitions
    (a file of one row group is read by one task), so the row-level cleaning
    rules run in parallel. Scans of many files are left alone. What depends on
    export order must use `_row`, not the order of rows."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def null_tokens(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Turn missing-value tokens in text columns and NaN in numeric columns into null."""
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = token_to_null(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(f.dataType)).otherwise(c)
        out.append(c.alias(f.name))
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*out, *extra)


def read_reference(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a clean reference table (departments, scenarios)."""
    return read_declared(
        spark, table_path(data_dir, table, "", fmt), table, REFERENCE_SCHEMAS[table], fmt
    )


def read_all_raw(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", tables: Collection[str] = tuple(RAW_SCHEMAS)
) -> dict[str, DataFrame]:
    """Read the six raw tables, or some of them, checking every schema before any job starts."""
    schemas = {t: schema for t, schema in RAW_SCHEMAS.items() if t in tables}
    for t, schema in schemas.items():
        check_columns(t, spark.read.option("header", True).format(fmt).load(table_path(data_dir, t, "_raw", fmt)).columns, schema)
    return {t: read_raw(spark, data_dir, t, True, fmt) for t in schemas}
