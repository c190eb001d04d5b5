"""Streaming ingestion of order lines.

`stream_sales_dedupe` reads raw order-line files as a stream, keeps only rows
with a usable time and appends each batch's first copy of every order id to
the sink, with its place in the export. Spark fills batches by the files'
modification times, so a later batch can hold an earlier copy: the result is
read from the sink as the first copy in export order over all batches, without
orders whose first copy has no product. Each micro-batch costs work
proportional to the batch, not to the history. The file sink and the
checkpoint make the output exactly-once across restarts.

`stream_daily_revenue` maintains daily paid revenue, units and distinct
orders from a stream of clean order lines. Each micro-batch writes its
(date, order) partial sums under its own batch folder (rewritten, never
appended, on a replay), then recomputes the result rows of just the dates the
batch touched from those partials. Late rows update their own date; a replay
after a failure rewrites the same files, so nothing is counted twice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souqflow.functions.timestamps import ts_text, with_parsed_timestamp
from souqflow.plans.workspace import is_folder, try_read
from souqflow.schemas import CLEAN_COLUMNS, RAW_SCHEMAS

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("order_time", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("selling_price_aed", T.DoubleType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("return_flag", T.BooleanType()),
    ]
)
OUTPUT_COLUMNS = CLEAN_COLUMNS["sales"]
# Tasks that share the orders of one date.
FILES_PER_DATE = 8
# Rows that a Python worker holds to combine repeated orders before the exchange.
ROWS_AT_ONCE = 100_000
FIRST_SCHEMA = "order_id string, _file string, _idx bigint, _valid boolean, payload string"


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a folder, or over one file (its folder, filtered to its name)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_folder(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _partition_steps():
    """The per-partition steps of the dedupe, built as closures so Spark
    ships them to the Python workers by value: workers need pandas, not this
    package."""

    def earliest(parts):
        rows = pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]
        rows = rows.sort_values(["order_id", "_file", "_idx"], kind="mergesort")
        return rows.drop_duplicates("order_id", keep="first")[["order_id", "_file", "_idx", "_valid", "payload"]]

    def first_in_run(frames, most=ROWS_AT_ONCE):
        """Within runs of about `most` rows, drop rows without a usable time and
        keep the earliest remaining row of each order id by file, then row
        index. Vectorised per run, not called per id; holds one run at a time."""
        parts, held = [], 0
        for f in frames:
            f = f[f["_valid"]]
            if len(f):
                parts.append(f)
                held += len(f)
            if held >= most:
                yield earliest(parts)
                parts, held = [], 0
        if parts:
            yield earliest(parts)

    def first_in_batch(frames):
        """As `first_in_run`, over a whole partition."""
        yield from first_in_run(frames, float("inf"))

    def valid_rows(frames):
        """Rows with a usable time (order lines without an id are all kept)."""
        for f in frames:
            f = f[f["_valid"]]
            if len(f):
                yield f[["order_id", "_file", "_idx", "_valid", "payload"]]

    return first_in_run, first_in_batch, valid_rows


def dedupe_stream(rows: DataFrame, partitions: int | None = None, spread: bool = False) -> DataFrame:
    """The order lines with a usable time in a stream of raw ones, each order id
    once per micro-batch, with their place in the export (`_file`, `_idx`).

    Runs of each input partition keep their earliest row per id, the survivors
    are hash partitioned by order id and each partition keeps the earliest row
    per id. Rows without a product stay: they can be an order's first copy.
    `first_copies` resolves repeats across batches.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    first_in_run, first_in_batch, valid_rows = _partition_steps()
    located = rows.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_idx")
    )
    if spread:
        # A single-file source arrives as one split: spread it before the row
        # rules. Positions are already captured, so order is not needed after.
        located = located.repartition(n)

    def parse(df: DataFrame) -> DataFrame:
        # No Spark filter on the parsed time: a pushed-down predicate would
        # repeat the whole parse. Validity travels as a flag instead.
        parsed = with_parsed_timestamp(df, "order_time", "_ot")
        return parsed.withColumns(
            {"_ts": F.col("_ot_repaired"), "_valid": F.col("_ot_repaired").isNotNull()}
        )

    payload = F.to_json(
        F.struct(
            ts_text(F.col("_ts")).alias("order_time"),
            *[F.col(f.name) for f in PAYLOAD_SCHEMA.fields if f.name != "order_time"],
        )
    )
    # Each run of an input partition first keeps its earliest valid row per id,
    # so the exchange carries few rows of an id even when it repeats across a
    # large part of the batch; after the exchange the same step picks the
    # earliest of those.
    keyed = parse(located.filter(F.col("order_id").isNotNull())).select(
        "order_id", "_file", "_idx", "_valid", payload.alias("payload")
    )
    combined = keyed.mapInPandas(first_in_run, FIRST_SCHEMA)
    first = (
        combined.repartition(n, "order_id")
        .mapInPandas(first_in_batch, FIRST_SCHEMA)
    )
    unkeyed = (
        parse(located.filter(F.col("order_id").isNull()))
        .select("order_id", "_file", "_idx", "_valid", payload.alias("payload"))
        .mapInPandas(valid_rows, FIRST_SCHEMA)
    )
    rows_out = first.unionByName(unkeyed).withColumn("r", F.from_json("payload", PAYLOAD_SCHEMA))
    return rows_out.select(
        "_file",
        "_idx",
        "order_id",
        F.col("r.order_time").cast("timestamp_ntz").alias("order_time"),
        *[F.col(f"r.{c}").alias(c) for c in OUTPUT_COLUMNS if c not in ("order_id", "order_time")],
    )


def first_copies(rows: DataFrame) -> DataFrame:
    """Steps 2-3 of sales cleaning on the sink's rows: the first copy in export
    order of each order id over all batches, and every row without an id; of
    these, the rows with a product."""
    # A row without an id is a group of its own.
    own = [F.when(F.col("order_id").isNull(), F.col(c)).alias(f"_own{c}") for c in ("_file", "_idx")]
    line = F.struct(*[c for c in OUTPUT_COLUMNS if c != "order_id"])
    first = rows.groupBy("order_id", *own).agg(F.min_by(line, F.struct("_file", "_idx")).alias("r"))
    return first.select("order_id", "r.*").filter(F.col("product_id").isNotNull()).select(*OUTPUT_COLUMNS)


def stream_sales_dedupe(
    spark: SparkSession,
    source: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the dedupe stream over everything available in `source`, appending
    each batch's rows to the parquet sink, and return each order's first copy."""
    rows = file_stream(spark, source, RAW_SCHEMAS["sales"], files_per_batch)
    query = (
        dedupe_stream(rows, spread=not is_folder(spark, source))
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return first_copies(spark.read.schema(sink_schema()).parquet(sink_dir))


def sink_schema() -> T.StructType:
    fields = [T.StructField("_file", T.StringType()), T.StructField("_idx", T.LongType())]
    fields += [T.StructField("order_id", T.StringType()), T.StructField("order_time", T.TimestampNTZType())]
    fields += [f for f in PAYLOAD_SCHEMA.fields if f.name != "order_time"]
    return T.StructType(fields)


# --------------------------------------------------------------------------- daily revenue


def _daily_batch(state_dir: str):
    pairs_dir = f"{state_dir}/pairs"
    result_dir = f"{state_dir}/daily"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        paid = batch.filter((F.col("payment_status") == "Paid") & F.col("order_time").isNotNull())
        # Spread by order too, so that one busy day doesn't land in one task. The
        # orders are added up where they are written, after a single exchange.
        spread = F.pmod(F.xxhash64("order_id"), F.lit(FILES_PER_DATE)).alias("_spread")
        rows = paid.select(F.to_date("order_time").alias("date"), spread, "order_id", "selling_price_aed", "qty")
        pairs = rows.repartition("date", "_spread").groupBy("date", "_spread", "order_id").agg(
            F.sum(F.col("selling_price_aed").cast("decimal(18,2)")).alias("revenue"),
            F.sum("qty").alias("units"),
        )
        # This batch's partials, rewritten as a whole on a replay.
        pairs.drop("_spread").write.mode("overwrite").partitionBy("date").parquet(f"{pairs_dir}/batch={batch_id}")
        # At most one value per calendar day: the list prunes the partials to
        # the touched date folders before anything is read.
        touched = [r.date for r in rows.select("date").distinct().collect()]
        if not touched:
            return
        every = spark.read.parquet(pairs_dir)
        fresh = (
            every.filter(F.col("date").isin(touched))
            .groupBy("date")
            .agg(
                F.sum("revenue").cast("double").alias("revenue"),
                F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
                F.count_distinct("order_id").cast("long").alias("orders"),
            )
        )
        (
            fresh.repartition("date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(result_dir)
        )

    return apply


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the daily revenue stream over everything available in `source`
    (clean order lines) and return the result table."""
    schema = T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("order_time", T.TimestampNTZType()),
            T.StructField("qty", T.IntegerType()),
            T.StructField("selling_price_aed", T.DecimalType(18, 2)),
            T.StructField("payment_status", T.StringType()),
        ]
    )
    rows = file_stream(spark, source, schema, files_per_batch)
    query = (
        rows.writeStream.foreachBatch(_daily_batch(state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = try_read(spark, f"{state_dir}/daily")
    if out is None:
        return spark.createDataFrame([], "date date, revenue double, units bigint, orders bigint")
    return out.select(F.col("date").cast("date"), "revenue", "units", "orders")
