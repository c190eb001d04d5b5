"""CSV records with line breaks inside quoted fields, read in parallel.

Spark splits a text file anywhere, so a split can start inside a quoted field.
Whether it does depends on the quotes before it: a line starts a record if the
number of quotes before it in the file is even (a quote inside a field is
written twice, which changes nothing). So every split counts its quotes and,
for both cases, the records that start in it. Combining these counts, one row
per split, tells each split which case it is in, and gives every record its
exact position in the export. Only records of several lines are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Most splits whose places are broadcast to the scan; with more, they are joined by a shuffle.
MAX_BROADCAST_SPLITS = 200_000

LINE = (
    "_file string, _block bigint, _line bigint, value string, _quotes int, _open int, "
    "_blank boolean, _if_closed bigint, _if_open bigint"
)
TOTALS = ["_file", "_block", "quotes", "closed", "open", "turns"]
# `from_csv` as the export was written: doubled quotes, white space and line breaks kept.
FIELDS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "emptyValue": "",
    "mode": "PERMISSIVE",
    "maxCharsPerColumn": "-1",
}


def _count_quotes(batches):
    """Number the lines of each split and count its quotes and records.

    `_open` is 1 if the quotes before the line, in its split, are odd.
    `_if_closed` counts the records started up to and with the line if the
    split starts outside a quoted field, `_if_open` if it starts inside one.
    """
    place, line, parity, starts = None, 0, 0, [0, 0]
    for batch in batches:
        files, blocks, values = (batch.column(i) for i in range(3))
        quotes = pc.count_substring(values, '"').to_numpy()
        blank = pc.is_in(values, pa.array(["", "\r"], values.type)).to_numpy(zero_copy_only=False)
        names, where = files.dictionary_encode().indices.to_numpy(), blocks.to_numpy()
        edges = np.flatnonzero((where[1:] != where[:-1]) | (names[1:] != names[:-1])) + 1
        bounds = [0, *edges.tolist(), len(names)] if len(names) else []
        parts = []
        for i, j in zip(bounds, bounds[1:]):
            split = files[i].as_py(), int(where[i])
            if split != place:
                place, line, parity, starts = split, 0, 0, [0, 0]
            total = parity + np.cumsum(quotes[i:j])
            opened = (total - quotes[i:j]) % 2
            counts = [starts[case] + np.cumsum((opened == case) & ~blank[i:j]) for case in (0, 1)]
            parts.append((line + np.arange(j - i), opened, *counts))
            line, parity, starts = line + j - i, int(total[-1] % 2), [int(c[-1]) for c in counts]
        if parts:
            number, opened, closed, open_ = map(np.concatenate, zip(*parts))
            columns = [files, blocks, number, values, quotes.astype(np.int32), opened.astype(np.int32), blank, closed, open_]
            yield pa.RecordBatch.from_arrays(
                [x if isinstance(x, pa.Array) else pa.array(x) for x in columns],
                names=["_file", "_block", "_line", "value", "_quotes", "_open", "_blank", "_if_closed", "_if_open"],
            )


def _split_totals(batches):
    """What `_places` needs of the lines, summed up before it leaves the worker."""
    for lines in _count_quotes(batches):
        turns = pa.array(lines.column("_quotes").to_numpy() % 2)
        lines = pa.table([*(lines.column(c) for c in ("_file", "_block", "_quotes", "_if_closed", "_if_open")), turns], names=TOTALS)
        sums = [("quotes", "sum"), ("closed", "max"), ("open", "max"), ("turns", "sum")]
        found = lines.group_by(["_file", "_block"]).aggregate(sums)
        yield from found.select(["_file", "_block", *map("_".join, sums)]).rename_columns(TOTALS).to_batches()


def _places(scan: DataFrame) -> DataFrame:
    """Per split: whether it starts inside a quoted field, the number of records
    that started before it in its file, and the row position of those records;
    and whether it may hold lines of a record of several lines (`_cut`)."""
    totals = scan.mapInArrow(_split_totals, "_file string, _block bigint, quotes bigint, closed bigint, open bigint, turns bigint")
    splits = totals.groupBy("_file", "_block").agg(
        *(F.sum(c).alias(c) for c in ("quotes", "turns")), *(F.max(c).alias(c) for c in ("closed", "open"))
    )
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2
    splits = splits.withColumn("_inside", inside.cast("int"))
    splits = splits.withColumn("starts", F.when(F.col("_inside") == 0, F.col("closed")).otherwise(F.col("open")))
    # One row per split; every file starts with a header, which isn't a row.
    earlier = Window.orderBy("_file", "_block")
    return splits.select(
        "_file",
        "_block",
        "_inside",
        F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("_in_file"),
        (
            F.coalesce(F.sum("starts").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            - F.dense_rank().over(Window.orderBy("_file"))
        ).alias("_offset"),
        ((F.col("_inside") == 1) | (F.col("turns") > 0)).alias("_cut"),
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every field of a CSV export as text, and the 0-based position `_row` of
    its record: files in name order, records in stored order.

    Each file starts with the same header. Fields with commas, quotes or line
    breaks are quoted and quotes in them doubled; nothing is trimmed. Blank
    lines between records are skipped. A field without a character, not even
    quotes, is null.
    """
    columns = spark.read.option("header", True).csv(path).columns
    text = spark.read.option("lineSep", "\n").text(path)
    scan = text.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), "value")
    places, cut_scan = _places(scan), scan
    if len(text.inputFiles()) + text.rdd.getNumPartitions() <= MAX_BROADCAST_SPLITS:
        # Most splits have no record of several lines. A broadcast keeps the order of lines.
        cut_scan = scan.join(F.broadcast(places.filter("_cut").select("_file", "_block")), ["_file", "_block"], "left_semi")
        places = F.broadcast(places)
    started = F.when(F.col("_inside") == 0, F.col("_if_closed")).otherwise(F.col("_if_open"))

    def placed(scan: DataFrame) -> DataFrame:
        lines = scan.mapInArrow(_count_quotes, LINE).join(places, ["_file", "_block"])
        return lines.select(
            (F.col("_offset") + started - 1).alias("_row"),
            (F.col("_in_file") + started > 1).alias("_data"),
            (F.col("_open") != F.col("_inside")).alias("_continues"),
            (F.col("_quotes") % 2 == 1).alias("_turns"),
            "_blank", "_block", "_line", "value",
        ).filter("_data and (_continues or not _blank)")

    whole = placed(scan).filter("not _continues and not _turns").select("_row", "value")
    cut = placed(cut_scan).filter("_continues or _turns").groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("_block", "_line", "value"))).alias("lines"))
    joined = cut.select("_row", F.array_join(F.transform("lines", lambda x: x["value"]), "\n").alias("value"))
    fields = ", ".join(f"`{c}` string" for c in columns)
    record = F.from_csv(F.regexp_replace("value", "\r\\z", ""), fields, FIELDS)
    return whole.union(joined).select("_row", record.alias("record")).select("record.*", "_row")
