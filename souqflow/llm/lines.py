"""Reversible line deduplication across documents.

`LineIndex` keeps, in a folder, which documents hold which line:

* `references`: one row per (line, document) change, +1 when the document was
  added and -1 when it was removed. Their sum is the exact reference count.
* `filters`: cuckoo filters, one per shard of the key space, that hold the
  lines found in enough documents to be dropped. Adding or removing documents
  inserts and deletes just the lines that crossed the limit.

Cleaning a corpus asks the filters first, so that only lines that are very
likely repeated are joined with the exact counts. Filters of up to
`FILTER_BYTES` go to every executor; larger ones stay where their shard's
references are sent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souqflow.llm.batches import ASCII_LOWER, Scratch, pieces, raw_bytes
from souqflow.llm.cuckoo import CuckooFilter

BLANKS = b" \t\n\v\f\r"
FILTER_BYTES = 64 << 20
KEYS_PER_FILTER = 1 << 17
#: Tasks that share the references of a shard, as one line may be in most documents.
PARTS_PER_SHARD = 16
REFERENCE = "high bigint, low bigint, doc_id bigint, n int"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line's key: ends stripped, A-Z lower-cased. None for
    keys under `min_chars` code points, which are never dropped."""
    line = line.strip(BLANKS)
    if len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line.translate(ASCII_LOWER))


def line_references(docs: DataFrame, min_chars: int, sign: int = 1) -> DataFrame:
    """One row for each distinct (line, document); rows without an id have none."""

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                keys, owners = [], []
                for doc, text in zip(piece.column("doc_id").to_pylist(), raw_bytes(piece.column("text"))):
                    found = {line_key(x, min_chars) for x in text.split(b"\n")} - {None}
                    keys += found
                    owners += [doc] * len(found)
                halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(halves[:, 0]),
                        pa.array(halves[:, 1]),
                        pa.array(owners, pa.int64()),
                        pa.array(np.full(len(owners), sign, np.int32)),
                    ],
                    names=["high", "low", "doc_id", "n"],
                )

    rows = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, REFERENCE).distinct()


class LineIndex:
    """Which documents hold which line, with exact counts and filters.

    A line is repeated when at least `min_docs` documents hold it. Documents
    are told apart by `doc_id`. Each add or remove writes new tables and
    touches no earlier one, so a stopped run leaves the last state intact.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 3, min_chars: int = 20):
        self.spark, self.min_docs, self.min_chars = spark, min_docs, min_chars
        self.scratch = Scratch(spark, "line_index")
        self.references = spark.createDataFrame([], REFERENCE)
        self.repeated: DataFrame | None = None
        self.filters: DataFrame | None = None

    def add(self, docs: DataFrame) -> None:
        """Count the lines of new documents. Adding a document that is
        already in the index would count it twice: remove it first."""
        self._apply(line_references(docs.select("doc_id", "text"), self.min_chars))

    def remove(self, doc_ids: DataFrame) -> None:
        """Take back every reference of the given documents (one column of ids)."""
        gone = doc_ids.toDF("doc_id").distinct()
        held = self._held(self.references).join(gone, "doc_id", "left_semi")
        self._apply(held.select("high", "low", "doc_id", F.lit(-1).alias("n")))

    @staticmethod
    def _held(references: DataFrame) -> DataFrame:
        return references.groupBy("high", "low", "doc_id").agg(F.sum("n").alias("n")).filter("n > 0")

    def _apply(self, change: DataFrame) -> None:
        first = self.repeated is None
        change = self.scratch.keep(change, "references")
        # The first batch holds each (line, document) once already.
        self.references = change if first else self.references.unionByName(change)
        held = self.references if first else self._held(self.references)
        counts = held.groupBy("high", "low").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        before, now = self.repeated, self.scratch.keep(counts.filter(F.col("n_docs") >= self.min_docs), "repeated")
        shards = max(1, -(-now.count() // KEYS_PER_FILTER))
        if first or shards > 2 * self.shards:  # outgrown shards are built anew
            shard = F.pmod("low", F.lit(shards)).cast("int")
            made = now.select(shard.alias("shard"), "high").groupBy("shard").applyInPandas(_build, "shard int, data binary")
        else:
            shard = F.pmod("low", F.lit(self.shards)).cast("int").alias("shard")
            moves = now.select("high", "low", F.lit(1).alias("now")).join(
                before.select("high", "low", F.lit(1).alias("before")), ["high", "low"], "full"
            )
            moves = moves.select(shard, "high", F.expr("int(ifnull(now, 0) - ifnull(before, 0))").alias("move"))
            made = self.filters.groupBy("shard").cogroup(moves.groupBy("shard")).applyInPandas(_update, "shard int, data binary")
            shards = self.shards
        self.repeated, self.shards, self.filters = now, shards, self.scratch.keep(made, "filters")

    def _likely_repeated(self, references: DataFrame) -> DataFrame:
        """Drop references that the filters rule out."""
        size = self.filters.agg(F.sum(F.length("data"))).first()[0] or 0
        if size > FILTER_BYTES:
            return self._likely_by_shard(references)
        shards = self.shards
        filters = self.spark.sparkContext.broadcast({r.shard: bytes(r.data) for r in self.filters.collect()})

        def run(batches):
            loaded = {k: CuckooFilter.load(v) for k, v in filters.value.items()}
            for batch in batches:
                high = batch.column("high").to_numpy().view(np.uint64)
                shard = np.mod(batch.column("low").to_numpy(), shards)
                keep = np.zeros(len(high), bool)
                for k, one in loaded.items():
                    at = np.flatnonzero(shard == k) if shards > 1 else slice(None)
                    keep[at] = one.may_hold(high[at])
                yield batch.filter(pa.array(keep))

        return references.mapInArrow(run, references.schema)

    def _likely_by_shard(self, references: DataFrame) -> DataFrame:
        """The same for filters of any size: each part of a shard's references
        is read behind a copy of the shard's filter, one filter at a time."""
        names = references.columns
        parts = F.sequence(F.lit(0), F.lit(PARTS_PER_SHARD - 1))
        filters = self.filters.select("shard", F.explode(parts).alias("part"), "data")
        shard = F.pmod("low", F.lit(self.shards)).cast("int").alias("shard")
        part = F.pmod(F.hash("doc_id"), F.lit(PARTS_PER_SHARD)).alias("part")
        rows = filters.unionByName(references.select(shard, part, *names), allowMissingColumns=True)
        rows = rows.repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("data").isNull())

        def run(batches):
            one, of = None, -1
            for batch in batches:
                high = batch.column("high").fill_null(0).to_numpy().view(np.uint64)
                shard = batch.column("shard").to_numpy()
                keep = np.zeros(len(high), bool)
                heads = np.flatnonzero(batch.column("data").is_valid().to_numpy(zero_copy_only=False)).tolist()
                for start, end in zip([-1, *heads], [*heads, len(high)]):
                    if start >= 0:
                        one, of = CuckooFilter.load(batch.column("data")[start].as_py()), shard[start]
                    if one and end > start + 1:
                        rest = slice(start + 1, end)
                        keep[rest] = one.may_hold(high[rest]) & (shard[rest] == of)
                yield batch.select(names).filter(pa.array(keep))

        return rows.mapInArrow(run, references.schema)

    def dropped_lines(self) -> DataFrame:
        """`doc_id` and `lines`: hashes of the lines that document loses.

        A repeated line stays only in the largest `doc_id` that holds it.
        """
        likely = self._likely_repeated(self.references.select("high", "low", "doc_id"))
        exact = likely.join(self.repeated, ["high", "low"]).filter("doc_id < last_doc")
        return exact.groupBy("doc_id").agg(F.collect_set("high").alias("lines"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """`docs`, all of which are in the index, without their dropped lines.

        All columns stay; `n_lines` and `n_dropped` (longs) are added. The
        text of a null document becomes empty. Rows without an id lose nothing.
        """
        min_chars = self.min_chars
        old = [f for f in docs.schema.fields if f.name not in ("n_lines", "n_dropped")]
        schema = T.StructType([*old, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
        lines = self.dropped_lines().select(F.col("doc_id").alias("_line_owner"), F.col("lines").alias("_dropped_lines"))
        joined = docs.join(lines, docs.doc_id == F.col("_line_owner"), "left").select(*[f.name for f in old], "_dropped_lines")

        def run(batches):
            for batch in batches:
                for piece in pieces(batch, "text"):
                    texts, totals, lost = [], [], []
                    for text, drop in zip(raw_bytes(piece.column("text")), piece.column("_dropped_lines").to_pylist()):
                        lines = (text or b"").split(b"\n")
                        kept = lines
                        if drop:
                            drop = {x.to_bytes(8, "little", signed=True) for x in drop}
                            kept = [x for x in lines if (line_key(x, min_chars) or b"")[:8] not in drop]
                        texts.append(b"\n".join(kept).decode())
                        totals.append(len(lines))
                        lost.append(len(lines) - len(kept))
                    new = {"text": pa.array(texts, piece.column("text").type)}
                    arrays = [new.get(f.name, piece.column(f.name)) for f in old]
                    yield pa.RecordBatch.from_arrays(
                        [*arrays, pa.array(totals, pa.int64()), pa.array(lost, pa.int64())], names=schema.names
                    )

        return joined.mapInArrow(run, schema)


def _build(keys):
    """The filter of one shard's repeated lines."""
    import pandas as pd

    made = CuckooFilter.build(keys["high"].to_numpy().view(np.uint64))
    return pd.DataFrame({"shard": keys["shard"][:1], "data": [made.dump()]})


def _update(old, moves):
    """Delete the lines that are no longer repeated (move -1), insert the new
    ones (1). An overfull filter is built anew from all its lines."""
    import pandas as pd

    shard = int((old if len(old) else moves)["shard"].iloc[0])
    keys, move = moves["high"].to_numpy().view(np.uint64), moves["move"].to_numpy()
    one = CuckooFilter.load(old["data"].iloc[0]) if len(old) else CuckooFilter.build(keys[:0])
    for key in keys[move < 0].tolist():
        one.delete(key)
    if not all(map(one.insert, keys[move > 0].tolist())):
        one = CuckooFilter.build(keys[move >= 0])
    return pd.DataFrame({"shard": [shard], "data": [one.dump()]})


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Index `docs` and return them without repeated lines (see `LineIndex.clean`)."""
    index = LineIndex(docs.sparkSession, min_docs, min_chars)
    index.add(docs)
    return index.clean(docs)
