"""Helpers shared by the operators: Arrow batch steps and written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqflow.plans.workspace import new_run_id, stage, work_root

ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the tables in `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """The `used` columns of `docs`, with all others in one struct, and the way
    back to the columns as they were (followed by any given after the table).
    So an operator's own columns never replace those of its input."""
    others = [c for c in docs.columns if c not in used]
    if not others:
        return docs, lambda out, *more: out.select(*docs.columns, *more)
    packed = docs.select(*used, F.struct(*(F.col(f"`{c}`") for c in others)).alias("_aside"))
    back = [c if c in used else F.col("_aside").getField(c).alias(c) for c in docs.columns]
    return packed, lambda out, *more: out.select(*back, *more)


class Scratch:
    """A folder of its own for one run's intermediate tables, under the shared
    `spark.checkpoint.dir`. Writing a table there cuts lineage, so a lost
    executor costs no recomputation of earlier steps."""

    def __init__(self, spark: SparkSession, job: str):
        self.path = f"{work_root(spark)}/{job}/{new_run_id()}"
        self.written = 0

    def keep(self, df: DataFrame, name: str = "step") -> DataFrame:
        self.written += 1
        return stage(df, f"{self.path}/{self.written:03d}_{name}")


def raw_bytes(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a string column, without building Python strings."""
    wide = pa.types.is_large_string(column.type)
    return column.cast(pa.large_binary() if wide else pa.binary()).to_pylist()


def runs(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Start and end of runs of rows whose sizes add up to `most` at the most
    (a larger row makes a run of its own)."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about `most_bytes`, to
    bound a task's memory."""
    sizes = [len(x) if x else 0 for x in raw_bytes(batch.column(column))]
    for start, end in runs(sizes, most_bytes):
        yield batch.slice(start, end - start)


def add_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    added: str,
    most_bytes: int = 16 << 20,
) -> DataFrame:
    """Append the columns `added` (a DDL string) that `compute` derives from
    batches of rows (see `pieces`); an existing column of the same name is
    replaced."""
    from pyspark.sql.types import StructType

    new = StructType.fromDDL(added)
    names = set(new.names)
    kept = [f for f in df.schema.fields if f.name not in names]
    schema = StructType(kept + new.fields)

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, column, most_bytes):
                out = compute(piece)
                arrays = [piece.column(f.name) for f in kept] + [out[f.name] for f in new.fields]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)
