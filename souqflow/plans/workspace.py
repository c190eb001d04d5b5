"""Where jobs keep their outputs and intermediate tables.

Everything a job writes lives under the shared folder the cluster names in
`spark.checkpoint.dir`, so any executor can read it back after a failure and
lineage is cut at each written table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

PACKAGE_DIR = "souqflow"
# Optional session setting naming the subfolder of spark.checkpoint.dir to work
# in, so separate deployments (or test runs) never share published outputs.
WORKSPACE_CONF = "souqflow.workspace"


def work_root(spark: SparkSession) -> str:
    """Root folder for this library's written tables (inside spark.checkpoint.dir)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    name = spark.conf.get(WORKSPACE_CONF, None) or PACKAGE_DIR
    return f"{base.rstrip('/')}/{name}"


def new_run_id() -> str:
    return uuid.uuid4().hex


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Identity of a set of input files: path, size and modification time of
    every file (a listing, not a scan of the contents)."""
    listing = (
        spark.read.format("binaryFile")
        .load(paths)
        .select("path", "length", "modificationTime")
        .orderBy("path")
        .collect()
    )
    text = "\n".join(f"{r.path}|{r.length}|{r.modificationTime}" for r in listing)
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path in any store that Spark reads is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a table and continue from the written copy (cuts lineage)."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def try_read(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a parquet table, or None when it does not exist yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None
