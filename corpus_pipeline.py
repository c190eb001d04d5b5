"""Prepare a text corpus for language-model training.

Each stage takes (spark, docs, data_dir) and returns the documents that go on;
`run` writes every stage's result as Parquet and reads it again, so a lost
executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqflow.llm import byte_bpe, decontaminate, lines, quality, simhash
from souqflow.llm.batches import Scratch, set_aside, table


def _recount(docs: DataFrame, like: DataFrame) -> DataFrame:
    """`docs` with its lengths brought up to date and the columns of `like`."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(*like.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good_documents(docs, table(spark, data_dir, "labels"))


def distinct_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that three or more of them share; the one with
    the largest id keeps such a line. A text may end up empty."""
    rows, restore = set_aside(docs, "doc_id", "text")
    return _recount(restore(lines.drop_repeated_lines(rows)), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return _recount(decontaminate.remove_leaks(docs, table(spark, data_dir, "benchmark")), docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their `token_ids`; `text` is what the ids decode to, so a
    null text becomes an empty one. A column of that name in the documents
    stays, and the new one gets an underscore."""
    name = "token_ids"
    while name in docs.columns:
        name += "_"
    rows, restore = set_aside(docs, "text")
    coded = byte_bpe.encode(rows, byte_bpe.rank_file(), decoded="decoded")
    return restore(coded.withColumn("text", F.decode("decoded", "UTF-8")), F.col("token_ids").alias(name))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", distinct_lines),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take `documents` through all stages; returns the tokenised corpus."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
