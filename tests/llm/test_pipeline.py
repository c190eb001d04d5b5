"""The whole pipeline on the odd tables, with columns that its operators use themselves."""

from pyspark.sql import functions as F

import corpus_pipeline
from souqflow.llm.batches import table

CLASHING = ["n_lines", "mean_word", "leak_items", "fingerprint", "_row_key", "token_ids", "decoded", "_aside", "score"]


def test_columns_of_the_documents_keep_their_values(spark, odd_dir):
    docs = table(spark, odd_dir, "documents")
    own = [F.concat(F.lit(f"own {c} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))).alias(c) for c in CLASHING]
    docs = docs.select("*", *own)
    columns, scratch = docs.columns, corpus_pipeline.Scratch(spark, "pipeline_test")
    for name, stage in corpus_pipeline.STAGES:
        docs = scratch.keep(stage(spark, docs, odd_dir))
        assert docs.columns[: len(columns)] == columns, name
        wrong = [F.col(c) != F.concat(F.lit(f"own {c} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))) for c in CLASHING]
        assert docs.filter(F.greatest(*[F.coalesce(w, F.lit(True)) for w in wrong])).count() == 0, name
    assert docs.columns[len(columns) :] == ["token_ids_"] and docs.count() > 0
