import random
import zlib

import pytest
from pyspark.sql import functions as F

from souqflow.llm.quality import keep_good_documents, score_documents, tree_rules
from tests.llm.texts import SCHEMA, documents


@pytest.fixture(scope="module")
def corpus(spark):
    """Plain texts, and junk made of symbols or one repeated word; some unlabelled."""
    rng = random.Random(6)
    good = [(i, t) for i, (_, t) in enumerate(documents(4, 300)[:300])]
    junk = [(1000 + i, " ".join(rng.choices(["###", "$$ a", "%%%", "|"], k=60)) if i % 2 else "again " * 80) for i in range(120)]
    labels = [(i, 1) for i, _ in good if i % 5] + [(i, 0) for i, _ in junk if i % 5] + [(None, 1), (7, None), (5000, 0)]
    odd = [(2000, None), (2001, ""), (None, "no id"), (2002, "long " * 30000), good[1], good[1]]
    return spark.createDataFrame(good + junk + odd, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_documents_are_told_apart(corpus):
    docs, labels = corpus
    held_out = lambda i: zlib.crc32(str(i).encode()) % 3 == 1
    learn = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) != 1
    rows = score_documents(docs, labels, learn).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [(r.doc_id < 1000) == r.predicted for r in rows if r.doc_id is not None and r.doc_id < 2000 and held_out(r.doc_id)]
    assert len(judged) > 80 and sum(judged) / len(judged) > 0.97


def test_filter_keeps_good_documents_whole(corpus):
    docs, labels = corpus
    kept = keep_good_documents(docs.withColumn("mean_word", F.lit("x")), labels)
    assert kept.columns == ["doc_id", "text", "mean_word"]
    ids = {r.doc_id for r in kept.collect()}
    assert len([i for i in range(300) if i in ids]) > 290 and not any(1000 <= i < 1120 for i in ids if i)


def test_one_kind_of_label_or_none(spark, corpus):
    docs, labels = corpus
    empty = spark.createDataFrame([], labels.schema)
    assert {r.score for r in score_documents(docs, empty).collect()} == {0.5}
    assert all(r.predicted == 1 for r in score_documents(docs, labels.filter("quality = 1")).collect())
    assert score_documents(docs.limit(0), labels).count() == 0


def test_rules_are_tree_paths():
    tree = """  Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 3 > 0.25)
      Predict: 0.0
     Else (feature 3 <= 0.25)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0"""
    low, high = ("log_bytes", False, 1.5), ("log_bytes", True, 1.5)
    assert tree_rules(tree) == [[low], sorted([low, ("distinct_share", True, 0.25)]), sorted([low, ("distinct_share", False, 0.25)]), [high]]
