"""Text quality classifier: a sparse ensemble of readable rules.

Shallow trees fitted on text statistics propose rules: every path from a root
is a conjunction such as `symbol_share > 0.1 AND distinct_share <= 0.4`. A
lasso logistic regression keeps the few rules that matter, and the result is
compiled into one Spark column expression. Training runs on Spark over all
labelled rows.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqflow.llm.batches import Scratch, add_columns, raw_bytes, set_aside

STATISTICS = [
    "log_bytes", "mean_word", "longest_word", "distinct_share", "repeat_share", "commonest_share",
    "upper_share", "digit_share", "symbol_share", "sentence_share", "accent_share", "line_words",
]
UPPER, DIGIT = range(0x41, 0x5B), range(0x30, 0x3A)
LETTER = [*UPPER, *range(0x61, 0x7B), *range(0x80, 0x100)]
SENTENCE = b".,;:?'()"


def statistics(text: bytes | None) -> list[float]:
    """The numbers named in STATISTICS, for a whole text; all 0 without words."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, solid = len(words), max(1, int(count.sum() - count[[9, 10, 11, 12, 13, 32]].sum()))
    distinct = set(words)
    sizes = list(map(len, words))
    letters, digits, marks = count[LETTER].sum(), count[DIGIT].sum(), count[list(SENTENCE)].sum()
    repeats = sum(map(operator.eq, words, islice(words, 1, None)))
    return [
        float(np.log(len(text))),
        sum(sizes) / n,
        float(min(100, max(sizes))),
        len(distinct) / n,
        repeats / n,
        count.max() / len(text),
        count[UPPER].sum() / solid,
        digits / solid,
        (solid - letters - digits - marks) / solid,
        marks / n,
        count[128:].sum() / solid,
        min(1000.0, n / (1 + count[10])),
    ]


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append the statistics of every document as double columns."""

    def compute(batch):
        values = np.array([statistics(x) for x in raw_bytes(batch.column(text))], np.float64).reshape(-1, len(STATISTICS))
        return {name: pa.array(values[:, i]) for i, name in enumerate(STATISTICS)}

    return add_columns(docs, text, compute, ", ".join(f"{name} double" for name in STATISTICS))


@dataclass
class RuleModel:
    """Weighted rules; each rule is a list of (statistic, is above, limit)."""

    intercept: float
    rules: list[tuple[float, list[tuple[str, bool, float]]]]

    def score(self) -> Column:
        """Probability of good quality, as an expression over the statistics."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(condition(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def condition(rule: list[tuple[str, bool, float]]) -> Column:
    out = F.lit(True)
    for name, above, limit in rule:
        out = out & ((F.col(name) > limit) if above else (F.col(name) <= limit))
    return out


def tree_rules(description: str) -> list[list[tuple[str, bool, float]]]:
    """Every distinct path from a root in a tree ensemble's description."""
    path: list[tuple[int, tuple[str, bool, float]]] = []
    found = {}
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        step = re.match(r"(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line.strip())
        if step:
            path = [x for x in path if x[0] < depth]
            path.append((depth, (STATISTICS[int(step[1])], step[2] == ">", float(step[3]))))
            found[tuple(sorted(x for _, x in path))] = True
        elif line.strip().startswith("Tree"):
            path = []
    return [list(x) for x in found]


def train(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleModel:
    """Fit a rule model on the statistics and `label` (0.0 or 1.0) of all rows.

    With labels of one kind only, every document scores that label's share;
    without any, 0.5.
    """
    share = labelled.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        odds = 0.0 if share is None else 5.0 if share else -5.0
        return RuleModel(odds, [])
    rows = labelled.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.7, featureSubsetStrategy="0.5", seed=seed)
    rules = tree_rules(forest.fit(rows).toDebugString)
    if not rules:
        return RuleModel(float(np.log(share / (1 - share))), [])
    held = F.array(*[condition(rule).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50, standardization=False)
    fitted = lasso.fit(labelled.select("label", array_to_vector(held).alias("features")))
    weighted = [(float(w), rule) for w, rule in zip(fitted.coefficients.toArray(), rules) if abs(w) > 1e-6]
    return RuleModel(float(fitted.intercept), weighted)


def document_labels(labels: DataFrame) -> DataFrame:
    """`doc_id` and `label`: the majority of a document's quality marks (ties
    count as good); rows without id or mark are left out."""
    marks = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("share"))
    return marks.select("doc_id", (F.col("share") >= 0.5).cast("double").alias("label"))


def score_documents(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None) -> DataFrame:
    """`doc_id`, `score` (0 to 1) and `predicted` (1 from score 0.5) of every row.

    Learns from labelled rows for which `may_learn` (over `doc_id`) holds.
    Statistics are taken once, over whole texts, and written.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    stats = scratch.keep(add_statistics(docs.select("doc_id", "text")).drop("text"), "statistics")
    model = train(_labelled(stats, labels, may_learn, scratch))
    return _scored(stats, model).select("doc_id", "score", "predicted")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without those that the classifier rejects. Learns from the
    labelled ones among them; the rules then run as a filter, without a join."""
    scratch = Scratch(docs.sparkSession, "quality")
    stats = add_statistics(docs.select("doc_id", "text")).drop("text")
    model = train(_labelled(stats, labels, None, scratch))
    rows, restore = set_aside(docs, "doc_id", "text")
    return restore(_scored(add_statistics(rows), model).filter("predicted = 1"))


def _labelled(stats: DataFrame, labels: DataFrame, may_learn: Column | None, scratch: Scratch) -> DataFrame:
    rows = stats.join(document_labels(labels), "doc_id")
    return scratch.keep(rows if may_learn is None else rows.filter(may_learn), "labelled")


def _scored(stats: DataFrame, model: RuleModel) -> DataFrame:
    return stats.withColumn("score", model.score()).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
