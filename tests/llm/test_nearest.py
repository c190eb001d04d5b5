import numpy as np
from pyspark.sql import functions as F

from souqflow.llm import nearest
from souqflow.llm.nearest import RotatedCodes

SCHEMA = "vec_id long, embedding array<float>, code string"


def brute_force(rows, k=10):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    out = set()
    for i, v in zip(ids, vectors):
        if i % 20 == 0:
            apart = np.sqrt(((vectors - v) ** 2).sum(axis=1))
            near = [j for j in np.lexsort((ids, apart)) if ids[j] != i][:k]
            out |= {(int(i), n + 1, int(ids[j]), float(apart[j])) for n, j in enumerate(near)}
    return out


def clustered(n, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((8, 32))
    rows = [(i, (centres[i % 8] + 0.3 * rng.standard_normal(32)).tolist(), "x") for i in range(n)]
    rows[5] = (5, rows[0][1], "x")  # copies, at distance zero
    rows[7] = (7, rows[0][1], "x")
    return rows


def test_recall_and_exact_scores(spark, monkeypatch):
    rows = clustered(1500)
    wanted = brute_force(rows)
    monkeypatch.setattr(nearest, "QUERIES_AT_ONCE", 30)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {tuple(r) for r in RotatedCodes(df).search(F.col("vec_id") % 20 == 0).collect()}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.95 * len(wanted)
    assert {(0, 1, 5, 0.0), (0, 2, 7, 0.0)} <= found


def test_odd_vectors_take_no_part(spark):
    rows = clustered(8)
    nan, inf = float("nan"), float("inf")
    odd = [None, [0.0] * 32, [nan] * 32, [1.0] * 31 + [inf], [None] + [1.0] * 31, [1.0] * 3, []]
    odd = [(100 + 20 * i, v, "x") for i, v in enumerate(odd)] + [(None, [1.0] * 32, "x"), rows[3]]
    index = RotatedCodes(spark.createDataFrame(rows + odd, SCHEMA))
    assert {tuple(r) for r in index.search(F.col("vec_id") % 20 == 0).collect()} == brute_force(rows)


def test_empty_and_single(spark):
    for rows in ([], clustered(8)[:1]):
        assert RotatedCodes(spark.createDataFrame(rows, SCHEMA)).search(F.col("vec_id") % 20 == 0).count() == 0
