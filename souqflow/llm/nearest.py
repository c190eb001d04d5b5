"""Approximate nearest neighbours with randomly rotated one-bit codes.

Each vector is centred, scaled to length one, rotated by a random orthogonal
matrix and kept as the signs of its coordinates, with two correction scalars:
its distance to the centre and its inner product with its own code. From these
the inner product with a query is estimated, with an error bound. Only vectors
whose lower distance bound reaches the best upper bounds are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqflow.llm.batches import Scratch

FIT_ROWS = 10_000
QUERIES_AT_ONCE = 10_000
QUERY_SLICE = 256
INDEX = "vec_id bigint, embedding array<double>, code binary, radius double, fit double"


def usable(vectors: DataFrame) -> DataFrame:
    """One row per `vec_id` with a vector that can be compared: not null or
    zero, all components finite, and of the length that most rows have. Of
    different vectors under one id, the smallest in order stays."""
    good = F.expr("forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(v, x -> x != 0)")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).filter("vec_id is not null").filter(good)
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.filter(F.size("v") == (sizes.size if sizes else 0))
    return rows.groupBy("vec_id").agg(F.min("v").alias("embedding"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class RotatedCodes:
    """The index: a written table of codes, scalars and vectors of all rows.
    The centre is the mean of `FIT_ROWS` rows at most, chosen by hash."""

    def __init__(self, vectors: DataFrame, seed: int = 11):
        self.scratch = Scratch(vectors.sparkSession, "rotated_codes")
        rows = self.scratch.keep(usable(vectors), "vectors")
        sample = [r.embedding for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).collect()]
        self.size = len(sample[0]) if sample else 0
        self.centre = np.mean(sample, axis=0) if sample else np.zeros(0)
        self.rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((self.size, self.size)))[0]
        centre, rotation = self.centre, self.rotation

        def run(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                turned = (matrix(batch.column("embedding")) - centre) @ rotation
                radius = np.sqrt((turned**2).sum(axis=1))
                fit = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / np.maximum(radius, 1e-300)
                codes = [x.tobytes() for x in np.packbits(turned > 0, axis=1)]
                arrays = [batch.column("vec_id"), batch.column("embedding"), pa.array(codes), pa.array(radius), pa.array(fit)]
                yield pa.RecordBatch.from_arrays(arrays, names=["vec_id", "embedding", "code", "radius", "fit"])

        self.rows = self.scratch.keep(rows.mapInArrow(run, INDEX), "codes")

    def search(self, is_query, k: int = 10, deviations: float = 4.0) -> DataFrame:
        """`query_id`, `rank` (from 1), `vec_id` and `score`, the Euclidean
        distance: the `k` nearest rows of each row for which `is_query` holds,
        itself left out. Ties go to the smaller id.

        Queries pass over the index in blocks of about `QUERIES_AT_ONCE`, so
        what an executor receives at once is bounded.
        """
        queries = self.rows.filter(is_query).select("vec_id", "embedding")
        blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
        found = None
        for block in range(blocks):
            rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
            part = self._pass([r.vec_id for r in rows], [r.embedding for r in rows], k, deviations)
            found = part if found is None else found.union(part)
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _pass(self, ids: list[int], vectors: list[list[float]], k: int, deviations: float) -> DataFrame:
        size, centre, rotation = self.size, self.centre, self.rotation
        sent = self.rows.sparkSession.sparkContext.broadcast((np.array(ids, np.int64), np.array(vectors, np.float64)))

        def run(batches):
            ids, vectors = sent.value
            best_id = np.full((len(ids), k), np.iinfo(np.int64).max)
            best = np.full((len(ids), k), np.inf)
            if not len(ids):
                return
            turned = (vectors - centre) @ rotation
            length = np.sqrt((turned**2).sum(axis=1))
            unit = turned / np.maximum(length, 1e-300)[:, None]
            for batch in batches:
                if not batch.num_rows:
                    continue
                own, rows = batch.column("vec_id").to_numpy(), matrix(batch.column("embedding"))
                packed = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(own), -1)
                signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
                radius, fit = batch.column("radius").to_numpy(), np.maximum(batch.column("fit").to_numpy(), 1e-9)
                error = deviations * np.sqrt(np.maximum(0, 1 - fit**2)) / fit / np.sqrt(max(1, size - 1))
                for at in range(0, len(ids), QUERY_SLICE):
                    part = slice(at, at + QUERY_SLICE)
                    inner = (unit[part].astype(np.float32) @ signs.T) / np.sqrt(size) / fit
                    scale = 2 * length[part, None] * radius
                    square = length[part, None] ** 2 + radius**2 - scale * inner
                    square[ids[part, None] == own] = np.inf
                    # The k-th best upper bound so far; exact distances of earlier batches count too.
                    upper = np.partition(square + scale * error, min(k, len(own)) - 1, axis=1)[:, min(k, len(own)) - 1]
                    limit = np.minimum(upper if len(own) >= k else np.inf, best[part, -1] ** 2)
                    query, row = np.nonzero((square - scale * error <= limit[:, None] * (1 + 1e-6) + 1e-12) & np.isfinite(square))
                    exact = np.empty(len(query))
                    for i in range(0, len(query), 1 << 16):
                        some = slice(i, i + (1 << 16))
                        exact[some] = np.sqrt(((vectors[at + query[some]] - rows[row[some]]) ** 2).sum(axis=1))
                    order = np.lexsort((own[row], exact, query))
                    query, row, exact = query[order], row[order], exact[order]
                    place = np.arange(len(query)) - np.searchsorted(query, query)
                    near = place < k
                    new, new_id = np.full((len(inner), k), np.inf), np.full((len(inner), k), np.iinfo(np.int64).max)
                    new[query[near], place[near]], new_id[query[near], place[near]] = exact[near], own[row[near]]
                    both, both_id = np.hstack([best[part], new]), np.hstack([best_id[part], new_id])
                    order = np.lexsort((both_id, both))[:, :k]
                    best[part], best_id[part] = np.take_along_axis(both, order, 1), np.take_along_axis(both_id, order, 1)
            query, place = np.nonzero(np.isfinite(best))
            arrays = [pa.array(ids[query]), pa.array(best_id[query, place]), pa.array(best[query, place])]
            yield pa.RecordBatch.from_arrays(arrays, names=["query_id", "vec_id", "score"])

        return self.rows.select("vec_id", "embedding", "code", "radius", "fit").mapInArrow(run, "query_id bigint, vec_id bigint, score double")
