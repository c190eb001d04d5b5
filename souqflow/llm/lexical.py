"""Ranked lexical search: the best documents for each item of a query table.

Documents are scored term at a time with a limited set of accumulators. An
item's terms go from the rarest to the most frequent. While documents that
hold only the terms still to come could reach the k-th best partial score, a
term opens an accumulator for each new document. After that, terms only add to
the accumulators there are, so the scores of the survivors stay exact.

Each task ranks its own documents; Spark then merges the short lists. The
query table goes to the tasks in blocks of limited size.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souqflow.llm.batches import Scratch, add_columns, raw_bytes

#: Letters, digits and everything beyond ASCII form terms; A-Z becomes a-z.
TERMS = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)
#: Bytes of query text that one pass over the documents serves.
BLOCK_BYTES = 4 << 20
TEXT_AT_ONCE = 8 << 20


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERMS).split()


def _match(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: `doc_id`, its number of terms and which query terms it holds how often."""
    sent = docs.sparkSession.sparkContext.broadcast(numbers)

    def compute(batch):
        found = list(map(terms_of, raw_bytes(batch.column("text"))))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(map(sent.value.get, chain.from_iterable(found), repeat(-1)), np.int64, sizes.sum())
        doc = np.repeat(np.arange(len(found)), sizes)
        known, wide = ids >= 0, max(len(sent.value), 1)
        pair, counts = np.unique(doc[known] * wide + ids[known], return_counts=True)
        bounds = pa.array(np.searchsorted(pair, wide * np.arange(len(found) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (pair % wide, counts)]
        return {"n_terms": pa.array(sizes), "terms": lists[0], "counts": lists[1]}

    return add_columns(docs, "text", compute, "n_terms bigint, terms array<int>, counts array<int>", TEXT_AT_ONCE).drop("text")


def best(item: list[tuple[int, int]], postings: dict[int, tuple[np.ndarray, np.ndarray]], n_docs: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of one item that score at least as much as the `top`-th
    best one, and their scores above 0.

    `item` lists (term, occurrences) with the rarest term first; `postings`
    gives the documents that hold a term and what one occurrence adds to each.
    """
    item = [(*postings[term], times) for term, times in item if term in postings]
    bounds = np.cumsum([0, *(int(gain.max()) * times for _, gain, times in reversed(item))])[::-1]
    scores, open_ = np.zeros(n_docs, np.int64), np.zeros(n_docs, bool)
    growing = True
    for (docs, gain, times), still in zip(item, bounds.tolist()):
        if growing:
            partial = scores[open_]
            growing = len(partial) < top or np.partition(partial, len(partial) - top)[len(partial) - top] <= still
        if growing:
            open_[docs] = True
        else:
            held = open_[docs]
            docs, gain = docs[held], gain[held]
        scores[docs] += gain * times
    found = np.flatnonzero(scores > 0)
    if len(found) > top:
        found = found[scores[found] >= np.partition(scores[found], len(found) - top)[len(found) - top]]
    return found, scores[found]


def _rank(sent, n_docs: int, n_terms: int, top: int):
    def run(batches):
        items, weights = sent.value
        for batch in batches:
            sizes = batch.column("n_terms").to_numpy()
            terms = batch.column("terms").flatten().to_numpy()
            counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(sizes)), batch.column("terms").value_lengths().to_numpy())
            length = 25 + 75 * sizes * n_docs // max(n_terms, 1)
            gain = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[doc]))
            order = np.argsort(terms, kind="stable")
            present, starts = np.unique(terms[order], return_index=True)
            lists = zip(np.split(doc[order], starts[1:]), np.split(gain[order], starts[1:]))
            postings = dict(zip(present.tolist(), lists))
            found = [best(item, postings, len(sizes), top) for item in items] or [(np.empty(0), np.empty(0))]
            which = np.repeat(np.arange(len(found), dtype=np.int32), [len(docs) for docs, _ in found])
            at, scores = (np.concatenate(x).astype(np.int64) for x in zip(*found))
            ids = batch.column("doc_id").take(pa.array(at))
            yield pa.RecordBatch.from_arrays([pa.array(which), ids, pa.array(scores)], names=["item", "doc_id", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The `top` documents of every item, of those with a score above 0.

    `docs` has `doc_id` and `text`, `items` has `item_id` and `text`; null
    texts have no terms. With N documents that have terms, L terms in all and
    df documents that hold a term, the term weighs
    w = floor(1000 ln((2N+2)/(2df+1))). In a document of n terms, tf of them
    this one, it adds w * (10^9 tf div (1000 tf + 8m)) for each occurrence in
    the item, where m = 25 + (75nN div L) is the document's relative length in
    percent, three quarters of it counted. Equal scores go by ascending `doc_id`.

    Returns `item_id`, `rank`, `doc_id` and `score`. Every row of `items` is a
    query of its own and every row of `docs` a document, repeated ids included.
    """
    rows = docs.select("doc_id", "text")
    queries = items.filter("length(text) > 0").select("item_id", F.encode("text", "UTF-8").alias("text"))
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 if size <= BLOCK_BYTES else -(-2 * size // BLOCK_BYTES)
    found = []
    for block in range(blocks):
        some = queries.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if some or not block:
            found.append(_search_block(rows, items.schema["item_id"], some, top))
    return reduce(DataFrame.union, found)


def _search_block(rows: DataFrame, item_id: T.StructField, queries: list, top: int) -> DataFrame:
    spark, scratch = rows.sparkSession, Scratch(rows.sparkSession, "lexical")
    texts = [terms_of(bytes(q.text)) for q in queries]
    numbers = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
    matched = scratch.keep(_match(rows, numbers), "matched")
    n_docs, n_terms = matched.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row per term of the block's items.
    df = dict(matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)

    def rarest_first(text: list[bytes]) -> list[tuple[int, int]]:
        ids, times = np.unique([numbers[term] for term in text], return_counts=True)
        return sorted(zip(ids.tolist(), times.tolist()), key=lambda x: (df.get(x[0], 0), x[0]))

    sent = spark.sparkContext.broadcast(([rarest_first(text) for text in texts if text], weights))
    doc_id = matched.schema["doc_id"]
    schema = T.StructType([T.StructField("item", T.IntegerType()), doc_id, T.StructField("score", T.LongType())])
    ranked = matched.mapInArrow(_rank(sent, n_docs, n_terms, top), schema)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    names = spark.createDataFrame(
        [(i, q.item_id) for i, q in enumerate(q for q, text in zip(queries, texts) if text)],
        T.StructType([T.StructField("item", T.IntegerType()), T.StructField("item_id", item_id.dataType)]),
    )
    return scratch.keep(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "ranked")
