"""Benchmark decontamination: find test phrases in training documents.

Every shard (a bounded run of documents inside a task) gets an FM-index over
its words. All phrases are searched backwards at once through wavelet ranks,
their places come from sampled suffix positions, and overlapping occurrences
merge into spans to remove. Documents are never shuffled.

A phrase is a window of consecutive words of one benchmark item; an item with
fewer words is one phrase as a whole. Words are runs of ASCII letters and
digits and all non-ASCII characters, A-Z lower-cased.
"""

from __future__ import annotations

import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqflow.llm.batches import ASCII_LOWER, add_columns, raw_bytes, set_aside
from souqflow.llm.fm_index import FMIndex

#: Lower-cases A-Z and turns every other ASCII character than 0-9 and a-z into a space.
TO_WORDS = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c > 0x7F else 0x20 for c in ASCII_LOWER)
WORD = re.compile(rb"[^ ]+")
#: Benchmark text sent to the executors at once.
BLOCK_BYTES = 32 << 20
FOUND = "leak_words bigint, leak_spans array<struct<first:int,last:int>>, leak_items array<string>"


def phrase_table(items: list[tuple[object, bytes]], window: int) -> SimpleNamespace:
    """The windows of a block of benchmark items, as right-aligned rows of
    word numbers, with the ids of the items that hold each."""
    vocabulary: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set] = {}
    for item, text in items:
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in text.translate(TO_WORDS).split()]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(tuple(words[i : i + window]), set()).add(None if item is None else str(item))
    patterns = np.zeros((len(owners), window), np.int64)
    for i, p in enumerate(owners):
        patterns[i, window - len(p) :] = p
    return SimpleNamespace(
        vocabulary=vocabulary,
        lengths=np.array([len(p) for p in owners], np.int64),
        patterns=patterns,
        owners=[sorted(x - {None}) for x in owners.values()],
    )


def search(phrases: SimpleNamespace, texts: list[bytes | None]) -> tuple[list[int], list[np.ndarray], list[set[str]]]:
    """Per text: how many words it has, a mask of the words inside any
    occurrence of a phrase, and the ids of the items that occur."""
    number = phrases.vocabulary.get
    totals, ids = [], []
    for text in texts:
        words = (text or b"").translate(TO_WORDS).split()
        totals.append(len(words))
        ids.append(np.fromiter(map(number, words, [0] * len(words)), np.int64, len(words)))
        ids.append(np.zeros(1, np.int64))
    stream = np.concatenate(ids)
    hit = np.zeros(len(stream) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    ends = np.cumsum(np.array(totals) + 1)

    # A word that no phrase has is a break. Of the stretches between breaks,
    # those shorter than every phrase can't hold one and aren't indexed.
    breaks = np.flatnonzero(stream == 0)
    begins = np.r_[0, breaks[:-1] + 1]
    long = breaks - begins >= (phrases.lengths.min() if len(phrases.lengths) else len(stream) + 1)
    if long.any():
        sizes = (breaks - begins + 1)[long]
        source = np.repeat(begins[long] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
        index = FMIndex(stream[source], len(phrases.vocabulary))
        low, high = index.ranges(phrases.patterns, phrases.lengths)
        counts = high - low
        which = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        at = source[index.locate(rows)]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + phrases.lengths[which], -1)
        doc = np.searchsorted(ends, at, side="right")
        for pair in np.unique(doc * len(counts) + which).tolist():
            items[pair // len(counts)].update(phrases.owners[pair % len(counts)])
    covered = np.cumsum(hit)[:-1] > 0
    return totals, [m[:-1] for m in np.split(covered, ends[:-1])], items


def spans(mask: np.ndarray) -> list[dict[str, int]]:
    """Merged runs of hit words, as first and last word number (inclusive)."""
    edge = np.flatnonzero(np.diff(np.r_[0, mask.astype(np.int8), 0]))
    return [{"first": a, "last": b - 1} for a, b in edge.reshape(-1, 2).tolist()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Append to every document `leak_words` (its number of words),
    `leak_spans` (merged spans of leaked words, by word number from 0) and
    `leak_items` (ids of the benchmark items that occur, sorted as strings).

    `docs` has a `text`, `benchmark` has `item_id` and `text`. Null and empty
    texts have no words. An item without an id marks words but isn't listed.
    The benchmark goes to the executors in blocks of `BLOCK_BYTES` at most
    (or one item): a larger one takes further passes inside the same tasks,
    which merge their spans with those found so far.
    """
    items = benchmark.filter("length(text) > 0").select("item_id", F.encode("text", "UTF-8").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 if size <= BLOCK_BYTES else -(-2 * size // BLOCK_BYTES)
    block_of = F.pmod(F.xxhash64("text"), F.lit(blocks))
    out = docs
    for block in range(blocks):
        rows = items.filter(block_of == block).collect()
        phrases = phrase_table([(r.item_id, bytes(r.text)) for r in rows], window)
        sent = docs.sparkSession.sparkContext.broadcast(phrases)
        out = add_columns(out, "text", _step(sent, block > 0), FOUND)
    return out


def _step(sent, more: bool):
    def compute(batch):
        totals, masks, items = search(sent.value, raw_bytes(batch.column("text")))
        if more:
            for mask, old in zip(masks, batch.column("leak_spans").to_pylist()):
                for x in old:
                    mask[x["first"] : x["last"] + 1] = True
            for found, old in zip(items, batch.column("leak_items").to_pylist()):
                found.update(old)
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        return {
            "leak_words": pa.array(totals, pa.int64()),
            "leak_spans": pa.array([spans(m) if m.any() else [] for m in masks], kind),
            "leak_items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        }

    return compute


def cut(text: bytes, found: list[dict[str, int]]) -> bytes:
    """`text` without the given spans of words; what follows a span stays,
    punctuation included."""
    places = [m.span() for m in WORD.finditer(text.translate(TO_WORDS))]
    kept, at = [], 0
    for x in found:
        kept.append(text[at : places[x["first"]][0]])
        at = places[x["last"]][1]
    return b"".join([*kept, text[at:]])


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """`docs` without the spans that the benchmark shares with them.

    Columns stay as they are. A document that loses all its words goes;
    documents that had none to begin with stay.
    """

    def compute(batch):
        texts = batch.column("text")
        rows = zip(raw_bytes(texts), batch.column("leak_spans").to_pylist())
        return {"text": pa.array([cut(t, s).decode() if s else None if t is None else t.decode() for t, s in rows], texts.type)}

    rows, restore = set_aside(docs, "text")
    found = find_leaks(rows, benchmark, window)
    lost = F.expr("aggregate(leak_spans, 0L, (n, x) -> n + x.last - x.first + 1)")
    left = found.filter((F.size("leak_spans") == 0) | (lost < F.col("leak_words")))
    return restore(add_columns(left, "text", compute, "text string"))
