"""SimHash near-duplicate detection with a Gray-order hierarchical index.

A document's fingerprint holds, bit by bit, the majority of the hashes of its
word shingles. Two fingerprints link when they differ in few bits. Links are
found without comparing all pairs:

* With at most k differing bits, two fingerprints agree on at least one of k+1
  bit bands. The fingerprint is rotated once per band so that the band leads;
  the leading band is the top node of the index and the key of the shuffle.
* Inside a task the rotated codes are sorted by Gray rank, which puts codes
  with many common bits side by side. Runs of codes form nodes, runs of nodes
  form upper nodes; a node keeps the bits that all its codes share.
* Pairs of nodes are compared from the top. The shared bits of both nodes give
  a lower bound of the distance that only grows downwards; a pair above k is
  dropped with everything below it. So is a pair whose codes are all
  connected already, which keeps a large cluster of near copies cheap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqflow.llm.batches import ASCII_LOWER, Scratch, add_columns, raw_bytes, set_aside
from souqflow.llm.components import roots

FAN = 8
PAIRS_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one UTF-8 text, as a signed number.

    Words are runs without ASCII white space, A-Z lower-cased. Fewer words
    than a shingle make one shingle; no words make fingerprint zero.
    """
    words = (text or b"").translate(ASCII_LOWER).split()
    if not words:
        return 0
    digest = xxhash.xxh64_digest
    if len(words) <= shingle_words:
        hashes = [digest(b" ".join(words), 42)]
    else:
        shifted = [words[i:] for i in range(shingle_words)]
        hashes = [digest(s, 42) for s in map(b" ".join, zip(*shifted))]
    n = len(hashes)
    bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
    # Eight one-byte counters per machine word; 255 rows can't overflow them.
    rows = bits.view(np.uint64).reshape(n, 8)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 255):
        counts += rows[i : i + 255].sum(axis=0).view(np.uint8)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Append the fingerprint (long) of every document's whole text."""

    def compute(batch):
        values = [fingerprint(x, shingle_words) for x in raw_bytes(batch.column(text))]
        return {name: pa.array(values, pa.int64())}

    return add_columns(docs, text, compute, f"`{name}` bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _merge(component: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of the linked positions a[i] and b[i]."""
    while True:
        low, high = np.minimum(component[a], component[b]), np.maximum(component[a], component[b])
        apart = low < high
        if not apart.any():
            return component
        np.minimum.at(component, high[apart], low[apart])
        while not np.array_equal(component, up := component[component]):
            component = up


def cluster(codes: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """Component of each code, linking codes of one group within `max_bits`.

    Codes are sorted by Gray rank and groups are contiguous. Components are
    named by their first position.
    """
    n = len(codes)
    component = np.arange(n)
    for lag in (1, 2, 3):  # close neighbours in Gray order connect most of a cluster at once
        near = (group[lag:] == group[:-lag]) & (np.bitwise_count(codes[lag:] ^ codes[:-lag]) <= max_bits)
        at = np.flatnonzero(near)
        component = _merge(component, at, at + lag)

    # levels[0] are the codes; each higher node covers up to FAN nodes below it.
    levels = [(np.arange(n), np.arange(1, n + 1), codes, ~np.zeros(n, np.uint64))]
    owner, all_and, all_or = group, codes, codes
    while len(owner) and (owner[1:] == owner[:-1]).any():
        begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.repeat(begins, np.diff(np.r_[begins, len(owner)]))
        first = np.flatnonzero(place % FAN == 0)
        all_and, all_or = np.bitwise_and.reduceat(all_and, first), np.bitwise_or.reduceat(all_or, first)
        levels.append((first, np.r_[first[1:], len(owner)], all_and, ~(all_and ^ all_or)))
        owner = owner[first]

    def spans() -> list[tuple[np.ndarray, np.ndarray]]:
        """Smallest and largest component below each node, by level."""
        out = [(component, component)]
        for first, *_ in levels[1:]:
            out.append((np.minimum.reduceat(out[-1][0], first), np.maximum.reduceat(out[-1][1], first)))
        return out

    left, right = np.divmod(np.arange(FAN * FAN), FAN)
    top = np.arange(len(owner))
    span, open_pairs = spans(), [(len(levels) - 1, top, top)] if len(levels) > 1 else []
    while open_pairs:
        level, a, b = open_pairs.pop()
        if len(a) > PAIRS_AT_ONCE:
            open_pairs.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        first, last, _, _ = levels[level]
        x, y = first[a][:, None] + left, first[b][:, None] + right
        inside = (x < last[a][:, None]) & (y < last[b][:, None]) & ((x < y) if level == 1 else (x <= y))
        x, y = x[inside], y[inside]
        _, _, shared, agree = levels[level - 1]
        low, high = span[level - 1]
        lowest, highest = np.minimum(low[x], low[y]), np.maximum(high[x], high[y])
        apart = np.bitwise_count((shared[x] ^ shared[y]) & agree[x] & agree[y])
        keep = (apart <= max_bits) & (lowest < highest)
        x, y = x[keep], y[keep]
        if not len(x):
            continue
        if level > 1:
            open_pairs.append((level - 1, x, y))
        else:
            component = _merge(component, x, y)
            span = spans()
    return component


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (`a`, `b`) that connect the distinct values of the one column of
    `prints` exactly as all pairs within `max_bits` bits would, but with at
    most one link per value and band."""
    bands = max_bits + 1
    width = 64 // bands
    (name,) = prints.columns

    def rotated(shift: int):
        value = F.col(name)
        return value if not shift else F.shiftleft(value, shift).bitwiseOR(F.shiftrightunsigned(value, 64 - shift))

    shifts = [64 * i // bands for i in range(bands)]
    banded = prints.distinct().select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("shift"), rotated(s).alias("code")) for s in shifts])).alias("x")
    ).select("x.shift", "x.code", F.shiftrightunsigned("x.code", 64 - width).alias("band"))

    def run(batches):
        found = [(b.column("shift").to_numpy(), b.column("code").to_numpy()) for b in batches if b.num_rows]
        if not found:
            return
        shift = np.concatenate([x[0] for x in found]).astype(np.uint64)
        codes = np.concatenate([x[1] for x in found]).view(np.uint64)
        order = np.lexsort((gray_rank(codes), shift))
        shift, codes = shift[order], codes[order]
        lead = codes >> np.uint64(64 - width)
        new = np.r_[True, (shift[1:] != shift[:-1]) | (lead[1:] != lead[:-1])]
        component = cluster(codes, np.cumsum(new), max_bits)
        plain = (codes >> shift) | (codes << ((np.uint64(64) - shift) % np.uint64(64)))
        member = np.flatnonzero(component != np.arange(len(codes)))
        for i in range(0, len(member), 1 << 16):
            at = member[i : i + (1 << 16)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(plain[at].view(np.int64)), pa.array(plain[component[at]].view(np.int64))], names=["a", "b"]
            )

    return banded.repartition("shift", "band").mapInArrow(run, "a bigint, b bigint")


def _rooted(rows: DataFrame, order: Column, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The written fingerprints of `rows` (every column but `text`), and per
    distinct fingerprint its group's `root` and the `least` value of `order`."""
    scratch = Scratch(rows.sparkSession, "simhash")
    prints = scratch.keep(fingerprints(rows, shingle_words).drop("text"), "fingerprints")
    root = roots(near_links(prints.select("fingerprint"), max_bits), scratch)
    distinct = prints.groupBy("fingerprint").agg(F.min(order).alias("least"))
    return prints, distinct.join(root, distinct.fingerprint == root.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in a chain.

    Returns `doc_id`, `fingerprint` (long) and `component_id`, the smallest id
    of the group, one row per input row. Null and blank texts share
    fingerprint zero. Rows without an id are linked too but never name a
    group, so a group of only such rows has a null `component_id`.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints, rooted = _rooted(rows, F.col("doc_id"), shingle_words, max_bits)
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    label = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(label, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep exactly one row of each group: one with the smallest `doc_id`, or
    any if none has an id.

    Ids may repeat or be missing, so rows are told apart by a digest of id and
    text. Rows that share it have the same text and so the same group.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("doc_id", "text")]
    rows, restore = set_aside(docs, "doc_id", "text")
    keyed = rows.withColumn("_row_key", F.unhex(F.sha2(F.concat_ws("\0", *parts), 256)))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row_key")
    _, rooted = _rooted(keyed.select("doc_id", "text", "_row_key"), order, shingle_words, max_bits)
    kept = rooted.groupBy("root").agg(F.min("least").alias("least")).select("least._row_key")
    return restore(keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]))
