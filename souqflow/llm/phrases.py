"""Phrase collocation mining: which words stand together more than chance has it.

Exact counts come from HAT-tries, one per language and phrase length, inside
each task. What exceeds their memory leaves as sorted runs; Spark brings the
runs together by prefix (the first two words) and adds them up.

Most phrases of a corpus are far too rare to matter, so a sieve goes first. It
adds up counts of hashed phrases, length by length, and marks the frequent
ones in a bitmap of fixed size. A phrase is hashed only if the two phrases
inside it, one word shorter, are marked. A collision or a crowded bitmap lets
rare phrases through to the tries, whose exact totals then drop them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from itertools import count as numbers

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqflow.llm.batches import Scratch, pieces, raw_bytes
from souqflow.llm.hat_trie import HatTrie

SPACE, END = 0x20, 0xFF
#: Lower case, and one sign (no UTF-8 text holds it) for all that ends a piece.
SIGNS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + bytes([END]) * 10)
#: Bits of the bitmap of frequent phrases; a power of two.
BITMAP_BITS = 1 << 27
#: Phrases and words that a task holds before it spills, and codes it adds up at once.
MOST_PHRASES, MOST_WORDS, MOST_CODES = 1 << 19, 1 << 19, 1 << 21
TEXT_AT_ONCE = 2 << 20
#: An odd number and its inverse modulo 2^64, for hashing words in one sweep.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)


def _texts(batches, at_once: int) -> Iterator[tuple[str, bytes]]:
    """The texts of each language in a piece of a batch, with `SIGNS` applied."""
    for batch in batches:
        for piece in pieces(batch, "text", at_once):
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(piece.column("lang").to_pylist(), raw_bytes(piece.column("text"))):
                texts.setdefault(lang, []).append(text or b"")
            for lang, some in texts.items():
                yield lang, b"\n".join(some).translate(SIGNS)


class Hasher:
    """Hashes all words of a text at once."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def words(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word, and whether the next word is in the same piece."""
        signs = np.frombuffer(text, np.uint8)
        if len(signs) >= len(self.powers):
            steps = np.full(2 * len(signs) + 1, BASE, np.uint64), np.full(2 * len(signs) + 1, UNBASE, np.uint64)
            self.powers, self.inverses = map(np.cumprod, steps)
        inside = np.r_[False, (signs != SPACE) & (signs != END), False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.r_[np.uint64(0), np.cumsum((signs + np.uint64(1)) * self.powers[: len(signs)])]
        hashed = (sums[ends] - sums[starts]) * self.inverses[starts]
        hashed = (hashed ^ (hashed >> np.uint64(32))) * np.uint64(BASE)
        piece = np.cumsum(signs == END)[starts] if len(starts) else starts
        return hashed ^ (hashed >> np.uint64(29)), np.r_[piece[1:] == piece[:-1], False][: len(starts)]


def codes(hashed: np.ndarray, joined: np.ndarray, lang: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A code for the phrase of `length` words that starts at each word, and
    whether that phrase lies in one piece (all but the last few places)."""
    code, whole = hashed, np.ones(len(hashed), bool)
    for i in range(1, length):
        code = ((code[:-1] << np.uint64(7)) | (code[:-1] >> np.uint64(57))) ^ hashed[i:]
        whole = whole[:-1] & joined[i - 1 : len(joined) - 1]
    return code ^ np.uint64(xxhash.xxh64_intdigest(f"{length} {lang}".encode())), whole


def marked(code: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which codes have their bit set."""
    at = code & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _sieve(lengths: list[int], sent, most_codes: int):
    """Adds up the codes of phrases that may be frequent."""

    def run(batches):
        hasher, found, held = Hasher(), [], 0

        def added():
            code, counts = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(counts)], names=["code", "f"])

        for lang, text in _texts(batches, TEXT_AT_ONCE):
            hashed, joined = hasher.words(text)
            for length in lengths:
                code, whole = codes(hashed, joined, lang, length)
                if sent is not None:
                    inner, _ = codes(hashed, joined, lang, length - 1)
                    inner = marked(inner, np.frombuffer(sent.value, np.uint8))
                    whole = whole & inner[:-1] & inner[1:]
                found.append(code[whole])
                held += len(found[-1])
            if held > most_codes:
                yield added()
                found, held = [], 0
        if found:
            yield added()

    return run


class Words(dict):
    """Numbers words as they come."""

    def __init__(self):
        self.listed, self.next = [], numbers().__next__

    def __missing__(self, word: bytes) -> int:
        self.listed.append(word)
        self[word] = number = self.next()
        return number


def _counter(max_words: int, sent, most_phrases: int, most_words: int):
    """Counts the phrases that the sieve left, as text; a null phrase stands
    for all words of the language."""

    def run(batches):
        hasher, words, totals = Hasher(), Words(), {}
        single: dict[str, np.ndarray] = {}  # counts by word id
        tries: dict[tuple[str, int], HatTrie] = {}

        def spilled(keep: float):
            """Sorted runs, until the share `keep` of each trie is left; with none left, single words too."""
            for lang, counts in [] if keep else single.items():
                seen = counts > 0  # the numbers of words are shared by all languages
                yield out([lang], list(compress(words.listed, seen.tolist())), counts[seen])
            for (lang, _), trie in tries.items():
                for ids, counts in trie.spill(int(trie.size * keep)):
                    columns = [map(words.listed.__getitem__, column) for column in ids.T.tolist()]
                    yield out([lang], list(map(b" ".join, zip(*columns))), counts)

        def out(langs, phrases, counts):
            langs = pa.array(langs * (len(phrases) // len(langs)), pa.string())
            return pa.RecordBatch.from_arrays([langs, pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts)], names=["lang", "phrase", "f"])

        bitmap = np.frombuffer(sent.value, np.uint8)
        for lang, text in _texts(batches, TEXT_AT_ONCE):
            hashed, joined = hasher.words(text)
            totals[lang] = totals.get(lang, 0) + len(hashed)
            kept = []
            for length in range(1, max_words + 1):
                code, whole = codes(hashed, joined, lang, length)
                inner = kept[-1][:-1] & kept[-1][1:] if kept else whole
                kept.append(inner & whole & marked(code, bitmap))
            needed = kept[0]
            found = compress(text.replace(b"\xff", b" ").split(), needed.tolist())
            ids = np.zeros(len(hashed), np.int32)
            ids[needed] = np.fromiter(map(words.__getitem__, found), np.int32, np.count_nonzero(needed))
            counts = np.bincount(ids[needed], minlength=len(words))
            before = single.get(lang, counts[:0])
            counts[: len(before)] += before
            single[lang] = counts
            for length in range(2, max_words + 1):
                at = np.flatnonzero(kept[length - 1])
                if len(at):
                    trie = tries.setdefault((lang, length), HatTrie(length))
                    trie.add(np.column_stack([ids[at + i] for i in range(length)]))
            if len(words) > most_words:
                yield from spilled(0)
                words, single, tries = Words(), {}, {}
            elif sum(trie.size for trie in tries.values()) > most_phrases:
                yield from spilled(0.5)
        yield from spilled(0)
        if totals:
            yield out(list(totals), [None] * len(totals), np.array(list(totals.values())))

    return run


def _mark(bitmap: bytearray, frequent: DataFrame) -> None:
    """Set the bit of each code. What comes to the driver has the bitmap's size, however many codes there are."""
    place = F.col("code").bitwiseAND(F.lit(8 * len(bitmap) - 1)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    for row in parts.toLocalIterator():
        start = (row.part - 1) * len(row.bits)
        old = int.from_bytes(bitmap[start : start + len(row.bits)], "big")
        bitmap[start : start + len(row.bits)] = (old | int.from_bytes(row.bits, "big")).to_bytes(len(row.bits), "big")


def _runs(rows: DataFrame, *limits) -> DataFrame:
    """The sorted runs of `_counter`. Each task returns every frequent phrase that
    it meets, so there is one task per core and not one per block of the input:
    else phrases times tasks would grow much faster than the input."""
    tasks = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    return tasks.mapInArrow(_counter(*limits), "lang string, phrase string, f bigint")


def count_phrases(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    bitmap_bits: int = BITMAP_BITS,
    most_phrases: int = MOST_PHRASES,
    most_words: int = MOST_WORDS,
    most_codes: int = MOST_CODES,
) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases that occur `min_count` times in a language.

    `docs` has `text` and `lang`; a null language is `und`. Only A-Z is
    lower-cased. A phrase lies between signs of punctuation and line breaks;
    its words are parted by spaces and tabs. Returns `lang`, `phrase`,
    `length` (words) and `f`, and per language its number of words `n`.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    context, bitmap, sent = docs.sparkSession.sparkContext, bytearray(bitmap_bits // 8), None
    # As many parts as keep a part's table of codes small; codes grow with the input.
    parts = max(8 * rows.rdd.getNumPartitions(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    for lengths in ([1, 2], *([length] for length in range(3, max_words + 1))):
        coded = rows.mapInArrow(_sieve(lengths, sent, most_codes), "code bigint, f bigint")
        _mark(bitmap, coded.repartition(parts, "code").groupBy("code").agg(F.sum("f").alias("f")).filter(F.col("f") >= min_count))
        if sent is not None:
            sent.unpersist()
        sent = context.broadcast(bytes(bitmap))
    runs = _runs(rows, max_words, sent, most_phrases, most_words).select("lang", F.substring_index("phrase", " ", 2).alias("prefix"), "phrase", "f")
    counted = runs.repartition("lang", "prefix").groupBy("lang", "prefix", "phrase").agg(F.sum("f").alias("f"))
    frequent = counted.filter((F.col("f") >= min_count) | F.col("phrase").isNull()).select("lang", "phrase", "f")
    frequent = Scratch(docs.sparkSession, "phrases").keep(frequent.withColumn("length", F.size(F.split("phrase", " "))), "counts")
    return frequent.filter("phrase is not null"), frequent.filter("phrase is null").select("lang", F.col("f").alias("n"))


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000, covered_pct: int = 100, **limits: int) -> DataFrame:
    """The `top` collocations of each language.

    A phrase of `a` occurrences, cut after its first k words into parts with
    `l` and `r` occurrences, scores floor(1000 * a * n / (l * r)); its weakest
    cut counts, of equal ones the first. A phrase goes when a longer one around
    it has at least `covered_pct` percent of its occurrences. Returns `lang`,
    `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`. Languages without a
    phrase of two words that is frequent enough have no row. `limits` are the
    memory limits of `count_phrases`.
    """
    counts, totals = count_phrases(docs, max_words, min_count, **limits)
    phrases = counts.filter("length > 1").withColumnRenamed("f", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring_index(phrase, ' ', k - length)"))
    part = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumn("above", wide("a") * wide("n") * F.lit(1000).cast("decimal(4,0)")).withColumn("below", wide("l") * wide("r"))
    cuts = cuts.withColumn("score", F.expr("above div below"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A longer phrase is at most as frequent as the ones inside it, so those one word longer tell.
    inner = F.expr("array(substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length))")
    around = phrases.filter("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
    around = around.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    left = weakest.join(around, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * covered_pct)
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
