"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams (one to three letters, word
ends included) by rank. A document gets the language whose profile is nearest
by out-of-place distance: how far, on average, each of the document's n-grams
sits from its rank in the language's profile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqflow.llm.batches import add_columns, pieces

PROFILE = 300
LETTERS_END = 0x32400  # no letters are assigned beyond
WORD_END = 1


def letter_table() -> np.ndarray:
    """Lower-case code point of every letter, 1 for all other characters."""
    table = np.full(0x110000, WORD_END, np.int64)
    for code in range(LETTERS_END):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def ngrams(text: str | None, table: np.ndarray) -> np.ndarray:
    """Every n-gram of a text as one number, 21 bits a letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    letters = np.r_[WORD_END, table[codes], WORD_END]
    ends = letters == WORD_END
    letters = letters[~(ends & np.r_[False, ends[:-1]])]
    ends = letters == WORD_END
    if len(letters) < 3:
        return np.zeros(0, np.int64)
    pairs = letters[:-1] << 21 | letters[1:]
    triples = (pairs[:-1] << 21 | letters[2:])[~ends[1:-1]]
    return np.concatenate([letters[~ends], pairs, triples])


def count(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in order, and how often each occurs."""
    grams = np.sort(grams)
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], np.diff(first, append=len(grams))


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> DataFrame:
    """`lang`, `gram` and `place` (from 0) of each language's `size` most
    frequent n-grams, counted over all rows of `text` and `lang`."""

    def run(batches):
        table = letter_table()
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts, langs = piece.column("text").to_pylist(), piece.column("lang").to_pylist()
                for lang in sorted(set(langs)):
                    grams, n = count(np.concatenate([ngrams(t, table) for t, x in zip(texts, langs) if x == lang]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"]
                    )

    rows = labelled.filter("lang is not null and text is not null").select("text", "lang")
    counts = rows.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.select("lang", "gram", place.alias("place")).filter(F.col("place") < size)


def identify(docs: DataFrame, profiles: DataFrame, size: int = PROFILE) -> DataFrame:
    """Append `lang_pred` and `score` (1: the same ranks, 0: no n-gram shared).

    Null texts, texts without a letter and all texts if there are no profiles
    get `und` and score 0. Ties go to the language that sorts first. The
    profiles hold `size` rows a language and go to every executor.
    """
    rows = profiles.collect()
    langs = sorted({r.lang for r in rows})
    known = np.unique(np.array([r.gram for r in rows], np.int64))
    places = np.full((len(known) + 1, len(langs)), size, np.int64)  # the last row stands for unknown n-grams
    number = {lang: i for i, lang in enumerate(langs)}
    for r in rows:
        places[np.searchsorted(known, r.gram), number[r.lang]] = r.place
    sent = docs.sparkSession.sparkContext.broadcast((langs, known, places))
    table: list[np.ndarray] = []

    def one(text: str | None) -> tuple[str, float]:
        langs, known, places = sent.value
        grams, n = count(ngrams(text, table[0]))
        if not len(grams) or not langs:
            return "und", 0.0
        top = grams[np.argsort(-n, kind="stable")[:size]]
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        there = places[np.where(known[at] == top, at, len(known))]
        apart = np.where(there == size, size, np.abs(there - np.arange(len(top))[:, None])).mean(axis=0)
        best = int(np.argmin(apart))
        return langs[best], float(1 - apart[best] / size)

    def compute(batch):
        if not table:
            table.append(letter_table())
        found = [one(x) for x in batch.column("text").to_pylist()]
        return {"lang_pred": pa.array([x[0] for x in found], pa.string()), "score": pa.array([x[1] for x in found], pa.float64())}

    return add_columns(docs, "text", compute, "lang_pred string, score double")
