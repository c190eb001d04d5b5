"""An FM-index over integer symbols, with vectorised search for many patterns."""

from __future__ import annotations

import numpy as np

SAMPLE = 8


class WaveletMatrix:
    """Ranks of symbols in a sequence: one bit vector per bit of a symbol,
    each with running counts per 64 positions."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            counts = np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]]
            self.levels.append((bit, words, counts, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def _ones(words: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return counts[word] + np.bitwise_count(words[word] & below)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often symbol[i] occurs before position at[i]."""
        start = np.zeros_like(at)
        for bit, words, counts, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            s, e = self._ones(words, counts, start), self._ones(words, counts, at)
            start, at = np.where(one, zeros + s, start - s), np.where(one, zeros + e, at - e)
        return at - start

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and how often it occurs before it."""
        symbol, start = np.zeros_like(at), np.zeros_like(at)
        for bit, words, counts, zeros in self.levels:
            one = (words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            symbol |= one.astype(np.int64) << bit
            s, e = self._ones(words, counts, start), self._ones(words, counts, at)
            start, at = np.where(one, zeros + s, start - s), np.where(one, zeros + e, at - e)
        return symbol, at - start


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order, by prefix doubling. Each
    symbol 0 is a break that compares by its position, so no comparison runs
    past it."""
    n = len(text)
    breaks = text == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, text + int(breaks.sum()))
    width = 1
    order = np.argsort(rank, kind="stable")
    while True:
        change = rank[order[1:]] != rank[order[:-1]]
        tied = np.r_[False, ~change] | np.r_[~change, False]
        dense = np.empty(n, np.int64)
        # Named by the first place of the tie, so that ranks of settled suffixes stay.
        dense[order] = np.maximum.accumulate(np.where(np.r_[True, change], np.arange(n), 0))
        rank = dense
        places = np.flatnonzero(tied)
        if not len(places):
            return order
        at = order[places]
        after = np.where(at + width < n, rank[np.minimum(at + width, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + after
        inner = np.argsort(key, kind="stable")
        order[places] = at[inner]
        key = key[inner]
        # Spread the new order as distinct ranks between the old ones.
        fresh = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        new = places[fresh]
        rank = rank.copy()
        rank[order[places]] = np.repeat(new, np.diff(np.r_[fresh, len(key)]))
        width *= 2


class FMIndex:
    """Finds every occurrence of many patterns in a text of symbols 1, 2, ...
    with breaks (0) that no pattern crosses. The text ends with a break."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = suffix_order(text)
        before = text[order - 1]  # the symbol before each suffix; the first one's is the last break
        self.bwt = WaveletMatrix(before, max(1, int(symbols).bit_length()))
        self.starts = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols + 1))]
        # Positions kept: every SAMPLE-th, and those after a break, so that a walk back never meets one.
        sampled = (order % SAMPLE == 0) | (before == 0)
        self.sampled, self.position = sampled, order[sampled]
        self.place = np.cumsum(sampled) - 1

    def ranges(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search. Row i of `patterns` holds lengths[i] symbols, at
        its right end. Returns the range of matching suffixes per pattern."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.starts[-1], np.int64)
        for step in range(patterns.shape[1]):
            live = np.flatnonzero((step < lengths) & (low < high))
            if not len(live):
                break
            symbol = patterns[live, -1 - step]
            first = self.starts[symbol]
            low[live] = first + self.bwt.rank(symbol, low[live])
            high[live] = first + self.bwt.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back until a sampled one."""
        steps = np.zeros_like(rows)
        rows = rows.copy()
        away = np.flatnonzero(~self.sampled[rows])
        while len(away):
            symbol, before = self.bwt.read(rows[away])
            rows[away] = self.starts[symbol] + before
            steps[away] += 1
            away = away[~self.sampled[rows[away]]]
        return self.position[self.place[rows]] + steps
