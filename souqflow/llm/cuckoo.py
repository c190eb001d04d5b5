"""Cuckoo filters over 64-bit keys: approximate sets that allow deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 500
MIX = 0x9E3779B97F4A7C15
MASK64 = (1 << 64) - 1


class CuckooFilter:
    """Buckets of four 16-bit fingerprints. A key may sit in either of two
    buckets; each bucket index follows from the other and the fingerprint, so
    a key can be moved and removed without the key itself."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def build(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of distinct keys (uint64), at most about 80% full. A
        table that can't place a key is rebuilt at twice the size."""
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, len(keys)) / (SLOTS * 0.8)))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if all(map(made.insert, keys.tolist())):
                return made
            buckets *= 2

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 48) or 1
        size = len(self.table) - 1
        first = ((key * MIX & MASK64) >> 32) & size
        return mark, first, first ^ (mark * 0x5BD1E995 & size)

    def insert(self, key: int) -> bool:
        mark, first, second = self._places(key)
        size = len(self.table) - 1
        for at in (first, second):
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        at = second
        for kick in range(MAX_KICKS):
            slot = kick % SLOTS
            mark, self.table[at, slot] = int(self.table[at, slot]), mark
            at ^= mark * 0x5BD1E995 & size
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        return False

    def delete(self, key: int) -> bool:
        mark, first, second = self._places(key)
        for at in (first, second):
            held = np.flatnonzero(self.table[at] == mark)
            if len(held):
                self.table[at, held[0]] = 0
                return True
        return False

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """True for every key in the filter, and for a few others."""
        mark = np.maximum(keys >> np.uint64(48), np.uint64(1))
        size = np.uint64(len(self.table) - 1)
        first = ((keys * np.uint64(MIX)) >> np.uint64(32)) & size
        second = first ^ (mark * np.uint64(0x5BD1E995) & size)
        mark = mark[:, None]
        return (self.table[first] == mark).any(axis=1) | (self.table[second] == mark).any(axis=1)
