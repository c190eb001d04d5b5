"""A HAT-trie that counts phrases of word ids.

Upper levels are trie nodes. Below them phrases lie in hash containers. A
container that grows too large bursts: it becomes a node, and its phrases move
into new containers by their next word. As in other HAT-tries, several words
share a container, so that the many rare ones don't need one each. Memory is
bounded by spilling: the largest subtrees leave the trie as sorted runs, to be
merged with later ones outside.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

#: Phrases in a container before it bursts.
BURST = 1 << 14
#: Children of a node (as a power of two), and levels of nodes.
FAN_BITS, LEVELS = 6, 2
#: Bytes of a word id in a key.
WIDTH = 4


class HatTrie:
    """Counts of phrases of `length` words, given as rows of ids."""

    def __init__(self, length: int, burst: int = BURST):
        self.burst, self.levels = burst, min(length, LEVELS)
        self.root: list | Counter = Counter()
        self.size = 0

    def add(self, rows: np.ndarray) -> None:
        """Count every row of a table of ids (below 2^31)."""
        path = np.zeros(len(rows), np.uint16)
        for level in range(self.levels):
            path = (path << FAN_BITS) | (rows[:, level] & ((1 << FAN_BITS) - 1)).astype(np.uint16)
        order = np.argsort(path, kind="stable")
        step, data = WIDTH * rows.shape[1], rows[order].astype(">u4").tobytes()
        keys = [data[i : i + step] for i in range(0, len(data), step)]
        self.root = self._insert(self.root, path[order], keys, 0)

    def _insert(self, node: list | Counter, path: np.ndarray, keys: list[bytes], level: int) -> list | Counter:
        if isinstance(node, Counter):
            before = len(node)
            node.update(keys)
            self.size += len(node) - before
            return self._burst(node, level) if len(node) > self.burst and level < self.levels else node
        step = 1 << FAN_BITS * (self.levels - level - 1)  # paths below one child
        first = int(path[0]) // (step << FAN_BITS) * (step << FAN_BITS) if len(path) else 0
        bounds = np.searchsorted(path, first + step * np.arange(len(node) + 1)).tolist()
        for child, (i, j) in enumerate(zip(bounds, bounds[1:])):
            if i < j:
                node[child] = self._insert(node[child], path[i:j], keys[i:j], level + 1)
        return node

    def _burst(self, container: Counter, level: int) -> list[Counter]:
        node = [Counter() for _ in range(1 << FAN_BITS)]
        last = WIDTH * (level + 1) - 1  # the byte with the lowest bits of the word id
        for key, count in container.items():
            node[key[last] & (len(node) - 1)][key] = count
        return node

    def _containers(self, node: list | Counter) -> Iterator[Counter]:
        if isinstance(node, Counter):
            yield node
        else:
            for child in node:
                yield from self._containers(child)

    def spill(self, keep: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take the largest subtrees out until at most `keep` phrases are left;
        yields each as a sorted run: rows of ids and their counts."""
        for container in sorted(self._containers(self.root), key=len, reverse=True):
            if self.size <= keep:
                return
            keys = sorted(container)
            ids = np.frombuffer(b"".join(keys), ">u4").reshape(len(keys), -1)
            yield ids, np.fromiter(map(container.__getitem__, keys), np.int64, len(keys))
            self.size -= len(keys)
            container.clear()
