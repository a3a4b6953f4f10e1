"""Many strings sorted at once by comparing hashes of their common beginnings."""

from __future__ import annotations

import numpy as np

from feedline.llm.rolling import PrefixHashes


class SuffixSort:
    """Stretches of one byte string: stretch i begins at ``start[i]`` and has ``size[i]`` bytes."""

    def __init__(self, data: bytes, start: np.ndarray, size: np.ndarray):
        self.data, self.start, self.size = data, start, size
        self.hashes = PrefixHashes(np.frombuffer(data, np.uint8))

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many bytes the stretches x and y have in common at their beginning, by binary
        search for the longest beginnings of equal hash."""
        a, b = self.start[x], self.start[y]
        low, high = np.zeros(len(x), np.int64), np.minimum(self.size[x], self.size[y])
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes.of(a, a + middle) == self.hashes.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, x: np.ndarray, y: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether stretch x sorts before stretch y; ``ties`` decides for equal ones."""
        same, edge = self.common(x, y), np.minimum(self.size[x], self.size[y])
        over, text = same == edge, self.hashes.data
        last = len(text) - 1
        lower = text[np.minimum(self.start[x] + same, last)] < text[np.minimum(self.start[y] + same, last)]
        shorter = (self.size[x] < self.size[y]) | ((self.size[x] == self.size[y]) & ties)
        return np.where(over, shorter, lower)

    def sort(self, group: np.ndarray) -> np.ndarray:
        """The stretches in order within their groups (ascending numbers), by merge sort.

        All pairs of neighbouring runs of one width merge in one pass: each stretch finds its
        place in the other run by binary search.
        """
        order, n = np.arange(len(group)), len(group)
        first = np.searchsorted(group, group)
        count = np.searchsorted(group, group, side="right") - first
        at, width = np.arange(n) - first, 1
        while width < count.max(initial=0):
            run = at // width
            other = first + (run ^ 1) * width
            low, high = np.zeros(n, np.int64), np.clip(first + count - other, 0, width)
            met = np.flatnonzero(high > 0)
            place = low.copy()
            lo, hi = low[met], high[met]
            while len(live := np.flatnonzero(lo < hi)):
                middle, i = (lo[live] + hi[live]) // 2, met[live]
                less = self.before(order[other[i] + middle], order[i], ties=run[i] % 2 == 1)
                lo[live], hi[live] = np.where(less, middle + 1, lo[live]), np.where(less, hi[live], middle)
            place[met] = lo
            target = first + (run // 2) * 2 * width + at % width + place
            new = np.empty_like(order)
            new[target] = order
            order, width = new, 2 * width
        return order

    def neighbours(self, order: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Common bytes of each sorted stretch with the one before it in its group, else -1.
        The bytes themselves are compared too, so equal hashes of different bytes do no harm."""
        common = np.full(len(order), -1, np.int64)
        inner = np.flatnonzero(group[1:] == group[:-1]) + 1
        common[inner] = self.common(order[inner - 1], order[inner])
        for i in inner:
            a, b, n = self.start[order[i - 1]], self.start[order[i]], common[i]
            if self.data[a : a + n] != self.data[b : b + n]:
                common[i] = next(j for j in range(n) if self.data[a + j] != self.data[b + j])
        return common
