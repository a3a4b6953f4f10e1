"""A full-text index over integer symbols: backward search by wavelet ranks, sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    rank, step, n = text.astype(np.int64), 1, len(text)
    while True:
        later = np.zeros(n, np.int64)
        later[: max(0, n - step)] = rank[step:] + 1
        key = rank * (int(later.max(initial=0)) + 1) + later
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        new = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if n == 0 or new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Finds all occurrences of many phrases in a sequence of positive integers."""

    def __init__(self, text: np.ndarray, every: int = 8):
        text = np.concatenate([text, [0]])
        order = suffix_order(text)
        last = text[order - 1]
        self.size = len(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(last))])
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1
            self.levels.append((bit, ones, np.concatenate([[0], np.cumsum(ones)])))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        kept = order % every == 0
        self.kept, self.kept_rank, self.positions = kept, np.concatenate([[0], np.cumsum(kept)]), order[kept]

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the last column before row ``at``."""
        low = np.zeros_like(at)
        for bit, _, ones in self.levels:
            up, zeros = (symbol >> bit) & 1 == 1, self.size - ones[-1]
            low = np.where(up, zeros + ones[low], low - ones[low])
            at = np.where(up, zeros + ones[at], at - ones[at])
        return at - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows [low, high) of the suffixes that begin with each phrase.

        ``phrases`` has one phrase a line, filled up with 0 on the left.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column > 0) & (high > low))
            known = column[live] < len(self.first) - 1
            high[live[~known]] = low[live[~known]]
            live = live[known]
            symbol = column[live]
            start = self.first[symbol]
            low[live], high[live] = start + self.rank(symbol, low[live]), start + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in ``rows``: step back to the next kept position."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(todo := np.flatnonzero(~self.kept[rows])):
            at = rows[todo]
            symbol, down = np.zeros_like(at), at.copy()
            for bit, bits, ones in self.levels:
                one = bits[down]
                symbol |= one << bit
                down = np.where(one == 1, self.size - ones[-1] + ones[down], down - ones[down])
            rows[todo] = self.first[symbol] + self.rank(symbol, at)
            steps[todo] += 1
        return self.positions[self.kept_rank[rows]] + steps
