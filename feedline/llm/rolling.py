"""Hashes of any stretch of a byte string from prefix sums."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    for _ in range(bits):
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64."""
    return _powers(base, max(20, n.bit_length()))[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PrefixHashes:
    """Polynomial hashes of all prefixes; a stretch's hash is the difference of two, moved to 0."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers(BASE, len(data)))])
        self.back = powers(UNBASE, len(data) + 1)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.back[start]
