"""Hashes of words and of runs of words, for whole texts at a time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype="uint64")
_BYTE_BASE = 0x9E3779B97F4A7C15


@lru_cache
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, "uint64")
    powers[0] = 1
    return np.multiply.accumulate(powers)


def running_sums(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of the values times powers of the base, and the inverse powers; for :func:`range_hash`."""
    size = 1 << max(int(len(values)).bit_length(), 10)
    sums = np.zeros(len(values) + 1, "uint64")
    np.cumsum(values * _powers(base, size)[: len(values)], out=sums[1:])
    return sums, _powers(pow(base, -1, 1 << 64), size)


def range_hash(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the values from ``start`` to before ``end``, wherever they stand."""
    return mixed_bits((sums[0][end] - sums[0][start]) * sums[1][start])


def mixed_bits(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xE9846AF9B1A615D)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xE9846AF9B1A615D) ^ (x >> np.uint64(28))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word between ASCII blanks."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[data], prepend=True, append=True))
    if not len(edges):
        return np.zeros(0, "uint64")
    return range_hash(running_sums(_BYTES[data], _BYTE_BASE), edges[::2], edges[1::2])
