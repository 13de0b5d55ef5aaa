"""Vectorised 64-bit hashing of the words and n-grams of a text with numpy.

Hashes are the same in every process and on every machine.  All arithmetic
wraps at 64 bits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: True for the bytes that separate words: space, tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every byte as it is, but A-Z as a-z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(11).integers(1, 2**64, 8, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``span_hashes`` needs for byte array ``data``."""
    length = 1 << max(12, len(data).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _powers(_BASE, length)[:len(data)], out=sums[1:])
    return sums, _powers(pow(_BASE, -1, 1 << 64), length)


def span_hashes(prefix: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, whatever its place in the data."""
    sums, inverse = prefix
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each word of byte array ``data``, in order."""
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACES[data]
    edges = np.diff(inside)
    return span_hashes(prefix_hashes(data), np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` neighbouring values."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total += hashes[k:k + count] * _PLACES[k]
    return mix(total)
