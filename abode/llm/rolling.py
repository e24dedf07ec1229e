"""Polynomial hashes of byte ranges, vectorised over a whole batch of texts.

The hash of ``buf[s:e]`` is the sum of ``code(byte) * BASE**(i - s)`` modulo 2**64. Running sums over the
buffer give the hash of any range with one subtraction and one multiplication, so a batch costs a few numpy
passes whatever ranges are wanted.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: A fixed random 64-bit code for each byte value.
CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
IS_SPACE = np.isin(np.arange(256), list(SPACES))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; kept for sizes rounded up to a power of two."""
    return _powers(base, 1 << max(16, (n - 1).bit_length()))[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of polynomial hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`range_hashes` reads the hash of any range of ``data``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * powers(BASE, len(data)), out=out[1:])
    return out


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges ``[starts, ends)``; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])
