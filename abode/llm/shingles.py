"""Distinct word shingles of texts as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from abode.llm.rolling import IS_SPACE, LOWER, mix, range_hashes, running_sums

#: Bytes of text hashed at once; bounds the arrays of a worker.
BLOCK_BYTES = 2_000_000
STEP = np.uint64(0xD6E8FEB86659FD93)


def blocks(texts: Iterable[bytes], limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive runs of texts of about ``limit`` bytes; a longer text stands alone."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text) + 1
    if block:
        yield block


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words of ``texts`` and, per text, where its words begin (one more at the end)."""
    data = LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    gap = IS_SPACE[data]
    edge = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    at = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return range_hashes(running_sums(data), starts, ends), np.searchsorted(starts, at)


def combine(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words."""
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * STEP + words[k:n + k]
    return mix(out)


def shingle_sets(texts: Iterable[bytes], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words has one, a text without words none."""
    for block in blocks(texts):
        words, first = word_hashes(block)
        runs = combine(words, width) if len(words) >= width else words[:0]
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            else:
                yield combine(words[a:b], b - a) if b > a else words[:0]
