"""Suffix arrays by induced sorting, in numpy passes over whole buckets.

A suffix is smaller (S) or larger (L) than the one after it. The leftmost S suffixes of each run are sorted first: their
substrings are ordered by induction and named, and the string of names is sorted in turn. All other suffixes are then
induced from them in two linear sweeps. A sweep moves through the first bytes in order; everything that a bucket induces
is placed at once, and again for what it adds to itself.
"""

from __future__ import annotations

import numpy as np

from abode.llm.rolling import range_hashes, running_sums


def rank_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes of a string of names by their first ``depth`` names at least: the ranked prefix doubles."""
    rank, span, n = names.astype(np.int64), 1, len(names)
    while True:
        order = np.argsort(rank, kind="stable")
        new = np.concatenate([[False], np.diff(rank[order]) > 0])
        rank[order] = np.cumsum(new)
        if span >= depth or new.sum() == n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[:-span] = rank[span:] + 1
        rank, span = rank * (n + 1) + after, span * 2


def induce(text: np.ndarray, is_small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost S suffixes in order. ``text`` ends with its only zero."""
    values = int(text.max()) + 1
    seeds = np.split(leftmost, np.searchsorted(text[leftmost], np.arange(1, values)))

    def sweep(order, start, wanted):
        """Fill buckets in ``order``; ``start`` gives what a bucket holds besides, ``wanted`` the type to place."""
        parts: list[list[np.ndarray]] = [[] for _ in range(values)]
        for c in order:
            done, last = 0, False
            while not last:
                last = done == len(parts[c])
                wave = start(c) if last else parts[c][done]
                done += 1
                before = wave[wave > 0] - 1
                before = before[is_small[before] == wanted]
                if len(before):
                    first = text[before]
                    at = np.argsort(first, kind="stable")
                    first, before = first[at], before[at]
                    cuts = np.flatnonzero(np.diff(first)) + 1
                    for value, group in zip(first[np.concatenate([[0], cuts])], np.split(before, cuts)):
                        parts[value].append(group)
        return [np.concatenate(p) if p else leftmost[:0] for p in parts]

    large = sweep(range(values), lambda c: seeds[c], False)
    small = sweep(range(values - 1, -1, -1), lambda c: large[c][::-1], True)
    end = np.array([len(text) - 1])
    return np.concatenate([end, *(part for c in range(1, values) for part in (large[c], small[c][::-1]))])


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the suffixes of ``data`` (bytes), in the order of their first ``depth`` bytes at least."""
    if not len(data):
        return np.zeros(0, np.int64)
    text = np.append(data.astype(np.int16) + 1, 0).astype(np.int16)
    step = np.sign(np.diff(text))
    run_end = np.where(step != 0, np.arange(len(step)), len(step))
    run_end = np.minimum.accumulate(run_end[::-1])[::-1]
    is_small = np.append(step[run_end] > 0, True)
    leftmost = np.flatnonzero(is_small[1:] & ~is_small[:-1]) + 1
    by_first = leftmost[np.argsort(text[leftmost], kind="stable")]
    order = induce(text, is_small, by_first)
    picked = np.zeros(len(text), bool)
    picked[leftmost] = True
    order = order[picked[order]]
    # Equal substrings, each up to the next leftmost S position, get one name.
    ends = np.append(leftmost[1:] + 1, len(text))
    where = np.searchsorted(leftmost, order)
    padded = np.append(data, 0).astype(np.uint8)
    same = range_hashes(running_sums(padded), order, np.minimum(ends[where], len(padded)))
    length = ends[where] - order
    new = np.concatenate([[0], (same[1:] != same[:-1]) | (length[1:] != length[:-1])])
    names = np.zeros(len(leftmost), np.int64)
    names[where] = np.cumsum(new)
    leftmost = leftmost[rank_names(names, depth // 2 + 1)]
    return induce(text, is_small, leftmost)[1:]


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` begin a string of ``length`` bytes that also begins at another of them.

    Suffixes with a common prefix stand together in the suffix array, so each start is compared with its neighbours.
    """
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = suffix_array(data, length)
    order = order[wanted[order]]
    content = range_hashes(running_sums(data), order, order + length)
    shares = content[1:] == content[:-1]
    repeated = np.zeros(len(data), bool)
    repeated[order[1:][shares]] = True
    repeated[order[:-1][shares]] = True
    return repeated[starts]
