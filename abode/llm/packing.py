"""Packing tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut. The lengths of all pieces form a histogram with at most one entry per length,
so the packing is planned on the Spark driver from a table that does not grow with the corpus:

1. Large lengths are sorted and cut into groups of equal cardinality; within a group all count as its largest.
2. Configurations over these few sizes are chosen one by one, each around the largest group left, filled with the one or
   two groups that leave the least room, and repeated while its groups last.
3. Actual lengths take the places of the rounded ones, which frees the room that rounding had claimed.
4. Small pieces go, largest first, where they fit best.

The plan says for each length which ranks go to which sequences. Pieces are ranked within their length on Spark and
look their place up.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections import defaultdict, deque
from struct import pack
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.llm.pretokens import BYTE_BPE_PIECES, Memo, splitter
from abode.llm.texts import map_texts, numbered
from abode.plans.workspace import Workspace


class LibraryIds:
    """Packed ids of a text by a byte-level BPE ``tokenizers`` file: pieces are merged by ``tiktoken``, which holds the
    same vocabulary, and special tokens that stand in the text get their ids, as the file's library does."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        import regex
        import tiktoken
        core = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.packed = Memo(lambda piece: pack(f"<{len(ids := core.encode_ordinary(piece))}I", *ids))
        self.pieces = splitter(BYTE_BPE_PIECES)
        self.special = special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def __call__(self, text: str) -> bytes:
        parts = self.cut.split(text) if self.cut else [text]
        return b"".join(pack("<I", self.special[part]) if k % 2 else
                        b"".join(map(self.packed.__getitem__, self.pieces(part))) for k, part in enumerate(parts))


def read_tokenizer(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks by token bytes, and special tokens, of a byte-level BPE in a ``tokenizers`` JSON file."""
    from abode.llm.token_counts import byte_symbols
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte = {symbol: k for k, symbol in enumerate(byte_symbols())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"].items()
    return {bytes(map(byte.__getitem__, token)): k for token, k in vocabulary if token not in special}, special


def cut(ids: bytes, size: int) -> list[tuple[int, int, int]]:
    """Start, length and CRC-32 of the pieces of packed ids; only the first piece may be shorter than ``size``."""
    n = len(ids) // 4
    edges = [0, *range(n % size or size, n + 1, size)]
    return [(a, b - a, crc32(ids[4 * a:4 * b])) for a, b in zip(edges, edges[1:])]


class Plan:
    """Open sequences by the room left in them, and the places given out so far.

    Sequences that hold the same lengths are one range ``(first number, count)``. A place is a row
    ``(length, first_rank, last_rank, first_sequence, offset)``: pieces of this length and these ranks go to
    consecutive sequences, at the same offset.
    """

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.places: list[tuple[int, int, int, int, int]] = []
        self.used: dict[int, int] = defaultdict(int)
        self.open: dict[int, deque] = defaultdict(deque)
        self.rooms: list[int] = []

    def add_range(self, room: int, first: int, count: int) -> None:
        if room and count:
            if not self.open[room]:
                insort(self.rooms, room)
            self.open[room].append((first, count))

    def new(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def put(self, length: int, first: int, count: int, offset: int) -> None:
        rank = self.used[length]
        self.used[length] += count
        self.places.append((length, rank, rank + count - 1, first, offset))

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` pieces, each where it leaves the least room; open sequences when none has room."""
        while count:
            k = bisect_left(self.rooms, length)
            if k == len(self.rooms):
                per = self.capacity // length
                self.add_range(self.capacity, *self.new(-(-count // per)))
                continue
            room = self.rooms[k]
            first, free = self.open[room].popleft()
            if not self.open[room]:
                self.rooms.pop(k)
            n = min(free, count)
            self.put(length, first, n, self.capacity - room)
            self.add_range(room - length, first, n)
            self.add_range(room, first + n, free - n)
            count -= n


def group_linearly(lengths: dict[int, int], groups: int) -> list[tuple[int, deque]]:
    """Cut lengths, largest first, into groups of equal cardinality: (largest length, runs of (length, count))."""
    size = -(-sum(lengths.values()) // groups) or 1
    out, room = [], 0
    for length in sorted(lengths, reverse=True):
        count = lengths[length]
        while count:
            if not room:
                out.append((length, deque()))
                room = size
            n = min(room, count)
            out[-1][1].append([length, n])
            room -= n
            count -= n
    return out


def plan_packing(histogram: dict[int, int], capacity: int, groups: int = 1024) -> Plan:
    """The shorter of two plans, in which lengths up to a third or up to half of ``capacity`` count as small."""
    return min((plan_with(histogram, capacity, groups, small) for small in (3, 2)), key=lambda plan: plan.sequences)


def plan_with(histogram: dict[int, int], capacity: int, groups: int, small: int) -> Plan:
    """Plan sequences for ``histogram`` (pieces by length); lengths up to ``capacity // small`` count as small."""
    plan = Plan(capacity)
    large = {n: c for n, c in histogram.items() if n > capacity // small}
    grouped = group_linearly(large, groups)
    size = np.array([n for n, _ in grouped], np.int64)
    left = np.array([sum(c for _, c in runs) for _, runs in grouped], np.int64)
    while left.any():
        live = np.flatnonzero(left)
        chosen, room = [live[0]], capacity - size[live[0]]
        while True:
            spare = left.copy()
            np.subtract.at(spare, chosen, 1)
            live = np.flatnonzero((spare > 0) & (size <= room))
            if not len(live):
                break
            rising = live[::-1]
            second = np.searchsorted(size[rising], room - size[live], "right") - 1
            pair = np.where(second >= 0, size[live] + size[rising[second]], 0)
            pair[(second >= 0) & (rising[second] == live) & (spare[live] < 2)] = 0
            k = int(pair.argmax())
            take = [live[k], rising[second[k]]] if pair[k] > size[live[0]] else [live[0]]
            chosen += take
            room -= size[take].sum()
        kinds, times = np.unique(chosen, return_counts=True)
        count = int((left[kinds] // times).min())
        left[kinds] -= count * times
        ranges = [(*plan.new(count), 0)]
        for kind in chosen:
            runs, after = grouped[kind][1], []
            for first, n, used in ranges:
                while n:
                    length, have = runs[0]
                    take = min(n, have)
                    plan.put(length, first, take, used)
                    after.append((first, take, used + length))
                    first, n, runs[0][1] = first + take, n - take, have - take
                    if not runs[0][1]:
                        runs.popleft()
            ranges = after
        for first, n, used in ranges:
            plan.add_range(capacity - used, first, n)
    for length in sorted(set(histogram) - set(large), reverse=True):
        plan.best_fit(length, histogram[length])
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   keep_ids: bool = True) -> DataFrame:
    """Place every document, its ids followed by ``end_id``, in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and,
    with ``keep_ids``, ``ids`` (packed little-endian unsigned 32-bit). A null or empty text is one piece holding only
    ``end_id``; repeated rows, also of one id, are packed each; an empty table gives an empty result; other columns
    are ignored.
    """
    spark = docs.sparkSession
    ranks, special = read_tokenizer(tokenizer_file)

    def make():
        ids_of, end = LibraryIds(ranks, special), pack("<I", end_id)

        def pieces(texts):
            for text in texts:
                ids = ids_of(text) + end
                parts = cut(ids, capacity)
                yield ([{"start": a, "length": n, "ids_crc32": crc} | ({"ids": ids[4 * a:4 * a + 4 * n]} if keep_ids else {})
                        for a, n, crc in parts],)
        return pieces

    fields = "start: long, length: long, ids_crc32: long" + ", ids: binary" * keep_ids
    cut_up = map_texts(docs, make, f"parts array<struct<{fields}>>")
    pieces = Workspace(spark, name="packing").write(
        cut_up.select("doc_id", F.posexplode("parts").alias("piece", "part"))
        .select("doc_id", "piece", "part.*").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packing(histogram, capacity)
    places = spark.createDataFrame(
        plan.places or [(0, 0, -1, 0, 0)], "length long, first_rank long, last_rank long, first_sequence long, offset long")
    ranked = numbered(pieces, "length", "_row", "rank", sum(histogram.values()))
    placed = ranked.join(F.broadcast(places), "length").filter("rank between first_rank and last_rank")
    return placed.withColumn("sequence_id", F.expr("first_sequence + rank - first_rank")).drop(
        "_row", "rank", "first_rank", "last_rank", "first_sequence")
