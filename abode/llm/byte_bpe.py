"""Byte-level BPE encoding and decoding by a table of ranks.

Pieces of text are resolved in two tiers. A minimal perfect hash over the vocabulary answers pieces that are tokens
as a whole. All others are merged byte by byte: the bytes form a linked list, and a heap yields the adjacent pair of
lowest rank until none is left.
"""

from __future__ import annotations

import base64
import hashlib
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from abode.llm.pretokens import BYTE_BPE_PIECES, Memo, splitter
from abode.llm.texts import map_texts

FINAL = np.uint64(0x94D049BB133111EB)
WORD = (1 << 64) - 1


class PerfectHash:
    """A minimal perfect hash from byte strings to their positions in ``keys``: one slot for each key, none empty.

    Keys are dealt to buckets by a first hash. Buckets with several keys, largest first, search a displacement that
    moves their keys to free slots; single keys then take the slots that are left, named by a negative displacement.
    """

    def __init__(self, keys: list[bytes]):
        n = self.n = len(keys)
        hashes = np.array([xxh3_64_intdigest(k) for k in keys], np.uint64)
        self.buckets = max(1, n // 3)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        size = np.bincount(bucket, minlength=self.buckets)
        first = np.concatenate([[0], np.cumsum(size)])
        shift, slots, free = np.zeros(self.buckets, np.int64), np.zeros(n, np.int64), np.ones(n, bool)
        tries = np.arange(1, 65, dtype=np.uint64)[:, None]
        for b in np.argsort(-size, kind="stable"):
            mine = order[first[b]:first[b + 1]]
            if len(mine) < 2:
                break
            start = 0
            while not shift[b]:
                to = self.slot(hashes[mine][None, :], tries + np.uint64(start)).astype(np.int64)
                fits = free[to].all(1) & (np.diff(np.sort(to, 1), axis=1) > 0).all(1)
                if fits.any():
                    k = int(fits.argmax())
                    shift[b], slots[mine] = start + k + 1, to[k]
                    free[to[k]] = False
                start += len(tries)
        alone = np.flatnonzero(size == 1)
        left = np.flatnonzero(free)
        shift[alone], slots[order[first[alone]]] = -left - 1, left
        at = np.argsort(slots)
        self.shift, self.ids, self.keys = shift.tolist(), at.tolist(), [keys[k] for k in at]

    def slot(self, hashes, displacement):
        return ((hashes ^ (displacement * FINAL)) * FINAL >> np.uint64(20)) % np.uint64(self.n)

    def get(self, key: bytes) -> int | None:
        """The position of ``key``, or None if it is not one of the keys."""
        h = xxh3_64_intdigest(key)
        shift = self.shift[h % self.buckets]
        at = -shift - 1 if shift < 0 else ((h ^ (shift * int(FINAL) & WORD)) * int(FINAL) & WORD) // 1048576 % self.n
        return self.ids[at] if self.keys[at] == key else None


def read_ranks(path: str) -> list[bytes]:
    """Tokens in the order of their ranks, from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, file))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [token for _, token in ranked]


class ByteBpe:
    """Encodes and decodes texts; ids are the tokens' ranks."""

    def __init__(self, tokens: list[bytes], vocabulary: PerfectHash | None = None):
        self.tokens = tokens
        self.vocabulary = vocabulary or PerfectHash(tokens)
        self.pieces = splitter(BYTE_BPE_PIECES)
        self.rank = {token: k for k, token in enumerate(tokens)}.get
        self.packed = Memo(self.pack)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece that is no token: a heap of pairs over its linked bytes."""
        rank, end = self.rank, len(piece)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        heap = [(r, k, k + 2) for k in range(end - 1) if (r := rank(piece[k:k + 2])) is not None]
        heapify(heap)
        while heap:
            _, a, c = heappop(heap)
            b = after[a]
            if b >= end or b < 0 or after[b] != c:
                continue  # one of the two has been merged since
            after[a], after[b] = c, -1
            if c < end:
                before[c] = a
                if (r := rank(piece[a:after[c]])) is not None:
                    heappush(heap, (r, a, after[c]))
            if (p := before[a]) >= 0 and (r := rank(piece[p:c])) is not None:
                heappush(heap, (r, p, c))
        ids, at = [], 0
        while at < end:
            ids.append(rank(piece[at:after[at]]))
            at = after[at]
        return ids

    def pack(self, piece: str) -> bytes:
        """Ids of a piece as little-endian unsigned 32-bit integers."""
        data = piece.encode()
        whole = self.vocabulary.get(data)
        ids = self.merge(data) if whole is None else [whole]
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text, packed like those of its pieces."""
        return b"".join(map(self.packed.__getitem__, self.pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks_file: str, keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Gives ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the packed ids), ``decoded_sha256`` and, with ``keep_ids``,
    ``ids`` (packed little-endian unsigned 32-bit integers). Null and empty texts have no ids; repeated rows are
    encoded each; an empty table gives an empty result; other columns are ignored.
    """
    tokens = read_ranks(ranks_file)
    vocabulary = PerfectHash(tokens)

    def make():
        bpe = ByteBpe(tokens, vocabulary)

        def encoded(texts):
            for ids in map(bpe.encode, texts):
                row = len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()
                yield (*row, ids) if keep_ids else row
        return encoded

    return map_texts(docs, make, "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids)
