"""Removing passages that repeat anywhere in a corpus, byte for byte.

Every string of ``length`` bytes picks an anchor: the run of ``GRAM`` bytes in it with the lowest hash. Equal strings pick
equal anchors at equal places, so only strings with the same anchor need to be compared. Around each anchor lies a context:
the bytes of all strings that picked it.

* A context that occurs twice repeats as a whole, which its hash tells.
* Only where an anchor has several different contexts, one of each is sent to a shard. There a suffix array shows which of
  their strings repeat.
* An anchor with more contexts than fit into a shard is crowded. Its contexts are dealt to blocks, and its strings are
  counted by hash instead. A block sends the distinct hashes to buckets, packed into one row for each, and learns which of
  them other blocks have as well. So no task holds all contexts of an anchor, and a common string is sent once by each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.llm.rolling import mix, range_hashes, running_sums
from abode.llm.shingles import blocks
from abode.llm.suffixes import repeated_starts
from abode.llm.texts import text_of
from abode.plans.workspace import Workspace

GRAM = 64
PLACE = np.uint64((1 << 28) - 1)
#: Bytes of contexts sorted at once; an anchor with more of them is crowded.
SHARD_BYTES = 1_000_000
#: Bytes of crowded contexts that are hashed at once.
BLOCK_BYTES = 4_000_000


def lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, in two running passes over blocks of that size."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()[:n - width + 1]
    behind = np.minimum.accumulate(grid, 1).ravel()[width - 1:n]
    return np.minimum(ahead, behind)


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """For every anchor in the texts: the text's number, hashes of anchor and context, and the first and last start of
    the strings that picked it."""
    sizes = np.array(list(map(len, texts)))
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    data = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if not len(sizes) or sizes.max() < length:
        return none, none, none, none, none
    sums = running_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = range_hashes(sums, at, at + GRAM)
    # Equal grams in one window are told apart by their place, which the low bits hold: the leftmost is taken.
    lowest = lowest_in_window(grams & ~PLACE | at.astype(np.uint64), length - GRAM + 1)
    inside = np.zeros(len(data) + 1, np.int32)
    long = sizes >= length
    np.add.at(inside, first[long], 1)
    np.add.at(inside, first[long] + sizes[long] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside)[:-1] > 0)
    picked = (lowest[starts] & PLACE).astype(np.int64)
    change = np.flatnonzero(np.diff(picked)) + 1
    begin, end = starts[np.concatenate([[0], change])], starts[np.append(change - 1, len(starts) - 1)]
    anchor = picked[np.concatenate([[0], change])]
    context = mix(range_hashes(sums, begin, end + length) + (anchor - begin).astype(np.uint64))
    text = np.searchsorted(first, begin, "right") - 1
    return text, grams[anchor].view(np.int64), context.view(np.int64), begin - first[text], end - first[text]


def find_anchors(docs: DataFrame, length: int) -> DataFrame:
    """One row for every anchor of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks([t.encode() for t in batch.column(1).to_pylist()]):
                text, *columns = anchors(block, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + done)), *map(pa.array, columns)],
                    names=["doc_id", "anchor", "context", "first", "last"])
                done += len(block)

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        run, "doc_id long, anchor long, context long, first long, last long")


def compare_contexts(contexts: DataFrame, length: int, partitions: int) -> DataFrame:
    """For contexts (``anchor``, ``context``, ``first``, ``bytes``), the ranges of starts whose strings repeat."""

    def ranges(rows: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
        edge = np.cumsum([0, *(len(r[3]) for r in rows)])
        open_ = np.ones(len(data), bool)
        for end in edge[1:]:
            open_[end - length + 1:end] = False
        starts = np.flatnonzero(open_)
        hit = starts[repeated_starts(data, starts, length)]
        owner = np.searchsorted(edge, hit, "right") - 1
        new = np.flatnonzero((np.diff(hit) > 1) | (np.diff(owner) > 0)) + 1
        begin, end = (np.concatenate([[0], new]), np.append(new - 1, len(hit) - 1)) if len(hit) else (new, new)
        move = np.array([r[2] for r in rows])[owner[begin]] - edge[owner[begin]]
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[k][0] for k in owner[begin]], pa.int64()), pa.array([rows[k][1] for k in owner[begin]], pa.int64()),
             pa.array(hit[begin] + move, pa.int64()), pa.array(hit[end] + move, pa.int64())],
            names=["anchor", "context", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SHARD_BYTES and row[0] != rows[-1][0]:
                    yield ranges(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield ranges(rows)

    return (contexts.select("anchor", "context", "first", "bytes").repartition(partitions, "anchor")
            .sortWithinPartitions("anchor").mapInArrow(run, "anchor long, context long, first long, last long"))


def compare_crowded(contexts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Like :func:`compare_contexts`, for contexts that lie in blocks (``block``) whatever their anchor."""

    def strings(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
        """The sorted contexts of a block, and the owner, place and hash of each string."""
        rows = rows.sort_values(["anchor", "context"])
        sizes = rows["bytes"].map(len).to_numpy()
        n = sizes - length + 1
        owner = np.repeat(np.arange(len(n)), n)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = (np.cumsum(sizes) - sizes)[owner] + place
        return rows, owner, place, range_hashes(running_sums(np.frombuffer(b"".join(rows["bytes"]), np.uint8)), at, at + length)

    def by_bucket(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct hashes by bucket, where each bucket begins, and whether a hash stands in the block twice."""
        distinct, times = np.unique(found, return_counts=True)
        bucket = distinct % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        return distinct[order], np.searchsorted(bucket[order], np.arange(buckets + 1)), times[order] > 1

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        distinct, edge, _ = by_bucket(strings(rows)[3])
        return pd.DataFrame([(rows["block"].iloc[0], k, distinct[edge[k]:edge[k + 1]].tobytes()) for k in range(buckets)],
                            columns=["block", "bucket", "hashes"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        _, at, times = np.unique(np.frombuffer(b"".join(rows["hashes"]), "<u8"), return_inverse=True, return_counts=True)
        several, end = times[at] > 1, np.cumsum([len(h) // 8 for h in rows["hashes"]])
        return rows.assign(hashes=[part.tobytes() for part in np.split(several, end[:-1])])

    def mark(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        rows, owner, place, found = strings(rows)
        distinct, _, twice = by_bucket(found)
        twice |= np.frombuffer(b"".join(answers.sort_values("bucket")["hashes"]), bool)
        hit = np.flatnonzero(np.isin(found, distinct[twice]))
        new = (np.diff(hit, prepend=-2) > 1) | (np.diff(owner[hit], prepend=-1) > 0)
        begin, end = hit[new], hit[np.append(new[1:], True)[:len(hit)]]
        held = rows.iloc[owner[begin]]
        return pd.DataFrame({"anchor": held["anchor"].to_numpy(), "context": held["context"].to_numpy(),
                             "first": held["first"].to_numpy() + place[begin], "last": held["first"].to_numpy() + place[end]})

    sent = contexts.groupBy("block").applyInPandas(send, "block long, bucket long, hashes binary")
    answers = sent.groupBy("bucket").applyInPandas(count, "block long, bucket long, hashes binary")
    return contexts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        mark, "anchor long, context long, first long, last long")


def remove_repeats(docs: DataFrame, length: int = 400, keep_text: bool = True) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Gives ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and, with
    ``keep_text``, the ``kept`` bytes. Strings are judged on the input, overlapping ones and those within one document
    included; none crosses documents. Copies lose all their bytes, the first one too, and so do repeated rows. Texts
    shorter than ``length``, empty and null ones stay whole. Rows with a null id count as places where strings start
    but are not cut. An empty table gives an empty result and other columns are ignored.
    """
    spark = docs.sparkSession
    space = Workspace(spark, name="repeated-passages")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = space.write(find_anchors(docs, length), "anchors")
    contexts = space.write(found.groupBy("anchor", "context").agg(
        F.count("*").alias("times"), F.min("doc_id").alias("doc_id"),
        F.max(F.col("last") - F.col("first") + length).alias("size")), "contexts")
    several = space.write(contexts.groupBy("anchor").agg(F.count("*").alias("n"), F.sum("size").alias("size")).filter(
        "n > 1").select("anchor", "size", (F.col("size") > SHARD_BYTES).alias("crowded")), "several")
    texts = docs.select("doc_id", F.encode(text_of(), "UTF-8").alias("data"))
    piece = F.explode("places").alias("p")

    def held(chosen: DataFrame) -> DataFrame:
        """One of each context of the chosen anchors, with its bytes."""
        sent = found.join(contexts.join(chosen.select("anchor"), "anchor").select("anchor", "context", "doc_id"),
                          ["anchor", "context", "doc_id"])
        sent = sent.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "context", "first", "last")).alias("places"))
        return texts.join(sent, "doc_id").select("data", piece).select(
            "p.anchor", "p.context", "p.first",
            F.substring("data", (F.col("p.first") + 1).cast("int"), (F.col("p.last") - F.col("p.first") + length).cast("int")).alias("bytes"))

    partial = space.write(compare_contexts(held(several.filter("not crowded")), length, partitions), "ranges")
    crowded = several.filter("crowded")
    size = crowded.agg(F.sum("size")).first()[0]
    if size:
        block = F.pmod(F.xxhash64("anchor", "context"), F.lit(size // BLOCK_BYTES + 1)).alias("block")
        partial = partial.unionByName(compare_crowded(space.write(held(crowded).select("*", block), "crowded"), length, partitions))

    whole = found.join(contexts.filter("times > 1").select("anchor", "context"), ["anchor", "context"])
    parts = partial.join(contexts.filter("times = 1").select("anchor", "context", "doc_id"), ["anchor", "context"])
    marks = (whole.select("doc_id", "first", "last").unionByName(parts.select("doc_id", "first", "last"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("marks")))
    marked = docs.select("doc_id", text_of().alias("text")).join(marks, "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = text.encode()
                kept, at, runs = [], 0, 0
                for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
                    if first > at or not runs:
                        kept.append(data[at:first])
                        runs += 1
                    at = max(at, last + length)
                kept = b"".join(kept) + data[at:]
                out.append((len(data), len(data) - len(kept), runs, sha256(kept).hexdigest(), kept))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()][:4 + keep_text]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:5 + keep_text])

    return marked.select(F.col("doc_id").cast("long"), "text", "marks").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text)
