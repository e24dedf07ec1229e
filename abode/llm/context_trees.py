"""Scoring texts with a context-tree weighting model of their bytes, learned from a whole corpus.

A text is read as its lower-cased words, each closed by a space, and one end mark. Every byte is eight binary decisions.
Each decision has a tree of contexts, the bytes before it in the text, the nearest first and across words. A node
estimates the decision from what followed its context (Krichevsky-Trofimov). Its weighted probability is the mean of its own
and its children's, so the prediction of a byte mixes the estimates of all depths by how well each explains the corpus.

The trees grow from distinct runs of eight bytes (seven of context and the next) and their counts:

* Texts are kept in blocks. A block sends its distinct runs to the shards that hold their trees. All contexts that end in
  the same three bytes lie in one shard. The nodes of depth three are weighted together.
* Shards send the score of every run back to the blocks, which add up their texts.
* Distinct words go to buckets in the same way, where the counts of all blocks are summed, and their counts come back.

What is sent from one group to another is one row with packed numbers, so Spark moves few rows. A common word or run is
sent once by each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abode.llm.rolling import mix, range_hashes, running_sums
from abode.llm.shingles import blocks
from abode.llm.texts import text_of
from abode.plans.workspace import Workspace

#: Bytes of context, and the depth at which the trees are divided.
DEPTH, CUT = 7, 3
#: A word of its own that closes every text; no other word holds this byte.
END = b"\n"
#: What stands before the first byte of every text.
BEFORE = bytes(DEPTH - 1) + b" "
#: Bytes of text in a block, and those whose runs are numbered at once.
BLOCK_BYTES, SLICE_BYTES = 32_000_000, 1_000_000
#: Last bits of a score that are rounded off before it is sent; what is left is right to nine digits.
ROUNDED = 22


def numbers(packed: bytes, kind: str = "<i8") -> np.ndarray:
    return np.frombuffer(packed, kind)


def squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def expand(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed; bytes of the same weight stand together."""
    return squeeze(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(expand(packed), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def stretches(group: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each value of a sorted array and where it begins and ends."""
    begin = np.flatnonzero(np.diff(group, prepend=-1))
    yield from zip(group[begin].tolist(), begin, [*begin[1:], len(group)])


def text_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """Blocks of documents, one row each: their ``ids``, whether to ``learn`` them, and their words as one ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, size = [], 0
        for batch in batches:
            at = 0
            for part in blocks([t.encode() for t in batch.column(2).to_pylist()], SLICE_BYTES):
                text = b"".join(b" ".join([*t.lower().split(), END]) for t in part)
                if held and size + len(text) > BLOCK_BYTES:
                    yield row(number, held)
                    number, held, size = number + 1, [], 0
                held.append((*(batch.column(k).slice(at, len(part)).to_pylist() for k in (0, 1)), text))
                at, size = at + len(part), size + len(text)
        if held:
            yield row(number, held)

    def row(block: int, held: list[tuple]) -> pa.RecordBatch:
        ids, learned, texts = zip(*held)
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(
            (block, sum(ids, []), sum(learned, []), squeeze(b"".join(texts))), schema)], schema=schema)

    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())), ("text", pa.binary())])
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)).alias("learn"), text_of().alias("text")).mapInArrow(
        run, "block long, ids array<long>, learn array<boolean>, text binary")


class Words:
    """The distinct words of a block by bucket, the place of each of its words among them, and how many each text has."""

    def __init__(self, text: bytes, buckets: int):
        found: set[bytes] = set()
        for part in self.slices(text):
            found.update(part)
        kinds = sorted(found)
        end = np.cumsum([len(w) for w in kinds])
        start = np.concatenate([[0], end[:-1]])
        hashes = range_hashes(running_sums(np.frombuffer(b"".join(kinds), np.uint8)), start, end)
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        self.kinds, self.bucket = [kinds[k] for k in order], bucket[order]
        place = {word: k for k, word in enumerate(self.kinds)}
        self.place = np.concatenate([np.fromiter(map(place.__getitem__, part), np.int32, len(part)) for part in self.slices(text)])
        self.sizes = np.diff(np.flatnonzero(self.place == place[END]), prepend=-1)

    @staticmethod
    def slices(text: bytes) -> Iterator[list[bytes]]:
        at = 0
        while at < len(text):
            end = text.find(b" ", at + SLICE_BYTES) + 1 or len(text)
            yield text[at:end].replace(END, END + b" ").split(b" ")[:-1]
            at = end


class Runs:
    """For every byte of a block, the byte after those before it in its text, as one number."""

    def __init__(self, text: bytes):
        self.sizes = np.diff(np.flatnonzero(np.frombuffer(text, np.uint8) == END[0]), prepend=-1)
        self.data = np.frombuffer(BEFORE + text[:-1].replace(END, END + BEFORE) + END, np.uint8)

    def slices(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The runs and the number of the text that each is from."""
        ends = np.cumsum(self.sizes + DEPTH)
        for a in range(DEPTH, len(self.data), SLICE_BYTES):
            b = min(a + SLICE_BYTES, len(self.data))
            found = np.zeros(b - a, np.uint64)
            for k in range(DEPTH, -1, -1):
                found <<= np.uint64(8)
                found |= self.data[a - k:b - k]
            first, last = np.searchsorted(ends, [a, b - 1], "right")
            edges = np.clip(ends[first:last + 1], a, b)
            text = np.repeat(np.arange(first, last + 1), np.diff(edges, prepend=a))
            own = np.arange(a, b) - (ends - self.sizes)[text] >= 0
            yield found[own], text[own]


def by_shard(runs: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts distinct runs by shard, and their shards in that order."""
    nearest = runs >> np.uint64(8) & np.uint64(256**CUT - 1)
    shard = (mix(nearest + np.uint64(1)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    return order, shard[order]


def merged(runs: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct runs of several arrays and their summed counts."""
    run = np.concatenate(runs)
    order = np.argsort(run, kind="stable")
    run = run[order]
    begin = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
    return run[begin], np.add.reduceat(np.concatenate(times)[order], begin)


def learned_runs(text: bytes, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct runs of a block and how often to learn each."""
    runs, times = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for run, owner in Runs(text).slices():
        known = learn[owner]
        for part, weight in ((run[known], 1), (run[~known], 0)):
            found, n = np.unique(part, return_counts=True)
            runs.append(found)
            times.append(n * weight)
        if sum(map(len, runs[1:])) > len(runs[0]):  # so that only about twice the distinct runs are held
            run, n = merged(runs, times)
            runs, times = [run], [n]
    return merged(runs, times)


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """The distinct words of a bucket and how often each was learned in all blocks."""
    total: dict[bytes, int] = {}
    for words, learned in zip(rows["words"], rows["learned"]):
        for word, n in zip(words.split(b" "), numbers(learned).tolist()):
            total[word] = total.get(word, 0) + n
    learned = np.array(list(total.values()), "<i8")
    return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "words": b" ".join(total), "learned": learned.tobytes(),
                         "tokens": learned.sum(), "kinds": np.count_nonzero(learned)})


def log_gamma(x: np.ndarray) -> np.ndarray:
    z = x + 8
    near = np.ones_like(x)
    for k in range(8):
        near = near * (x + k)
    # Stirling's series; the errors of all nodes below a node add up in its weight, so it is carried far.
    square = 1 / (z * z)
    series = (1 - square * (1 / 30 - square * (1 / 105 - square * (1 / 140 - square / 99)))) / (12 * z)
    return (z - .5) * np.log(z) - z + .5 * np.log(2 * np.pi) + series - np.log(near)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The Krichevsky-Trofimov probability of so many zeros and ones in a given order."""
    return log_gamma(zeros + .5) + log_gamma(ones + .5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


class Trees:
    """The nodes of all decisions between two depths, weighted from the deepest up.

    A node's number holds its context and, in the last byte, which decision it belongs to.
    """

    def __init__(self, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weight: np.ndarray | None, depth: int, top: int):
        self.levels = []
        for d in range(depth, top - 1, -1):
            shorter = node & np.uint64((1 << 8 * (d + 1)) - 1)
            node, above = np.unique(shorter, return_inverse=True)
            total = lambda values: np.bincount(above, values, len(node))
            zeros, ones = total(zeros), total(ones)
            own = log_estimate(zeros, ones)
            if weight is None:  # the deepest nodes have only their own estimate
                weight, share = own, np.ones(len(node))
            elif d == depth:
                weight, share = total(weight), None
            else:
                weight = np.logaddexp(own, total(weight)) - np.log(2)
                share = np.exp(own - np.log(2) - weight)
            self.levels.append((above, node, zeros, ones, weight, share))

    def top(self) -> dict[str, np.ndarray]:
        _, node, zeros, ones, weight, _ = self.levels[-1]
        return {"node": node.view(np.int64), "zeros": zeros, "ones": ones, "weight": weight}

    def mix(self, given: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the depths down to the deepest nodes add to the probability of a one, and the share left for those below.

        ``given`` and ``rest`` are the same for the depths above the top nodes.
        """
        for above, _, zeros, ones, _, share in reversed(self.levels):
            if share is not None:
                given, rest = given + rest * share * (ones + .5) / (zeros + ones + 1), rest * (1 - share)
            given, rest = given[above], rest[above]
        return given, rest


def decisions(run: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The eight decisions behind the last byte of each run: node, zeros, ones, and the bit decided."""
    byte = run & np.uint64(255)
    step = np.arange(8, dtype=np.uint64)[:, None]
    node = (run & ~np.uint64(255)) | (byte | np.uint64(256)) >> (np.uint64(8) - step)
    bit = (byte >> (np.uint64(7) - step) & np.uint64(1)).astype(bool)
    return node.ravel(), np.where(bit, 0, times).ravel(), np.where(bit, times, 0).ravel(), bit


def score_runs(held: DataFrame, shards: int) -> DataFrame:
    """For each block and shard the packed log10 probabilities (``found``) of the block's distinct runs."""

    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for block, learn, text in zip(part["block"], part["learn"], part["text"]):
                run, times = learned_runs(expand(text), np.array(learn, bool))
                order, shard = by_shard(run, shards)
                run, times = run[order], times[order]
                yield pd.DataFrame([(block, s, pack(np.diff(run[a:b], prepend=np.uint64(0))), pack(times[a:b]))
                                    for s, a, b in stretches(shard)], columns=["block", "shard", "runs", "times"])

    def trees(rows: pd.DataFrame) -> tuple[Trees, np.ndarray, list[np.ndarray]]:
        sent = [np.cumsum(unpack(r).view(np.uint64), dtype=np.uint64) for r in rows["runs"]]
        run, place = np.unique(np.concatenate(sent), return_inverse=True)
        *counts, bit = decisions(run, np.bincount(place, np.concatenate([unpack(t) for t in rows["times"]])))
        return Trees(*counts, None, DEPTH, CUT), bit, np.split(place, np.cumsum([len(r) for r in sent])[:-1])

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": rows["shard"].iloc[0], **trees(rows)[0].top()})

    def upper(rows: pd.DataFrame) -> pd.DataFrame:
        node = rows["node"].to_numpy(np.int64).view(np.uint64)
        above = Trees(node, *(rows[c].to_numpy() for c in ("zeros", "ones", "weight")), CUT, 0)
        n = len(above.levels[-1][1])
        given, rest = above.mix(np.zeros(n), np.ones(n))
        return pd.DataFrame({"shard": rows["shard"], "node": node.view(np.int64), "given": given, "rest": rest})

    def score(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        part, bit, places = trees(rows)
        above = above.sort_values("node")  # as the top nodes are
        one = part.mix(above["given"].to_numpy(), above["rest"].to_numpy())[0].reshape(bit.shape)
        found = np.log10(np.where(bit, one, 1 - one)).sum(0).view(np.int64)
        found = found + (1 << ROUNDED - 1) >> ROUNDED << ROUNDED
        return pd.DataFrame({"block": rows["block"], "part": rows["shard"], "found": [pack(found[p]) for p in places]})

    sent = held.select("block", "learn", "text").mapInPandas(send, "block long, shard long, runs binary, times binary")
    top = sent.groupBy("shard").applyInPandas(weigh, "shard long, node long, zeros double, ones double, weight double")
    top = top.groupBy().applyInPandas(upper, "shard long, node long, given double, rest double")
    return sent.groupBy("shard").cogroup(top.groupBy("shard")).applyInPandas(score, "block long, part long, found binary")


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every document under a model of those that ``learn`` holds for.

    Gives ``doc_id``, ``learned``, ``n_tokens`` (words and one end), ``n_known`` (those seen in learning), ``train_tokens``,
    ``base_score`` (by the tokens' smoothed frequencies alone), ``score`` (by context trees) and ``bits_per_byte``, the code
    length of the text's words for each of their bytes.

    Words are runs without ASCII white space, with A-Z lower-cased. A null or empty text is only an end. A null ``learn``
    is false. Repeated rows are learned and scored each, texts of any length are read whole, an empty table gives an empty
    result, and without anything to learn all bytes are equally likely. Other columns are ignored.
    """
    space = Workspace(docs.sparkSession, name="context-trees")
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = space.write(text_blocks(docs, learn), "blocks")

    def list_words(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for block, learn, text in zip(part["block"], part["learn"], part["text"]):
                words = Words(expand(text), groups)
                learned = np.bincount(words.place, np.repeat(np.array(learn, bool), words.sizes), len(words.kinds)).astype("<i8")
                yield pd.DataFrame([(block, bucket, b" ".join(words.kinds[a:b]), learned[a:b].tobytes())
                                    for bucket, a, b in stretches(words.bucket)], columns=["block", "bucket", "words", "learned"])

    listed = space.write(held.select("block", "learn", "text").mapInPandas(
        list_words, "block long, bucket long, words binary, learned binary"), "listed")
    words = space.write(listed.groupBy("bucket").applyInPandas(
        add_up, "bucket long, words binary, learned binary, tokens long, kinds long"), "words")
    seen = words.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("kinds"), F.lit(0)).alias("kinds")).first()
    tokens, kinds = seen["tokens"], seen["kinds"]
    # More shards than tasks keep the trees of each small.
    shards = 8 * groups

    def answer(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        learned = dict(zip(known["words"].iloc[0].split(b" "), numbers(known["learned"].iloc[0]).tolist()))
        return pd.DataFrame({"block": asked["block"], "part": -1 - asked["bucket"], "found": [
            pack(np.array([learned[w] for w in words.split(b" ")], "<i8")) for words in asked["words"]]})

    def total(block: pa.Table, answers: pa.Table) -> pa.Table:
        """The sums of a block's texts; counts of words come in parts below 0, scores of runs in the others."""
        found = dict(zip(answers["part"].to_pylist(), answers["found"].to_pylist()))
        text = expand(block["text"][0].as_py())
        words, runs = Words(text, groups), Runs(text)
        learned = np.concatenate([unpack(found[part]) for part in sorted(found, reverse=True) if part < 0])[words.place]
        first = np.cumsum(words.sizes) - words.sizes
        distinct = learned_runs(text, np.zeros(len(first), bool))[0]
        value = np.empty(len(distinct))
        value[by_shard(distinct, shards)[0]] = np.concatenate([unpack(found[part]) for part in sorted(found) if part >= 0]).view(float)
        score = np.zeros(len(first))
        for run, owner in runs.slices():
            kind, place = np.unique(run, return_inverse=True)
            score[owner[0]:owner[-1] + 1] += np.bincount(owner - owner[0], value[np.searchsorted(distinct, kind)][place])
        return pa.table({
            "doc_id": block["ids"].combine_chunks().flatten(), "learned": block["learn"].combine_chunks().flatten(),
            "n_tokens": words.sizes, "n_known": np.add.reduceat((learned > 0).astype(np.int64), first),
            "train_tokens": np.full(len(first), tokens),
            "base_score": np.add.reduceat(np.log10((learned + 1) / (tokens + kinds + 1)), first), "score": score,
            "bits_per_byte": -score * np.log2(10) / runs.sizes})

    answers = listed.groupBy("bucket").cogroup(words.groupBy("bucket")).applyInPandas(answer, "block long, part long, found binary")
    return held.groupBy("block").cogroup(answers.unionByName(score_runs(held, shards)).groupBy("block")).applyInArrow(
        total, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
               "bits_per_byte double")
