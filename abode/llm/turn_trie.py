"""A prefix trie over conversations: which openings they share, and how many tokens sharing them saves.

Every turn gets an id of fixed width from its role and text, so a conversation is a string of bytes and two conversations
share their first turns exactly if their strings share those bytes. Equal conversations become one row with their number.
The rows are dealt to ranges of the sorted strings, and each range is held in an adaptive radix tree. Only byte depths
that end a turn are nodes of the trie.

A node's members lie next to each other, so all but the nodes on the borders of ranges are finished in their range. Border
nodes are met in several ranges, each of which knows its neighbours' nearest strings. It counts what it alone sees, and
the sums over the ranges are exact. So neither a common opening nor a conversation that repeats meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abode.llm.texts import text_of
from abode.plans.workspace import Workspace

#: Bytes of a turn's id.
WIDTH = 16
#: Different conversations held in one tree.
RANGE = 20_000
NO_ENDS = sha256(b"").hexdigest()
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class Node:
    """Bytes that all strings below share, and the nodes below by their next byte.

    The layout grows with the number of children: a list of bytes that is searched, an index of 256 places into the
    list, then one place for each byte.
    """

    __slots__ = ("path", "value", "index", "children")

    def __init__(self, path: bytes, value=None):
        self.path, self.value, self.index, self.children = path, value, bytearray(), []

    def child(self, byte: int) -> Node | None:
        if len(self.children) == 256:
            return self.children[byte]
        at = self.index[byte] - 1 if len(self.index) == 256 else self.index.find(byte)
        return self.children[at] if at >= 0 else None

    def add(self, byte: int, node: Node) -> None:
        if len(self.children) == 256:
            self.children[byte] = node
            return
        if len(self.children) == 48:
            self.children = [self.children[k - 1] if k else None for k in self.index]
            self.children[byte], self.index = node, None
            return
        if len(self.children) == 16:
            small, self.index = self.index, bytearray(256)
            for k, b in enumerate(small, 1):
                self.index[b] = k
        self.children.append(node)
        if len(self.children) > 16:
            self.index[byte] = len(self.children)
        else:
            self.index.append(byte)

    def split(self, size: int) -> None:
        """Keep the first ``size`` bytes of the path and move all else to a node below."""
        below = Node(self.path[size + 1:], self.value)
        below.index, below.children = self.index, self.children
        byte, self.path, self.value, self.index, self.children = self.path[size], self.path[:size], None, bytearray(), []
        self.add(byte, below)


def shared_bytes(a: bytes, b: bytes) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def insert(node: Node, key: bytes, value) -> None:
    """Add a new string below the root ``node``."""
    at = 0
    while True:
        if not key.startswith(node.path, at):
            node.split(shared_bytes(node.path, key[at:at + len(node.path)]))
        at += len(node.path)
        if at == len(key):
            node.value = value
            return
        below = node.child(key[at])
        if below is None:
            node.add(key[at], Node(key[at + 1:], value))
            return
        node, at = below, at + 1


def turn_nodes(root: Node, before: bytes | None, after: bytes | None) -> Iterator[dict]:
    """The trie's nodes in a tree whose neighbours to the left and right end in ``before`` and begin with ``after``.

    Values are (string, words of each turn, members, smallest member, digest of the members). A node that a neighbour
    also holds has its string as ``path``; what two neighbours see of it is counted by the first alone.
    """
    below = lambda edge, path: edge is not None and edge.startswith(path)
    nodes = [(root, 0, -1)]  # a node, the bytes before its path, and where the node above stands
    for k, (node, start, _) in enumerate(nodes):
        nodes += [(c, start + len(node.path) + 1, k) for c in node.children if c]
    # Of everything below a node: a value, members, smallest member, leaves, saved tokens, topmost trie nodes, new ones.
    sums = [[None, 0, None, 0, 0, [], 0] for _ in nodes]
    done = []
    for (node, start, above), found in zip(reversed(nodes), reversed(sums)):
        end = start + len(node.path)
        if node.value:
            found[0], found[1] = node.value, found[1] + node.value[2]
            found[2] = node.value[3] if found[2] is None else min(found[2], node.value[3])
        any_, members, first, leaves, saved, open_, new = found
        for depth in range(end // WIDTH, (start - 1) // WIDTH, -1):
            path = any_[0][:depth * WIDTH]
            mine, shared = not below(before, path), below(before, path) or below(after, path)
            if not open_ and not (below(after, path) and len(after) > len(path)):
                leaves += 1
            words = int(any_[1][depth - 1]) if depth else 0
            saved += (members - mine) * words
            row = {"conv_id": first, "depth": depth, "parent_conv_id": None, "parent_path": None,
                   "path": path if shared else None, "n_convs": members, "n_children": new, "n_leaves": leaves,
                   "saved_tokens": saved, "ends_sha256": node.value[4] if node.value and depth * WIDTH == end else None}
            for child in open_:
                child["parent_path" if shared else "parent_conv_id"] = path if shared else first
            done.append(row)
            open_, new = [row], int(mine)
        if above >= 0:
            to = sums[above]
            to[0], to[1], to[2] = any_, to[1] + members, first if to[2] is None else min(to[2], first)
            to[3], to[4], to[6] = to[3] + leaves, to[4] + saved, to[6] + new
            to[5] += open_
    return iter(done)


def conversation_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, the ids of its turns as one string (``key``), and the words of each turn."""
    role, text = text_of("role"), text_of("text")
    turn_id = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    order = (F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), turn_id.alias("id"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")
    keys = turns.filter("conv_id is not null").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*order, words))).alias("turns"))
    if conversations is not None:
        keys = conversations.select("conv_id").filter("conv_id is not null").distinct().join(keys, "conv_id", "left")
    return keys.select(F.col("conv_id").cast("long"), F.coalesce(F.unhex(F.array_join("turns.id", "")), F.lit(b"")).alias("key"),
                       F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))


def runs(keys: pa.Array) -> Iterator[tuple[int, int]]:
    """Where runs of equal neighbours begin and end."""
    begin, held = 0, keys.to_pylist()
    for k in range(1, len(held) + 1):
        if k == len(held) or held[k] != held[begin]:
            yield begin, k
            begin = k


def equal_conversations(keys: DataFrame, space: Workspace) -> DataFrame:
    """One row for each different conversation: its range, members, smallest member and the digest of all.

    Members are sorted in ranges, where neighbours are joined to one text. The digest of a conversation then reads those
    texts one after the other, so it never holds all members.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, words, conv = batch.columns
            ids = conv.to_pylist()
            spans = list(runs(key))
            first = pa.array([a for a, _ in spans], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [key.take(first), words.take(first), conv.take(first), pa.array([b - a for a, b in spans], pa.int64()),
                 pa.array([",".join(map(str, ids[a:b])) for a, b in spans], pa.string())],
                names=["key", "words", "first", "members", "ids"])

    listed = space.write(keys.select("key", "words", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions(
        "key", "conv_id").mapInArrow(join, "key binary, words array<int>, first long, members long, ids string"), "listed")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, last, state = ["key", "words", "first", "members", "ends_sha256"], None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*last, pa.array([total], pa.int64()), pa.array([state.hexdigest()])], names=names)

        total = 0
        for batch in batches:
            key, words, first, members, ids = batch.columns
            done = []
            for k, (conversation, n, text) in enumerate(zip(key.to_pylist(), members.to_pylist(), ids.to_pylist())):
                if last is None or conversation != last[0][0].as_py():
                    if last is not None:
                        done.append(row())
                    last, state, total = (key.slice(k, 1), words.slice(k, 1), first.slice(k, 1)), sha256(), 0
                else:
                    state.update(b",")
                state.update(text.encode())
                total += n
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if last is not None:
            yield row()

    ranges = listed.count() // RANGE + 1
    found = listed.repartitionByRange(ranges, "key").sortWithinPartitions("key", "first").mapInArrow(
        digest, "key binary, words array<int>, first long, members long, ends_sha256 string")
    return space.write(found.withColumn("range", F.spark_partition_id()), "different")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every sequence of first turns that occurs in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), as a node.

    A node is named by its ``depth`` and its smallest member (``conv_id``); ``parent_conv_id`` is that of the node above, null
    for the root. ``n_convs`` conversations start with it. It has ``n_children`` and ``n_leaves`` childless nodes below
    or at it. ``saved_tokens`` sums, over the nodes below and itself, the words of the last turn times the members but
    one. ``ends_sha256`` is the digest of the ids, ascending and joined by commas, of the members that end there.

    Null turns come first and equal ones are ordered by their digests. A null role or text is empty. ``conversations``
    (``conv_id``) adds conversations without turns, which end at the root. Rows with a null ``conv_id`` are in no
    conversation, repeated rows are turns each, texts of any length are hashed whole, an empty table gives no node, and
    other columns are ignored. A conversation's ids (16 bytes a turn) are held together.
    """
    space = Workspace(turns.sparkSession, name="turn-trie")
    keys = space.write(conversation_keys(turns, conversations), "keys")
    different = equal_conversations(keys, space)
    order = Window.orderBy("low")
    edges = different.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high")).select(
        "range", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))

    def grow(rows: pd.DataFrame, edge: pd.DataFrame) -> pd.DataFrame:
        root = Node(b"")
        for row in zip(rows["key"], rows["words"], rows["members"], rows["first"], rows["ends_sha256"]):
            insert(root, row[0], row)
        return pd.DataFrame(turn_nodes(root, edge["before"].iloc[0], edge["after"].iloc[0]), dtype=object)

    nodes = space.write(different.groupBy("range").cogroup(edges.groupBy("range")).applyInPandas(
        grow, "conv_id long, depth long, parent_conv_id long, parent_path binary, path binary, n_convs long, "
              "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"), "nodes")
    border = nodes.filter("path is not null").groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_path").alias("parent_path"),
        *(F.sum(c).alias(c) for c in SUMS), F.max("ends_sha256").alias("ends_sha256"))
    border = space.write(border, "border")
    above = border.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("border_conv_id"))
    every = nodes.filter("path is null").drop("path").unionByName(border.drop("path"), allowMissingColumns=True)
    return every.join(above, "parent_path", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "border_conv_id").alias("parent_conv_id"), *SUMS,
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
