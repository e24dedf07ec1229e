"""Exact Jaccard similarity join of documents by their word shingles.

All shingles have one order: by hash, with the most frequent ones last. If two sets share at least three quarters of
their union, the first shingle that they have in common stands in the first quarter of each set (one more, to be exact). So a
set is listed under the shingles of its first quarter.

A list is divided into blocks by the sizes of its sets, each a third wider than the one before. A set stands in the block of
its own size. Its position in the list, the number of shingles before the common one, bounds how much it can share with
larger sets. It also stands in the next block only if that bound reaches so far; otherwise that block is skipped.

The lists are long where documents are near copies of each other. Most of their comparisons are skipped by what is known
of similar sets:

* Equal sets are one class with one representative.
* Each block is led by the set that shares most keys with others, and its sets are first compared with the leader alone,
  beginning with the best of a set's leaders. Linked sets form components, within which all answers follow.
* Only sets apart from their leader's component are then compared with all sets that have this leader. Any two sets of a
  block have a leader in common, so no pair is missed. A link to a component answers for all its members.

Many texts share a passage but are not similar. So sets meet as small bitmaps first, which bound what two sets can have in
common, and only those that may be linked are sent whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abode.llm.components import components
from abode.llm.rolling import mix
from abode.llm.shingles import shingle_sets
from abode.llm.texts import map_texts, text_of
from abode.plans.workspace import Workspace

#: Hashes among which repeated shingles are looked for, and repeats there that make one worth reporting.
SCAN, REPEATS = 4_000_000, 3
#: Sets in a block, whole or as bitmaps; those of a leader with more are dealt to several tasks.
BLOCK, MAP_BLOCK = 500, 4000
PACKED = 5


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Set size and 128-bit fingerprint of every text; some rows also carry ``frequent`` shingles seen around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, first, second, frequent, seen, held = [], [], [], [], [], 0
            # Texts are decoded as they are needed, so a worker holds few of them at once.
            texts = (t.as_py().encode() for t in batch.column(1))
            for k, s in enumerate(shingle_sets(texts, width)):
                size.append(len(s))
                first.append(int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                second.append(int(mix(s * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                seen.append(s)
                held += len(s)
                frequent.append([])
                if held > SCAN or k == batch.num_rows - 1:
                    every = np.concatenate(seen)
                    seen, held = [], 0
                    every.sort()
                    shingle = np.unique(every[REPEATS - 1:][every[REPEATS - 1:] == every[:max(len(every) - REPEATS + 1, 0)]])
                    count = np.searchsorted(every, shingle, "right") - np.searchsorted(every, shingle)
                    frequent[-1] = [{"shingle": int(a), "count": int(c)} for a, c in zip(shingle.view(np.int64), count)]
            entry = pa.struct([("shingle", pa.int64()), ("count", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.array(frequent, pa.list_(entry))], names=["doc_id", "n_shingles", "f1", "f2", "frequent"])

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, f1 long, f2 long, frequent array<struct<shingle: long, count: long>>")


def packed_sets(docs: DataFrame, width: int, frequent: np.ndarray) -> DataFrame:
    """Each document's set in the order of all shingles, as 40-bit hashes: they compare like full ones and take less room."""

    def make():
        def pack(texts):
            for s in shingle_sets([t.encode() for t in texts], width):
                if len(frequent):
                    late = frequent[np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)] == s
                    s = np.concatenate([s[~late], s[late]])
                yield len(s), (s >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PACKED].tobytes()
        return pack

    return map_texts(docs, make, "size long, hashes binary")


def unpack(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8).reshape(-1, PACKED)
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, :PACKED] = raw
    return out.reshape(-1).view("<u8")


def one_of_each(sets: DataFrame, prints: DataFrame, classes: DataFrame, space: Workspace) -> DataFrame:
    """The sets whose ids represent a class of equal sets.

    The other ids are ruled out, not these looked up: they are mostly few, so Spark can send them to where the sets are.
    """
    others = prints.filter("n_shingles > 0").select("doc_id").join(
        classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_anti").distinct()
    return sets.filter("size > 0 and doc_id is not null").join(space.write(others, "copies"), "doc_id", "left_anti")


def list_keys(sets: DataFrame, percent: int) -> DataFrame:
    """The size of each set and the shingles under which it is listed, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [unpack(s[:PACKED * (len(s) // PACKED * (100 - percent) // 100 + 1)]).view("<i8") for s in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))],
                                             names=["doc_id", "n_shingles", "keys"])

    return sets.select(F.col("doc_id").cast("long"), F.col("size").cast("long"), "hashes").mapInArrow(
        run, "doc_id long, n_shingles long, keys array<long>")


def size_blocks(percent: int) -> Column:
    """The blocks of a list in which a set of ``n_shingles`` stands, by the ``position`` of the shingle in it.

    If that shingle is the first one shared with a set of m, they share at most n - position of n + m - shared.
    """
    n, share = F.col("n_shingles"), percent / 100
    block = lambda size: F.floor(F.log(size.cast("double")) / max(-math.log(share), 1e-6))
    reach = (n - F.col("position")) * (1 + share) / share - n
    # A little more than the bound, so that rounding never hides a block.
    last = F.least(block(n) + 1, block(F.greatest(reach * 1.000001 + 0.001, n)))
    return F.sequence(block(n), last)


class Group:
    """Sets of one block, an index over them, and which of their components have met."""

    def __init__(self):
        self.rows, self.index, self.parent = [], None, {}

    def root(self, component: int) -> int:
        while (above := self.parent.get(component, component)) != component:
            self.parent[component] = self.parent.get(above, above)
            component = above
        return component

    def links(self, component: int, size: int, hashes: np.ndarray, percent: int) -> Iterator[int]:
        """Ids of similar sets: one for each component that this set was not known to belong to."""
        if not self.rows:
            return
        if self.index is None:
            every = np.concatenate([r[3] for r in self.rows])
            order = np.argsort(every, kind="stable")
            owner = np.repeat(np.arange(len(self.rows)), [len(r[3]) for r in self.rows])
            self.index = every[order], owner[order], np.array([r[2] for r in self.rows])
        every, owner, sizes = self.index
        low, high = np.searchsorted(every, hashes, "left"), np.searchsorted(every, hashes, "right")
        n = high - low
        at = np.repeat(high - np.cumsum(n), n) + np.arange(n.sum())
        shared = np.bincount(owner[at], minlength=len(sizes))
        for k in np.flatnonzero(100 * shared >= percent * (sizes + size - shared)):
            mine, other = self.root(component), self.root(self.rows[k][1])
            if mine != other:
                self.parent[mine] = other
                yield self.rows[k][0]


def bitmaps(sets: DataFrame) -> DataFrame:
    """A bitmap of every set, with two to four bits for each of its shingles: the size is a power of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for hashes in batch.column(2).to_pylist():
                bits = np.zeros(max(64, 1 << (2 * len(hashes) // PACKED - 1).bit_length()), np.uint8)
                bits[unpack(hashes) & np.uint64(len(bits) - 1)] = 1
                maps.append(np.packbits(bits, bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(maps, pa.binary())],
                                             names=["doc_id", "size", "hashes"])

    return sets.select(F.col("doc_id").cast("long"), F.col("size").cast("long"), "hashes").mapInArrow(
        run, "doc_id long, size long, hashes binary")


def halved(maps: np.ndarray) -> np.ndarray:
    """The bitmaps that the same sets have at half the size."""
    middle = maps.shape[-1] // 2
    return maps[..., :middle] | maps[..., middle:]


class Sieve:
    """Bitmaps of the sets of one block, and which of these sets may be linked with one that was asked about."""

    def __init__(self):
        self.rows, self.by_width, self.open = [], None, set()

    def may_link(self, component: int, size: int, data: bytes, percent: int) -> bool:
        """Whether a set of another component may be similar.

        A set lacks at least as many shingles of the other as the other has bits that it has not.
        """
        if self.by_width is None:
            self.by_width = {}
            for width in {len(r[3]) for r in self.rows}:
                mine = [r for r in self.rows if len(r[3]) == width]
                maps = np.frombuffer(b"".join(r[3] for r in mine), "<u8").reshape(len(mine), -1)
                self.by_width[width] = (*(np.array([r[k] for r in mine]) for k in range(3)), maps)
        found = False
        # Sets that are linked differ in size by a third at most, so their bitmaps by a factor of two.
        for width in (len(data) // 2, len(data), 2 * len(data)):
            if width not in self.by_width:
                continue
            ids, components, sizes, maps = self.by_width[width]
            own = np.frombuffer(data, "<u8")
            near = np.flatnonzero((components != component) & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)))
            if not len(near):
                continue
            maps, sizes = maps[near], sizes[near]
            if width < len(data):
                own = halved(own)
            elif width > len(data):
                maps = halved(maps)
            lacking = lambda a, b: np.bitwise_count(a & ~b).sum(axis=1, dtype=np.int64)
            most = np.minimum(size - lacking(own, maps), sizes - lacking(maps, own))
            near = near[100 * most >= percent * (sizes + size - most)]
            self.open.update(ids[near].tolist())
            found = found or len(near) > 0
        return found


def dealt(known: DataFrame, probes: DataFrame, size: int) -> DataFrame:
    """Both sides of each ``lead``, dealt to blocks of ``size`` sets; each pair of blocks (``i``, ``j``) is one unit of work."""
    blocks = lambda df, name: df.groupBy("lead").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    plan = blocks(known, "across").join(blocks(probes, "down"), "lead")
    part = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = known.join(plan, "lead").select("lead", part("across").alias("i"), every("down").alias("j"),
                                           F.lit(0).alias("side"), "doc_id")
    right = probes.join(plan, "lead").select("lead", every("across").alias("i"), part("down").alias("j"),
                                             F.lit(1).alias("side"), "doc_id")
    return left.unionByName(right)


def compare(known: DataFrame, probes: DataFrame, sets: DataFrame, maps: DataFrame, belongs: DataFrame | None,
            percent: int, space: Workspace, name: str) -> DataFrame:
    """Links between ``known`` and ``probes`` (``lead``, ``doc_id``) of the same ``lead``.

    ``sets`` and ``maps`` hold ``doc_id``, ``size`` and ``hashes``; ``belongs`` holds the components known so far. Sets
    meet as bitmaps first, and only those that may be linked are sent whole. A link is left out where links found before imply
    it. Who meets whom is written first, so that Spark knows how few sets a small comparison needs.
    """
    partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def together(known: DataFrame, probes: DataFrame, size: int, table: DataFrame, step: str) -> DataFrame:
        rows = space.write(dealt(known, probes, size), f"{name}-{step}").join(table, "doc_id")
        if belongs is None:
            rows = rows.withColumn("component", F.col("doc_id"))
        else:
            rows = rows.join(belongs.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
                "component", F.coalesce("component", "doc_id"))
        rows = rows.select("lead", "i", "j", "side", "doc_id", "component", "size", "hashes")
        return rows.repartition(partitions, "lead", "i", "j").sortWithinPartitions("lead", "i", "j", "side")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sieve = None, Sieve()
        named = lambda found: pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], pa.int64()) for k in range(3)], names=["lead", "side", "doc_id"])
        for batch in batches:
            found = []
            for *block, side, key, component, size, data in zip(*(c.to_pylist() for c in batch.columns)):
                if at != block:
                    found += [(at[0], 0, k) for k in sieve.open]
                    at, sieve = block, Sieve()
                if side == 0:
                    sieve.rows.append((key, component, size, data))
                elif sieve.may_link(component, size, data, percent):
                    found.append((block[0], 1, key))
            yield named(found)
        yield named([(at[0], 0, k) for k in sieve.open])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, group = None, Group()
        for batch in batches:
            found = []
            for *block, side, key, component, size, hashes in zip(*(c.to_pylist() for c in batch.columns)):
                if at != block:
                    at, group = block, Group()
                if side == 0:
                    group.rows.append((key, component, size, unpack(hashes)))
                else:
                    found += [(key, other) for other in group.links(component, size, unpack(hashes), percent)]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    sifted = together(known, probes, MAP_BLOCK, maps, "mapped").mapInArrow(sift, "lead long, side long, doc_id long")
    sifted = space.write(sifted.distinct(), f"{name}-sifted")
    of = lambda side: sifted.filter(F.col("side") == side).select("lead", "doc_id")
    return space.write(together(of(0), of(1), BLOCK, sets, "dealt").mapInArrow(run, "a long, b long"), name)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75, most_frequent: int = 1_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) for every document.

    Words are runs without ASCII white space, with A-Z lower-cased. A set holds the distinct runs of ``width`` words, or
    the whole sequence of a shorter text. Two documents are linked if their sets share at least ``percent`` (75 or more)
    hundredths of their union. Texts without words, null ones included, are linked with nothing. Repeated rows are equal
    sets, rows with a null id have no component of their own, an empty table gives an empty result and other columns are
    ignored. The ``most_frequent`` shingles (8 bytes each in every task) only shape the order, never the result; if more are
    frequent, lists grow longer.
    """
    if percent < 75:
        raise ValueError("sets must share at least three quarters")
    space = Workspace(docs.sparkSession, name="similar-sets")
    prints = space.write(fingerprints(docs, width), "fingerprints")
    top = (prints.select(F.explode("frequent").alias("f")).groupBy("f.shingle").agg(F.sum("f.count").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(most_frequent).select("shingle").toArrow())
    frequent = np.sort(top.column(0).to_numpy().view(np.uint64))
    prints = prints.drop("frequent")
    classes = space.write(prints.filter("n_shingles > 0 and doc_id is not null").groupBy("f1", "f2", "n_shingles")
                          .agg(F.min("doc_id").alias("first_id")), "classes")

    sets = space.write(packed_sets(docs, width, frequent), "sets")
    listed = list_keys(one_of_each(sets, prints, classes, space), percent).select(
        "doc_id", "n_shingles", F.posexplode("keys").alias("position", "key"))
    # Blocks of a list stay where the list is, so both counts take one shuffle.
    common = listed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1")
    blocks = common.select("doc_id", "key", F.explode(size_blocks(percent)).alias("block"))
    blocks = blocks.withColumn("n", F.count("*").over(Window.partitionBy("key", "block"))).filter("n > 1")
    shared = space.write(blocks, "shared")
    support = shared.groupBy("doc_id").agg(F.sum("n").alias("support"))
    lead = F.max(F.struct("support", "doc_id")).over(Window.partitionBy("key", "block"))
    near = shared.join(support, "doc_id").select(lead.alias("lead"), "doc_id")
    near = space.write(near.distinct(), "near")

    maps = space.write(bitmaps(sets), "bitmaps")
    near = near.select("lead.support", F.col("lead.doc_id").alias("lead"), "doc_id")
    best = near.groupBy("doc_id").agg(F.max(F.struct("support", "lead")).alias("best")).select("best.lead", "doc_id")
    near = near.drop("support")

    def led(pairs: DataFrame, name: str) -> DataFrame:
        """Links between sets and their leaders."""
        heads = pairs.select("lead", F.col("lead").alias("doc_id")).distinct()
        return compare(heads, pairs.filter("lead <> doc_id"), sets, maps, None, percent, space, name)

    def unsettled(known: DataFrame) -> DataFrame:
        """Sets apart from their leader's component."""
        of = lambda c: known.select(F.col("node").alias(c), F.col("component").alias(f"{c}_component"))
        return near.join(of("lead"), "lead", "left").join(of("doc_id"), "doc_id", "left").filter(
            F.coalesce("lead_component", "lead") != F.coalesce("doc_id_component", "doc_id")).select("lead", "doc_id")

    # Most sets are linked with their best leader, which settles their other leaders of the same component.
    links = led(best, "linked-best")
    open_ = space.write(unsettled(components(links, space, "best")), "open")
    links = links.unionByName(led(open_, "linked"))
    known = components(links, space, "first")

    apart = space.write(unsettled(known), "apart")
    more = compare(near.join(apart.select("lead").distinct(), "lead"), apart, sets, maps, known, percent, space,
                   "linked-apart")
    known = components(links.unionByName(more), space, "all")

    first = classes.join(known.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "f1", "f2", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(first, ["f1", "f2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
