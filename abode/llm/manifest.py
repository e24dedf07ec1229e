"""A Merkle manifest: digests that commit to a whole dataset and prove each of its rows.

Every row is a leaf. The leaves of a group stand in the order of their ids, and every run of eight nodes is hashed into one
node above until one remains, the group's root. The roots of the groups are hashed likewise into the root of the dataset. The
siblings on the way up prove a row: whoever holds them can fold a received row to the root and compare.

Only digests are shuffled, never texts. A tree is cut into superblocks of eight to the power of four leaves. Each superblock is
reduced to its top node, and the tops form a tree that is cut in the same way, so a group may hold most rows. On the way
back, the nodes of a superblock are cogrouped with the outer nodes that they need, the siblings above their top. One
function then finishes the reduction, joins inner and outer proofs, and folds the received rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abode.plans.workspace import Workspace

#: Nodes hashed into one, and levels that are reduced within a superblock.
RUN, LEVELS = 8, 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The siblings above a node from its level to the root: one text "left:right" for each level.
OUTER = "tree string, place long, above array<string>, subroot string, root string"


def leaf_digest(values: Iterable[Column]) -> Column:
    """One digest of several values; lengths keep their borders apart, and null differs from every value."""
    parts = (F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values)
    return F.sha2(F.concat(*parts), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduce_nodes(nodes: list[str], size: int, height: int = LEVELS) -> list[list[str]]:
    """The levels from ``nodes``, a superblock of a tree of ``size`` nodes, up to its top."""
    levels = [nodes]
    while size > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([digest("".join(below[k:k + RUN])) for k in range(0, len(below), RUN)])
        size = -(-size // RUN)
    return levels


def siblings(levels: list[list[str]], k: int) -> Iterator[str]:
    """What stands left and right of node ``k`` and of the nodes above it, below the top."""
    for nodes in levels[:-1]:
        at = k - k % RUN
        yield f"{''.join(nodes[at:k])}:{''.join(nodes[k + 1:at + RUN])}"
        k //= RUN


def fold(node: str, path: Sequence[str]) -> str:
    """The root that ``node`` and its siblings lead to."""
    for level in path:
        node = digest(level.replace(":", node))
    return node


def placed(nodes: DataFrame, order: Sequence[Column], space: Workspace, name: str) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` (from 0, in ``order``) and the tree's ``size``.

    Rows are sorted in ranges, so a tree that holds most rows is numbered by many tasks. Only counts per range meet.
    """
    by = [F.col("tree"), *order]
    ranged = space.write(nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(
        "_at", F.monotonically_increasing_id()), name).withColumn("_range", F.shiftright("_at", 33))
    counts = ranged.groupBy("tree", "_range").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "_range", (F.col("_first") - F.coalesce(F.sum("_rows").over(before), F.lit(0))).alias("_zero"),
                           F.sum("_rows").over(tree).alias("size"))
    return ranged.join(starts, ["tree", "_range"]).withColumn("place", F.col("_at") - F.col("_zero")).drop(
        "_at", "_range", "_zero")


def superblock(height: int) -> Column:
    return F.floor(F.col("place") / RUN ** height).alias("block")


def tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of every superblock, as the nodes of a smaller tree."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        levels = reduce_nodes(block.sort_values("place")["node"].tolist(), size, height)
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["place"].iloc[:1] // RUN ** height,
                             "size": -(-size // RUN ** height), "node": levels[-1]})

    return nodes.select("tree", "place", "size", "node").groupBy("tree", superblock(height)).applyInPandas(
        top, "tree string, place long, size long, node string")


def towers(nodes: DataFrame, height: int, space: Workspace, name: str) -> list[DataFrame]:
    """``nodes`` and the tops above them, until one node is left of every tree."""
    out, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(out) == 1 or size > 1:
        out.append(space.write(tops(out[-1], height), f"{name}-{len(out)}"))
        size = -(-size // RUN ** height)
    return out


def descend(stages: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """The outer nodes of the superblocks of ``stages[0]``, from those of the trees' roots."""

    def extend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("place"), above.iloc[0]
        levels = reduce_nodes(block["node"].tolist(), int(block["size"].iloc[0]), height)
        return pd.DataFrame({"tree": block["tree"], "place": block["place"],
                             "above": [[*siblings(levels, k), *top["above"]] for k in range(len(block))],
                             "subroot": top["subroot"], "root": top["root"]})

    for nodes in reversed(stages[1:-1]):
        outer = nodes.groupBy("tree", superblock(height)).cogroup(outer.groupBy("tree", "place")).applyInPandas(extend, OUTER)
    return outer


def prove_rows(docs: DataFrame, received: dict[str, str] | None = None, fields: Sequence[str] = FIELDS, group: str = "lang",
               key: str = "doc_id", keep_proofs: bool = True, height: int = LEVELS) -> DataFrame:
    """The manifest of ``docs``: ``key``, ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` for every row.

    ``received`` names columns that hold what arrived elsewhere for some of the ``fields``. Such a row is folded to the
    root with the original siblings: ``folded_root``; ``verified`` tells whether it is the dataset's root. ``keep_proofs``
    adds the siblings of every level as ``proof`` ("left:right"). ``height`` is the number of levels within a superblock.

    A null field counts as a value of its own, as does a null ``group``, which comes first. Rows with equal or null keys
    are ordered by their digests, so repeated rows are leaves each. Texts of any length are hashed whole, an empty table
    gives an empty manifest, and other columns are ignored.
    """
    space = Workspace(docs.sparkSession, name="manifest")
    at = {f: F.col(f) for f in fields}
    arrived = at | {f: F.col(c) for f, c in (received or {}).items()}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
        leaf_digest(at.values()).alias("node"), leaf_digest(arrived.values()).alias("arrived"))
    stages = towers(placed(leaves, [F.col("key"), F.col("node"), F.col("arrived")], space, "leaves"), height, space, "tops")
    roots = stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    crown = towers(placed(roots, [F.col("name")], space, "subroots"), height, space, "crown")
    root = crown[-1].select("tree", "place", F.array().cast("array<string>").alias("above"), F.lit("").alias("subroot"),
                            F.col("node").alias("root"))

    def crowned(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("place"), above.iloc[0]
        levels = reduce_nodes(block["node"].tolist(), int(block["size"].iloc[0]), height)
        return pd.DataFrame({"tree": block["name"], "place": 0,
                             "above": [[*siblings(levels, k), *top["above"]] for k in range(len(block))],
                             "subroot": block["node"], "root": top["root"]})

    outer = crown[0].groupBy("tree", superblock(height)).cogroup(descend(crown, root, height).groupBy("tree", "place")).applyInPandas(
        crowned, OUTER)

    def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("place"), above.iloc[0]
        leaves = block["node"].tolist()
        levels = reduce_nodes(leaves, int(block["size"].iloc[0]), height)
        paths = [[*siblings(levels, k), *top["above"]] for k in range(len(leaves))]
        folded = list(map(fold, block["arrived"], paths))
        return pd.DataFrame({"key": block["key"], "leaf": leaves, "subroot": top["subroot"], "root": top["root"],
                             "proof_sha256": [digest("".join(p).replace(":", "")) for p in paths], "folded_root": folded,
                             "proof": paths if keep_proofs else None})

    # Keys travel as text: pandas would turn whole numbers beside nulls into floats.
    proved = stages[0].withColumn("key", F.col("key").cast("string")).groupBy("tree", superblock(height)).cogroup(
        descend(stages, outer, height).groupBy("tree", "place")).applyInPandas(
        prove, "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
               "proof array<string>")
    return proved.select(F.col("key").cast(docs.schema[key].dataType).alias(key), "leaf", "subroot", "root", "proof_sha256",
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
                         *["proof"] * keep_proofs)
