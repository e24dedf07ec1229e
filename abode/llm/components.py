"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.plans.workspace import Workspace


def components(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns ``a`` and ``b``).

    In each round every node moves to the neighbour that a random order puts first, and links are drawn anew between
    the places moved to. This shrinks long chains as fast as stars. Each round is written.
    """
    links = space.write(links.filter("a <> b").distinct(), f"{name}-links")
    moved = None
    turn = 0
    while not links.isEmpty():
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("order"), F.col(c).alias("to"))
        steps = space.write(both.groupBy(F.col("a").alias("node")).agg(
            F.least(F.min(first("b")), F.first(first("a"))).alias("best")).select("node", "best.to"), f"{name}-steps-{turn}")
        if moved is None:
            moved = steps
        else:
            later = steps.select(F.col("node").alias("to"), F.col("to").alias("next"))
            moved = moved.join(later, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
        moved = space.write(moved, f"{name}-moved-{turn}")
        at = lambda c: steps.select(F.col("node").alias(c), F.col("to").alias(f"{c}_to"))
        links = space.write(links.join(at("a"), "a").join(at("b"), "b").select(
            F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).filter("a <> b").distinct(),
            f"{name}-links-{turn}")
        turn += 1
    if moved is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = moved.groupBy("to").agg(F.min("node").alias("component"))
    return space.write(moved.join(smallest, "to").select("node", "component"), f"{name}-components")
