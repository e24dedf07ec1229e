"""Splitting a corpus into shards that are balanced in bytes, tokens and rows at once.

Equal texts form a group and stay together. Groups that weigh noticeably in a shard are placed one by one; there can
only be so many of them. All others are bundled by hash into a fixed number of bundles. So the number of vectors to
place has a bound, whatever the size of the corpus, and each goes to the shard whose room left has the largest dot
product with it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.llm.texts import numbered, text_of
from abode.plans.workspace import Workspace

MEASURES = ("bytes", "tokens", "rows")


def place(vectors: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each vector, the heaviest first: where the dot product with the room left is highest."""
    share = vectors / np.maximum(vectors.sum(0), 1)
    room = np.full((shards, vectors.shape[1]), 1 / shards)
    out = np.zeros(len(vectors), int)
    for k in np.argsort(-share.max(1), kind="stable"):
        fits = (room[:, 0] >= share[k, 0]) * 1.0
        score = room @ share[k]
        best = np.lexsort((room[:, 0], score, fits))[-1]
        out[k] = best
        room[best] -= share[k]
    return out


def shard_documents(docs: DataFrame, shards: int = 8, bundles: int = 8192, heavy: int = 256) -> DataFrame:
    """Assign every document to a shard so that the shards' bytes are nearly equal, and their tokens and rows close.

    Gives ``doc_id``, ``size`` (UTF-8 bytes and one), ``text_crc32``, ``shard`` and ``slot`` (its place in the shard,
    from 0 without gaps). Equal texts share a shard unless a group exceeds a whole shard in some measure: it is then
    dealt in parts of about an eighth of a shard. Several groups of over half a shard may leave the shards uneven. ``heavy``: a group is placed by itself if it has more than one part in ``heavy`` of a
    shard in any measure, so there are at most ``3 * shards * heavy`` of them. Tokens are counted as runs of letters,
    runs of digits and single signs. Null texts are empty, repeated rows are placed each, an empty table gives an
    empty result and other columns are ignored.
    """
    spark = docs.sparkSession
    text = text_of()
    sized = Workspace(spark, name="shards").write(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.regexp_count(text, F.lit(r"[^\W\d_]+|\d+|[^\w\s]")).cast("long").alias("tokens"),
        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit("second"), text).alias("h2"),
        F.monotonically_increasing_id().alias("_row")), "sized")
    sums = F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")
    total = sized.agg(*sums).first()
    most = [max(total[m] or 0, 1) / shards for m in MEASURES]
    over = lambda parts: F.greatest(*(F.col(m) / F.lit(t / parts) for m, t in zip(MEASURES, most)))
    groups = sized.groupBy("h1", "h2").agg(*sums)
    large = spark.createDataFrame(
        [(r["h1"], r["h2"], int(r["parts"]) + 1 if r["parts"] > 8 else 1) for r in
         groups.filter(over(heavy) > 1).select("h1", "h2", over(8).alias("parts")).collect()],
        "h1 long, h2 long, parts int")
    item = F.when(F.col("parts").isNull(), F.struct(
        F.lit(None).cast("long").alias("h1"), F.lit(None).cast("long").alias("h2"),
        F.pmod("h1", F.lit(bundles)).alias("part"))).otherwise(F.struct(
            "h1", "h2", F.pmod(F.xxhash64("_row"), F.col("parts")).cast("long").alias("part")))
    items = sized.join(F.broadcast(large), ["h1", "h2"], "left").withColumn("item", item)
    vectors = items.groupBy("item").agg(*sums).collect()
    vectors.sort(key=lambda r: tuple((x is None, x or 0) for x in r["item"]))
    shard = place(np.array([[r[m] for m in MEASURES] for r in vectors], float).reshape(-1, 3), shards)
    placed = spark.createDataFrame(
        [(*r["item"], int(s)) for r, s in zip(vectors, shard)], "i1 long, i2 long, part long, shard int")
    same = (F.col("item.h1").eqNullSafe(F.col("i1")) & F.col("item.h2").eqNullSafe(F.col("i2"))
            & (F.col("item.part") == F.col("part")))
    dealt = items.drop("part").join(F.broadcast(placed), same)
    return numbered(dealt, "shard", "_row", "slot", total["rows"]).select(
        "doc_id", "size", "text_crc32", "shard", "slot")
