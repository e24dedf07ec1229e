"""Exact deduplication by content hash, with the bytes compared inside each hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abode.llm.texts import text_of
from abode.plans.workspace import Workspace


def one_space(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, r"[ \t-\r]+", " ")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Texts are equal when they are identical after :func:`one_space`; null counts as the empty text. Gives ``key``,
    ``keep_id`` (the smallest key of the group), ``group_size``, ``kept`` and ``text_sha256``. Repeated rows are
    copies of one another; a null key is never the smallest, unless all keys of a group are null. An empty table
    gives an empty result and other columns are ignored.

    The leading 128 bits of the SHA-256 name a group. Rows are first counted by hash and whole text, so that every
    task folds the copies it holds before the shuffle, and different texts of one hash would stay apart. The groups
    are written. Only if some hash holds several texts are its rows grouped by text again.
    """
    space = Workspace(docs.sparkSession, name="exact-copies")
    texts = docs.select(F.col(key), one_space(text_of(text)).alias("text"))
    hashed = texts.select(key, "text", F.sha2("text", 256).alias("text_sha256"))
    named = hashed.withColumn("hash", F.substring(F.unhex("text_sha256"), 1, 16))
    by_text = named.groupBy("hash", "text").agg(F.min(key).alias("keep_id"), F.count("*").alias("group_size"))
    groups = space.write(by_text.drop("text"), "groups")
    clashes = groups.groupBy("hash").count().filter("count > 1").select("hash")
    if clashes.isEmpty():
        marked = named.drop("text").join(groups, "hash")
    else:
        alone = groups.join(clashes, "hash", "left_anti")
        clashing = named.join(clashes, "hash")
        again = clashing.groupBy("hash", "text").agg(F.min(key).alias("keep_id"), F.count("*").alias("group_size"))
        marked = (named.drop("text").join(alone, "hash")
                  .unionByName(clashing.join(again, ["hash", "text"]).drop("text")))
    kept = F.col(key).eqNullSafe(F.col("keep_id"))
    return marked.select(key, "keep_id", "group_size", kept.alias("kept"), "text_sha256")
