"""Top-n reports against a plain sort of the same made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from abode.config import UNASSIGNED_LABEL
from abode.operators.spatial import top_districts
from abode.operators.topk import top_n


def test_top_n_matches_sorted(spark):
    rnd = random.Random(3)
    # Made-up (name, score) rows with many tied scores, spread over several partitions.
    rows = [(f"k{i:04d}", rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, score int").repartition(7)
    got = [(r["rank"], r["name"], r["score"])
           for r in top_n(df, 25, [F.desc("score"), F.asc("name")]).orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[:25]
    assert got == [(i + 1, name, score) for i, (name, score) in enumerate(want)]


def test_top_n_with_fewer_rows_than_n(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1)], "name string, score int")
    got = [(r["rank"], r["name"]) for r in top_n(df, 10, [F.desc("score"), F.asc("name")]).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b")]


def test_top_districts_counts_unassigned_as_one_group(spark):
    # Made-up assignments: 'Alpha' 3 rows, 'Beta' 2, unassigned 4, 'Gamma' 2 (ties break by name).
    names = ["Alpha"] * 3 + ["Beta"] * 2 + [None] * 4 + ["Gamma"] * 2
    df = spark.createDataFrame([(n,) for n in names], "UnifiedSchoolDistrict string")
    got = [(r["rank"], r["UnifiedSchoolDistrict"], r["row_count"])
           for r in top_districts(df, "sold", n=3).orderBy("rank").collect()]
    assert got == [(1, UNASSIGNED_LABEL, 4), (2, "Alpha", 3), (3, "Beta", 2)]
