"""Exact grouped quantiles against a brute-force sort and Spark's percentile."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from abode.operators import quantiles
from abode.operators.quantiles import group_quantiles, join_by_keys, quantile_columns

QS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


def brute(values, q):
    """Spark's percentile rule on a plain sorted list (NaN sorts last)."""
    xs = sorted(values, key=lambda v: (math.isnan(v), v))
    pos = (len(xs) - 1) * q
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or xs[lo] == xs[hi] or (math.isnan(xs[lo]) and math.isnan(xs[hi])):
        return xs[lo]
    return (hi - pos) * xs[lo] + (pos - lo) * xs[hi]


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)


@pytest.fixture(scope="module")
def rows():
    # Made-up values: one hot group with a third of the rows and many repeats,
    # small groups, a null key, a group of only nulls, and infinities and NaN.
    rnd = random.Random(7)
    out = []
    for _ in range(3000):
        out.append(("hot", float(rnd.choice([100, 250, 250, 250, 1000]) + rnd.randint(0, 40))))
    for g in range(40):
        for _ in range(rnd.randint(1, 150)):
            out.append((f"g{g}", rnd.uniform(-1e6, 1e6) if g % 3 else float(rnd.randint(0, 9))))
    out += [(None, 5.0), (None, 1.5), (None, None), ("empty", None), ("empty", None)]
    out += [("odd", float("inf")), ("odd", float("-inf")), ("odd", 2.0), ("odd", float("nan")), ("odd", 2.0)]
    out += [("one", 42.0)]
    out += [("tiny", v * sign) for v in (5e-324, 1e-300, 1e-9, 0.0, 1.0, 1.0000001, 1e300, 1.7e308) for sign in (1, -1)]
    rnd.shuffle(out)
    return out


def expected(rows):
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    return {(k, q): brute(vs, q) for k, vs in groups.items() for q in QS}


@pytest.mark.parametrize("buckets", [256, 1, 100_000])
def test_matches_brute_force(spark, rows, buckets, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS", buckets)
    monkeypatch.setattr(quantiles, "MIDDLE", 800 * buckets)
    df = spark.createDataFrame(rows, "k string, v double")
    got = {(r["k"], r["q"]): r["quantile"]
           for r in group_quantiles(df, ["k"], "v", QS).collect()}
    want = expected(rows)
    assert set(got) == set(want)
    bad = [(key, got[key], want[key]) for key in want if not same(got[key], want[key])]
    assert not bad, bad[:5]


def test_matches_spark_percentile_on_finite_values(spark, rows):
    finite = [(k, v) for k, v in rows if v is None or math.isfinite(v)]
    df = spark.createDataFrame(finite, "k string, v double")
    ours = {(r["k"], r["q"]): r["quantile"]
            for r in group_quantiles(df, ["k"], "v", QS).collect()}
    spark_rows = df.groupBy("k").agg(F.percentile("v", F.array(*[F.lit(q) for q in QS])).alias("p")).collect()
    for r in spark_rows:
        if r["p"] is None:
            assert not any(key[0] == r["k"] for key in ours)
            continue
        for q, p in zip(QS, r["p"]):
            assert same(ours[(r["k"], q)], p), (r["k"], q, ours[(r["k"], q)], p)


def test_several_measures_and_keys(spark):
    # Made-up two-key rows with two measures; the second is null in one group.
    data = [("a", 1, float(i), None if i % 2 else float(-i)) for i in range(11)]
    data += [("a", 2, 3.0, None), ("b", 1, 7.0, 8.0), (None, 1, 1.0, 2.0), (None, 1, 3.0, 4.0)]
    df = spark.createDataFrame(data, "k1 string, k2 int, x double, y double")
    x, y = F.col("x"), F.col("y")
    wide = quantile_columns(df, ["k1", "k2"], [("x_med", x, 0.5), ("x_q3", x, 0.75), ("y_med", y, 0.5)])
    counts = df.groupBy("k1", "k2").agg(F.count("*").alias("n"))
    got = {(r["k1"], r["k2"]): (r["n"], r["x_med"], r["x_q3"], r["y_med"])
           for r in join_by_keys(counts, wide, ["k1", "k2"]).collect()}
    assert got[("a", 1)] == (11, 5.0, 7.5, -5.0)
    assert got[("a", 2)] == (1, 3.0, 3.0, None)
    assert got[("b", 1)] == (1, 7.0, 7.0, 8.0)
    assert got[(None, 1)] == (2, 2.0, 2.5, 3.0)
