"""Exact quantiles per group, by one method at every size, so that no task holds a whole group.

Spark's ``percentile`` merges every distinct value of a group into one buffer in one task. A group may hold a third of a
very large table (one county, one month, a whole column), so each quantile is found by rank instead:

1. Rows are counted per group and distinct value. Counts merge before the shuffle.
2. Values fall into buckets that follow their order, each about 0.4 percent wide. Bucket totals tell which bucket holds
   a wanted rank. A group has at most some hundred thousand buckets, in practice a few thousand.
3. Only the counts of those buckets are added up value by value, each bucket apart from the others.

The result equals Spark's ``percentile``: linear interpolation between the values at ranks floor((n - 1) q) and
ceil((n - 1) q) of the group's non-null values, with -inf < finite values < +inf < NaN.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets per factor of e between two values; and the bucket of 1, so that all positive values have positive buckets.
BUCKETS, MIDDLE = 256, 200_000


def _on(left: str, right: str, keys: Sequence[str]) -> Column:
    """Null-safe equality of every key of two aliased frames (a null key is a group of its own)."""
    return reduce(lambda a, b: a & b, (F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys))


def _bucket(v: Column) -> Column:
    """A bucket number that never falls while values rise."""
    size = F.floor(F.ln(F.abs(v)) * BUCKETS) + MIDDLE
    return (F.when(F.isnan(v), 3 * MIDDLE).when(F.abs(v) == float("inf"), F.signum(v) * 2 * MIDDLE)
            .when(v == 0, 0).otherwise(F.signum(v) * size)).cast("int")


def group_quantiles(values: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                    times: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys`` group: keys, q, quantile.

    Null values are ignored; a group with no value has no rows. ``qs`` lie in [0, 1]. ``times`` names a column that
    says how often each row counts.
    """
    keys, qs = list(keys), sorted({float(q) for q in qs})
    often = F.col(times) if times else F.lit(1)
    rows = values.select(*keys, F.col(value).cast("double").alias("__v"), often.alias("__n")).where(F.col("__v").isNotNull())
    counts = rows.groupBy(*keys, "__v").agg(F.sum("__n").alias("__n")).withColumn("__b", _bucket(F.col("__v")))

    group = Window.partitionBy(*keys)
    position = (F.sum("__n").over(group) - 1).cast("double")
    before = F.sum("__n").over(group.orderBy("__b")) - F.col("__n")
    ranks = [F.struct(F.lit(q).alias("q"), (F.col("__last") * q).alias("at"), side(F.col("__last") * q).alias("rank"))
             for q in qs for side in (F.floor, F.ceil)]
    totals = counts.groupBy(*keys, "__b").agg(F.sum("__n").alias("__n")).select(
        *keys, "__b", "__n", position.alias("__last"), before.alias("__before"))
    within = lambda r: (r["rank"] >= F.col("__before")) & (r["rank"] < F.col("__before") + F.col("__n"))
    wanted = totals.withColumn("__wanted", F.filter(F.array(*ranks), within)).where(F.size("__wanted") > 0)

    near = counts.alias("c").join(wanted.alias("w"), _on("c", "w", [*keys, "__b"])).select(
        *[F.col(f"c.{k}") for k in keys], "c.__v", "c.__n", "c.__b", "w.__wanted", F.col("w.__before").alias("__start"))
    so_far = F.sum("__n").over(Window.partitionBy(*keys, "__b").orderBy("__v"))
    near = near.withColumn("__before", F.col("__start") + so_far - F.col("__n"))
    found = near.select(*keys, "__v", F.inline(F.filter("__wanted", within)))
    ends = found.groupBy(*keys, "q").agg(F.min("__v").alias("lo"), F.max("__v").alias("hi"), F.first("at").alias("at"))
    lo, hi, part = F.col("lo"), F.col("hi"), F.col("at") - F.floor("at")
    return ends.select(*keys, "q", F.when(lo == hi, lo).otherwise((F.ceil("at") - F.col("at")) * lo + part * hi).alias("quantile"))


def quantile_columns(df: DataFrame, keys: Sequence[str], specs: Sequence[tuple[str, Column, float]]) -> DataFrame:
    """One row per group of ``keys`` with a column per (name, values, q) spec holding that exact quantile.

    All specs share one pass: the measures are stacked as (keys, measure, value)
    rows and their quantiles found together. Groups whose measures are all null
    are absent; join the result to the group's other aggregates with a left join.
    """
    keys = list(keys)
    measures: list[Column] = []
    index: list[int] = []
    for _, col, _ in specs:
        found = next((i for i, m in enumerate(measures) if m is col), None)
        if found is None:
            measures.append(col)
            found = len(measures) - 1
        index.append(found)
    entries = [F.struct(F.lit(i).alias("__m"), m.cast("double").alias("__x")) for i, m in enumerate(measures)]
    long = df.select(*keys, F.inline(F.array(*entries)))
    qs = sorted({float(q) for _, _, q in specs})
    found = group_quantiles(long, [*keys, "__m"], "__x", qs)
    cols = [F.max(F.when((F.col("__m") == i) & (F.col("q") == float(q)), F.col("quantile"))).alias(name)
            for (name, _, q), i in zip(specs, index)]
    return found.groupBy(*keys).agg(*cols)


def join_by_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on null-safe key equality, keeping the left keys and the right's other columns."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_by_keys needs at least one key")
    extra = [c for c in right.columns if c not in keys]
    return (left.alias("lhs").join(right.alias("rhs"), _on("lhs", "rhs", keys), "left")
            .select(*[F.col(f"lhs.{c}") for c in left.columns], *[F.col(f"rhs.{c}") for c in extra]))


@dataclass(frozen=True)
class Median:
    """A metric that is the exact median of ``values`` over the group's non-null values."""
    values: Column


def grouped_metrics(df: DataFrame, keys: Sequence[str], metrics) -> DataFrame:
    """``df`` grouped by ``keys`` with the (name, aggregate or Median) metrics, in their order."""
    out = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in metrics if not isinstance(expr, Median)])
    medians = [(name, m.values, 0.5) for name, m in metrics if isinstance(m, Median)]
    if medians:
        out = join_by_keys(out, quantile_columns(df, keys, medians), keys)
    return out.select(*keys, *[name for name, _ in metrics])
