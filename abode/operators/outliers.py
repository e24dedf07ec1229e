"""IQR outlier fences, flags and their reports.

Fences are table-wide: the exact, linearly interpolated quartiles of every
field come from the grouped-quantile operator (keyed by field, so no task holds
a whole column), the few resulting numbers come to the Spark driver, and the
flags compare each row with literal bounds inside whole-stage codegen. A second
pass over the flagged table feeds every report at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from abode.config import IQR_MULTIPLIER, OUTLIER_FIELDS
from abode.functions.stats import percent, round_half_even
from abode.functions.local import rows_frame
from abode.operators.quantiles import group_quantiles


@dataclass(frozen=True)
class Fence:
    field: str
    exists: bool
    q1: float | None
    q3: float | None
    non_missing: int
    missing: int
    multiplier: float

    @property
    def iqr(self):
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self):
        return None if self.q1 is None else self.q1 - self.multiplier * self.iqr

    @property
    def upper(self):
        return None if self.q3 is None else self.q3 + self.multiplier * self.iqr


def _field_values(df: DataFrame, entries: list[tuple[str, str, F.Column]]) -> DataFrame:
    """(field, part, v) rows: one per (field, part, values) entry and row of ``df``."""
    structs = [F.struct(F.lit(f).alias("field"), F.lit(part).alias("part"), c.cast("double").alias("v"))
               for f, part, c in entries]
    return df.select(F.inline(F.array(*structs)))


def _quantiles_by_field(df: DataFrame, entries, qs) -> dict:
    """{(field, part, q): exact quantile} over each entry's non-null values."""
    found = group_quantiles(_field_values(df, entries), ["field", "part"], "v", qs).collect()
    return {(r["field"], r["part"], r["q"]): r["quantile"] for r in found}


def iqr_fences(df: DataFrame, fields=OUTLIER_FIELDS, multiplier: float = IQR_MULTIPLIER) -> tuple[list[Fence], int]:
    """Quartiles of each present field over all its non-null values, and the table's row count."""
    present = [f for f in fields if f in df.columns]
    exprs = [F.count("*").alias("__rows"), *[F.count(f).alias(f"n_{i}") for i, f in enumerate(present)]]
    row = df.agg(*exprs).collect()[0]
    qs = _quantiles_by_field(df, [(f, "all", F.col(f)) for f in present], [0.25, 0.75]) if present else {}
    fences = []
    for f in fields:
        if f not in present:
            fences.append(Fence(f, False, None, None, 0, row["__rows"], multiplier))
            continue
        i = present.index(f)
        q1, q3 = qs.get((f, "all", 0.25)), qs.get((f, "all", 0.75))
        fences.append(Fence(f, True, q1, q3, row[f"n_{i}"], row["__rows"] - row[f"n_{i}"], multiplier))
    return fences, row["__rows"]


def outlier_flag_name(field: str) -> str:
    return f"{field}_iqr_outlier_flag"


def add_outlier_flags(df: DataFrame, fences: list[Fence]) -> DataFrame:
    """<field>_iqr_outlier_flag strictly outside the fences (never null), and any_iqr_outlier_flag."""
    flags = {}
    for fence in fences:
        if not fence.exists:
            continue
        if fence.q1 is None:
            flags[outlier_flag_name(fence.field)] = F.lit(False)
        else:
            c = F.col(fence.field)
            flags[outlier_flag_name(fence.field)] = F.coalesce(
                (c < F.lit(fence.lower)) | (c > F.lit(fence.upper)), F.lit(False))
    anyf = F.lit(False)
    for name in flags:
        anyf = anyf | F.col(name)
    return df.withColumns(flags).withColumn("any_iqr_outlier_flag", anyf)


@dataclass
class OutlierStats:
    fences: list[Fence]
    rows: int
    row: Row
    medians: dict


def outlier_stats(flagged: DataFrame, fences: list[Fence], rows: int) -> OutlierStats:
    """Flag counts and rows kept in one aggregate; medians of each field before and after the filter."""
    keep = ~F.col("any_iqr_outlier_flag")
    exprs = [F.count("*").alias("__rows"), F.count_if(keep).alias("__kept"),
             F.count_if(F.col("any_iqr_outlier_flag")).alias("__any")]
    entries = []
    for i, fence in enumerate(fences):
        if not fence.exists:
            continue
        exprs.append(F.count_if(F.col(outlier_flag_name(fence.field))).alias(f"o_{i}"))
        entries += [(fence.field, "before", F.col(fence.field)), (fence.field, "after", F.when(keep, F.col(fence.field)))]
    medians = _quantiles_by_field(flagged, entries, [0.5]) if entries else {}
    return OutlierStats(fences, rows, flagged.agg(*exprs).collect()[0], medians)


def _round2(x):
    return None if x is None else float(round(x, 2))


def iqr_thresholds(stats: OutlierStats, dataset: str, spark) -> DataFrame:
    rows = []
    for i, f in enumerate(stats.fences):
        out = stats.row[f"o_{i}"] if f.exists else 0
        pct = _round2(out / stats.rows * 100.0) if stats.rows else None
        rows.append((dataset, f.field, f.exists, f.q1, f.q3, f.iqr, f.lower, f.upper,
                     f.non_missing, f.missing, out, pct))
    schema = StructType([StructField("dataset", StringType()), StructField("field", StringType()),
                         StructField("field_exists", BooleanType())]
                        + [StructField(c, DoubleType()) for c in ("q1", "q3", "iqr", "lower_bound", "upper_bound")]
                        + [StructField(c, LongType()) for c in ("non_missing_count", "missing_count", "outlier_count")]
                        + [StructField("outlier_percent_of_rows", DoubleType())])
    return rows_frame(spark, rows, schema)


def outlier_flag_summary(flagged: DataFrame, dataset: str, flags=None) -> DataFrame:
    """Rows raised by each IQR flag and the combined flag, with the share of rows (2 places)."""
    flags = flags or [c for c in flagged.columns if c.endswith("_iqr_outlier_flag")]
    stats = flagged.agg(F.count("*").alias("__rows"), *[F.count_if(F.col(f)).alias(f) for f in flags])
    entries = [F.struct(F.lit(f).alias("flag"), F.col(f).cast("bigint").alias("flagged_rows"),
                        round_half_even(percent(F.col(f), F.col("__rows")), 2).alias("flagged_percent_of_rows"))
               for f in flags]
    return stats.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*entries)))


def before_after_medians(stats: OutlierStats, dataset: str, spark) -> DataFrame:
    r = stats.row
    before, after = r["__rows"], r["__kept"]
    rows = []
    for i, f in enumerate(stats.fences):
        mb = stats.medians.get((f.field, "before", 0.5))
        ma = stats.medians.get((f.field, "after", 0.5))
        change = None if mb is None or ma is None else ma - mb
        pct = _round2((before - after) / before * 100.0) if before else None
        rows.append((dataset, f.field, before, after, before - after, pct, mb, ma, change))
    schema = StructType([StructField("dataset", StringType()), StructField("field", StringType())]
                        + [StructField(c, LongType()) for c in ("rows_before", "rows_after", "rows_removed")]
                        + [StructField(c, DoubleType()) for c in ("percent_removed", "median_before",
                                                                   "median_after", "median_change")])
    return rows_frame(spark, rows, schema)
