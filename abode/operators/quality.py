"""Cleaning: type coercion, twelve quality flags, row removal and column drops.

Which columns are dropped depends on the data (all-null columns over every row,
sparse columns over surviving rows), so cleaning runs one statistics job first:
a single aggregate computes every null count, rule count, flag count and
conversion count at once, and only that one row reaches the Spark driver. All
reports are built from it; the cleaned tables stay lazy projections and filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

from abode.config import (CA_LATITUDE, CA_LONGITUDE, CORE_COLUMNS, DATE_COLUMNS, NUMERIC_COLUMNS,
                          SPARSE_COLUMN_PCT, DatasetSpec)
from abode.functions.parse import to_date, to_number
from abode.functions.local import rows_frame

NUMERIC_FLAGS = ("invalid_close_price_flag", "invalid_living_area_flag", "invalid_days_on_market_flag",
                 "invalid_bedrooms_flag", "invalid_bathrooms_flag")
DATE_ORDER_FLAGS = ("listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag")
GEO_FLAGS = ("missing_coordinates_flag", "zero_coordinates_flag", "positive_longitude_flag",
             "implausible_ca_coordinates_flag")
QUALITY_FLAGS = NUMERIC_FLAGS + DATE_ORDER_FLAGS + GEO_FLAGS


def _false() -> Column:
    return F.lit(False)


def _nz(c: Column) -> Column:
    """A comparison with a missing value is false, never null."""
    return F.coalesce(c, _false())


def flag_expressions(columns) -> dict[str, Column]:
    """The twelve flags over the named columns; an absent input gives false.

    An absent coordinate column makes only ``missing_coordinates_flag`` true.
    """
    have = set(columns)
    c = F.col

    def cmp(name, fn):
        return _nz(fn(c(name))) if name in have else _false()

    def pair(a, b, fn):
        return _nz(fn(c(a), c(b))) if a in have and b in have else _false()

    flags = {
        "invalid_close_price_flag": cmp("ClosePrice", lambda x: x <= 0),
        "invalid_living_area_flag": cmp("LivingArea", lambda x: x <= 0),
        "invalid_days_on_market_flag": cmp("DaysOnMarket", lambda x: x < 0),
        "invalid_bedrooms_flag": cmp("BedroomsTotal", lambda x: x < 0),
        "invalid_bathrooms_flag": cmp("BathroomsTotalInteger", lambda x: x < 0),
        "listing_after_close_flag": pair("ListingContractDate", "CloseDate", lambda a, b: a > b),
        "purchase_after_close_flag": pair("PurchaseContractDate", "CloseDate", lambda a, b: a > b),
        "negative_timeline_flag": pair("PurchaseContractDate", "ListingContractDate", lambda a, b: a < b),
    }
    if "Latitude" in have and "Longitude" in have:
        lat, lon = c("Latitude"), c("Longitude")
        both = lat.isNotNull() & lon.isNotNull()
        flags["missing_coordinates_flag"] = ~both
        flags["zero_coordinates_flag"] = _nz(lat == 0) | _nz(lon == 0)
        flags["positive_longitude_flag"] = _nz(lon > 0)
        flags["implausible_ca_coordinates_flag"] = both & (
            (lat < CA_LATITUDE[0]) | (lat > CA_LATITUDE[1])
            | (lon < CA_LONGITUDE[0]) | (lon > CA_LONGITUDE[1]))
    else:
        flags["missing_coordinates_flag"] = F.lit(True)
        flags["zero_coordinates_flag"] = _false()
        flags["positive_longitude_flag"] = _false()
        flags["implausible_ca_coordinates_flag"] = _false()
    return {k: flags[k] for k in QUALITY_FLAGS}


def coerce_types(df: DataFrame) -> DataFrame:
    """Parse the date and numeric core columns in place; absent columns are skipped."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        if name in DATE_COLUMNS:
            out.append(to_date(name, types[name]).alias(name))
        elif name in NUMERIC_COLUMNS:
            out.append(to_number(name, types[name]).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def add_quality_flags(df: DataFrame) -> DataFrame:
    """Append the twelve never-null quality flags."""
    return df.withColumns(flag_expressions(df.columns))


def removal_rule_expressions(spec: DatasetSpec, columns) -> dict[str, Column]:
    """Each removal rule is true when its flag is true or its date is null (or absent)."""
    have = set(columns)
    rules = {}
    for name, source in spec.removal_rules:
        if source.startswith("null:"):
            col = source[5:]
            rules[name] = F.col(col).isNull() if col in have else F.lit(True)
        else:
            rules[name] = F.col(source)
    return rules


def any_rule(rules: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a | b, rules.values(), _false())


@dataclass
class CleaningResult:
    """Flagged, starter and final tables of one dataset, and the statistics behind every report."""

    spec: DatasetSpec
    source: DataFrame
    flagged: DataFrame
    removed: Column
    stats: dict
    empty_columns: list[str]
    sparse_columns: list[str]

    @property
    def starter(self) -> DataFrame:
        """All rows, flags added, all-null non-core columns dropped."""
        return self.flagged.drop(*self.empty_columns)

    @property
    def final(self) -> DataFrame:
        """Rows matching no removal rule, sparse non-core columns dropped as well."""
        return self.flagged.where(~self.removed).drop(*self.empty_columns, *self.sparse_columns)

    @property
    def rows(self) -> int:
        return self.stats["__rows"]

    @property
    def kept_rows(self) -> int:
        return self.stats["__kept"]


def _combine_groups(kept: dict | None, removed: dict | None, source_cols, n_rules: int) -> dict:
    """Statistics over all rows and over kept rows from the two removal groups."""
    kept, removed = kept or {}, removed or {}

    def total(key):
        return (kept.get(key) or 0) + (removed.get(key) or 0)

    out = {"__rows": total("__n"), "__kept": kept.get("__n") or 0, "__removed": removed.get("__n") or 0}
    for i, c in enumerate(source_cols):
        out[f"nn_{i}"] = total(f"nn_{i}")
        out[f"nk_{i}"] = kept.get(f"nn_{i}") or 0
        if f"raw_{i}" in kept or f"raw_{i}" in removed:
            out[f"raw_{i}"] = total(f"raw_{i}")
        if c in DATE_COLUMNS:
            mins = [d[f"min_{i}"] for d in (kept, removed) if d.get(f"min_{i}") is not None]
            maxs = [d[f"max_{i}"] for d in (kept, removed) if d.get(f"max_{i}") is not None]
            out[f"min_{i}"] = min(mins) if mins else None
            out[f"max_{i}"] = max(maxs) if maxs else None
    for j in range(n_rules):
        out[f"rule_{j}"] = total(f"rule_{j}")
    for k in range(len(QUALITY_FLAGS)):
        out[f"fs_{k}"] = total(f"f_{k}")
        out[f"ff_{k}"] = kept.get(f"f_{k}") or 0
    return out


def clean_dataset(enriched: DataFrame, spec: DatasetSpec) -> CleaningResult:
    """Coerce, flag and decide the column drops with one aggregate over the input."""
    source_cols = enriched.columns
    flagged = add_quality_flags(coerce_types(enriched))
    rules = removal_rule_expressions(spec, flagged.columns)
    removed = any_rule(rules)
    keep = ~removed

    raw = {c: f"__raw_{i}" for i, c in enumerate(source_cols)}
    with_raw = enriched.select(
        "*", *[F.col(c).alias(raw[c]) for c in source_cols if c in DATE_COLUMNS or c in NUMERIC_COLUMNS])
    stats_input = add_quality_flags(coerce_types(with_raw))
    # One aggregate grouped by the removal decision: two output rows, and each count
    # below is taken once instead of once over all rows and once over kept rows.
    exprs = [F.count("*").alias("__n")]
    for i, c in enumerate(source_cols):
        exprs.append(F.count(F.col(c)).alias(f"nn_{i}"))
        if c in DATE_COLUMNS or c in NUMERIC_COLUMNS:
            exprs.append(F.count(F.col(raw[c])).alias(f"raw_{i}"))
        if c in DATE_COLUMNS:
            exprs.append(F.min(c).alias(f"min_{i}"))
            exprs.append(F.max(c).alias(f"max_{i}"))
    for j, (name, expr) in enumerate(rules.items()):
        exprs.append(F.count_if(expr).alias(f"rule_{j}"))
    for k, flag in enumerate(QUALITY_FLAGS):
        exprs.append(F.count_if(F.col(flag)).alias(f"f_{k}"))
    groups = {bool(r["__removed_row"]): r.asDict()
              for r in stats_input.groupBy(removed.alias("__removed_row")).agg(*exprs).collect()}
    stats = _combine_groups(groups.get(False), groups.get(True), source_cols, len(rules))

    n, kept = stats["__rows"], stats["__kept"]
    empty = [c for i, c in enumerate(source_cols) if c not in CORE_COLUMNS and stats[f"nn_{i}"] == 0]
    sparse = []
    for i, c in enumerate(source_cols):
        if c in CORE_COLUMNS or c in empty or c.endswith("_flag") or kept == 0:
            continue
        if (kept - stats[f"nk_{i}"]) / kept * 100.0 > SPARSE_COLUMN_PCT:
            sparse.append(c)
    return CleaningResult(spec, enriched, flagged, removed, stats, empty, sparse)


# Reports built from the statistics row. Each is small: one row per column, rule or flag.

def _pct(n, total):
    return None if not total else n / total * 100.0


def _frame(spark: SparkSession, rows, schema: StructType) -> DataFrame:
    return rows_frame(spark, rows, schema)


NULL_PROFILE_SCHEMA = StructType([
    StructField("dataset", StringType()), StructField("column", StringType()),
    StructField("missing_count", LongType()), StructField("missing_pct", DoubleType()),
    StructField("dtype", StringType())])


def cleaning_null_profiles(result: CleaningResult) -> tuple[DataFrame, DataFrame]:
    """Null profile of the input table, and of the final cleaned table."""
    spark = result.source.sparkSession
    s, name = result.stats, result.spec.name
    types = {f.name: f.dataType.simpleString() for f in result.flagged.schema.fields}
    src_types = {f.name: f.dataType.simpleString() for f in result.source.schema.fields}
    before, after = [], []
    for i, c in enumerate(result.source.columns):
        raw_count = s[f"raw_{i}"] if (c in DATE_COLUMNS or c in NUMERIC_COLUMNS) else s[f"nn_{i}"]
        miss = s["__rows"] - raw_count
        before.append((name, c, miss, _pct(miss, s["__rows"]), src_types[c]))
        if c not in result.empty_columns and c not in result.sparse_columns:
            miss_k = s["__kept"] - s[f"nk_{i}"]
            after.append((name, c, miss_k, _pct(miss_k, s["__kept"]), types[c]))
    for flag in QUALITY_FLAGS:
        after.append((name, flag, 0, _pct(0, s["__kept"]), "boolean"))
    return _frame(spark, before, NULL_PROFILE_SCHEMA), _frame(spark, after, NULL_PROFILE_SCHEMA)


def date_conversion_report(result: CleaningResult) -> DataFrame:
    spark = result.source.sparkSession
    s, name, cols = result.stats, result.spec.name, result.source.columns
    rows = []
    for c in DATE_COLUMNS:
        if c in cols:
            i = cols.index(c)
            rows.append((name, c, True, s[f"raw_{i}"], s["__rows"] - s[f"nn_{i}"], s[f"min_{i}"], s[f"max_{i}"]))
        else:
            rows.append((name, c, False, 0, None, None, None))
    schema = StructType([
        StructField("dataset", StringType()), StructField("column", StringType()),
        StructField("exists", BooleanType()), StructField("non_null_before", LongType()),
        StructField("invalid_or_missing_after_parse", LongType()),
        StructField("min_date", DateType()), StructField("max_date", DateType())])
    return _frame(spark, rows, schema)


def numeric_conversion_report(result: CleaningResult) -> DataFrame:
    spark = result.source.sparkSession
    s, name, cols = result.stats, result.spec.name, result.source.columns
    rows = []
    for c in NUMERIC_COLUMNS:
        if c in cols:
            i = cols.index(c)
            rows.append((name, c, True, s[f"raw_{i}"], s[f"nn_{i}"], s["__rows"] - s[f"nn_{i}"], "double"))
        else:
            rows.append((name, c, False, 0, 0, 0, None))
    schema = StructType([
        StructField("dataset", StringType()), StructField("column", StringType()),
        StructField("exists", BooleanType()), StructField("non_null_before", LongType()),
        StructField("non_null_after", LongType()), StructField("missing_after_parse", LongType()),
        StructField("dtype_after", StringType())])
    return _frame(spark, rows, schema)


def flag_summary(result: CleaningResult) -> DataFrame:
    """Flag counts and shares on all flagged rows ('starter') and surviving rows ('final')."""
    spark = result.source.sparkSession
    s, name = result.stats, result.spec.name
    rows = []
    for stage, prefix, total in (("starter", "fs", s["__rows"]), ("final", "ff", s["__kept"])):
        for k, flag in enumerate(QUALITY_FLAGS):
            rows.append((name, stage, flag, s[f"{prefix}_{k}"], _pct(s[f"{prefix}_{k}"], total)))
    schema = StructType([
        StructField("dataset", StringType()), StructField("stage", StringType()),
        StructField("flag", StringType()), StructField("flagged_rows", LongType()),
        StructField("flagged_pct", DoubleType())])
    return _frame(spark, rows, schema)


def geo_flag_report(result: CleaningResult) -> DataFrame:
    """The four geographic flags on the final cleaned table."""
    spark = result.source.sparkSession
    s, name = result.stats, result.spec.name
    rows = [(name, f, s[f"ff_{QUALITY_FLAGS.index(f)}"], _pct(s[f"ff_{QUALITY_FLAGS.index(f)}"], s["__kept"]))
            for f in GEO_FLAGS]
    schema = StructType([
        StructField("dataset", StringType()), StructField("flag", StringType()),
        StructField("flagged_rows", LongType()), StructField("flagged_pct", DoubleType())])
    return _frame(spark, rows, schema)


def column_drop_report(result: CleaningResult) -> DataFrame:
    spark = result.source.sparkSession
    s, name, cols = result.stats, result.spec.name, result.source.columns
    rows = [(name, c, "empty", _pct(s["__rows"] - s[f"nn_{cols.index(c)}"], s["__rows"]))
            for c in result.empty_columns]
    rows += [(name, c, "sparse", _pct(s["__kept"] - s[f"nk_{cols.index(c)}"], s["__kept"]))
             for c in result.sparse_columns]
    schema = StructType([
        StructField("dataset", StringType()), StructField("column", StringType()),
        StructField("stage", StringType()), StructField("missing_pct", DoubleType())])
    return _frame(spark, rows, schema)


def cleaning_rule_report(result: CleaningResult) -> DataFrame:
    spark = result.source.sparkSession
    s, name, cols = result.stats, result.spec.name, result.source.columns
    rows = [(name, "total_unique_rows_removed", s["__removed"], None)]
    rows += [(name, rule, s[f"rule_{j}"], None) for j, (rule, _) in enumerate(result.spec.removal_rules)]
    rows += [(name, f"dropped_column: {c}", None, _pct(s["__kept"] - s[f"nk_{cols.index(c)}"], s["__kept"]))
             for c in result.sparse_columns]
    schema = StructType([
        StructField("dataset", StringType()), StructField("rule", StringType()),
        StructField("rows_matching_rule", LongType()), StructField("missing_pct", DoubleType())])
    return _frame(spark, rows, schema)


def cleaning_row_summary(result: CleaningResult) -> DataFrame:
    spark = result.source.sparkSession
    s, name = result.stats, result.spec.name
    n_cols = len(result.source.columns)
    after_flags = n_cols - len(result.empty_columns) + len(QUALITY_FLAGS)
    row = (name, s["__rows"], n_cols, s["__rows"], after_flags, s["__kept"],
           after_flags - len(result.sparse_columns), sorted(result.empty_columns),
           sorted(result.sparse_columns))
    schema = StructType([
        StructField("dataset", StringType()), StructField("rows_before", LongType()),
        StructField("columns_before", IntegerType()), StructField("rows_after_flags", LongType()),
        StructField("columns_after_flags", IntegerType()), StructField("rows_after_removal", LongType()),
        StructField("columns_after_removal", IntegerType()),
        StructField("empty_columns_dropped", ArrayType(StringType())),
        StructField("sparse_columns_dropped", ArrayType(StringType()))])
    return _frame(spark, [row], schema)
