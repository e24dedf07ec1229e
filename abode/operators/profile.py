"""Profile reports over the combined tables: nulls, distributions, outliers and market checks.

Each report is one or two aggregates. Reports that need table-wide statistics
first (bin edges, fences) collect one small row of them and compare every value
with literals in the second pass. Exact quantiles come from the grouped-quantile
operator keyed by field (or county), so no task holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from abode.config import EXTREME_IQR_MULTIPLIER, IQR_MULTIPLIER, MARKET_ANALYSIS_FIELDS, PROFILE_FIELDS
from abode.functions.stats import percent
from abode.functions.local import rows_frame
from abode.operators.quantiles import Median, group_quantiles, grouped_metrics, join_by_keys
from abode.operators.topk import top_n

SUMMARY_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
HISTOGRAM_BINS = 50


def null_profile(df: DataFrame, dataset: str) -> DataFrame:
    """Missing count and percent for every column, with its Spark type name."""
    cols = df.columns
    stats = df.agg(F.count("*").alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = [F.struct(F.lit(c).alias("column"),
                        (F.col("__rows") - F.col(f"c{i}")).cast("bigint").alias("missing_count"),
                        percent(F.col("__rows") - F.col(f"c{i}"), F.col("__rows")).alias("missing_pct"),
                        F.lit(types[c]).alias("dtype"))
               for i, c in enumerate(cols)]
    return stats.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*entries)))


def high_missing_report(profile: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Columns whose null share is strictly above ``threshold`` percent."""
    return profile.where(F.col("missing_pct") > threshold)


def _plain_stats(fields) -> list[F.Column]:
    """The row count and each field's non-null count, range and mean."""
    return [F.count("*").alias("__rows"), *(
        stat(f).alias(f"{name}{i}") for i, f in enumerate(fields)
        for name, stat in (("n", F.count), ("lo", F.min), ("hi", F.max), ("mean", F.avg)))]


def field_ranges(df: DataFrame, fields=PROFILE_FIELDS) -> dict:
    """Count, missing, min, max and mean of each present field."""
    present = [f for f in fields if f in df.columns]
    row = df.agg(*_plain_stats(present)).collect()[0]
    return {f: {"n": row[f"n{i}"], "missing": row["__rows"] - row[f"n{i}"], "min": row[f"lo{i}"], "max": row[f"hi{i}"],
                "mean": row[f"mean{i}"], "q": {}} for i, f in enumerate(present)}


def field_stats(df: DataFrame, fields=PROFILE_FIELDS) -> dict:
    """The ranges of each present field and its summary quantiles."""
    out = field_ranges(df, fields)
    for r in group_quantiles(_values_long(df, out), ["field"], "v", SUMMARY_QUANTILES).collect():
        out[r["field"]]["q"][r["q"]] = r["quantile"]
    return out


SUMMARY_COLUMNS = (("median", 0.5), ("p01", 0.01), ("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75),
                   ("p95", 0.95), ("p99", 0.99))


def numeric_summary(df: DataFrame, dataset: str, fields=PROFILE_FIELDS) -> DataFrame:
    """Counts, range, mean, median and percentiles of each field with a value."""
    present = [f for f in fields if f in df.columns]
    entries = [F.struct(F.lit(f).alias("field"), F.col(f"n{i}").cast("bigint").alias("non_null_count"),
                        (F.col("__rows") - F.col(f"n{i}")).cast("bigint").alias("missing_count"),
                        F.col(f"lo{i}").cast("double").alias("min"), F.col(f"hi{i}").cast("double").alias("max"),
                        F.col(f"mean{i}").alias("mean"))
               for i, f in enumerate(present)]
    per_field = df.agg(*_plain_stats(present)).select(F.lit(dataset).alias("dataset"), F.inline(F.array(*entries)))
    found = group_quantiles(_values_long(df, present), ["field"], "v", [q for _, q in SUMMARY_COLUMNS])
    wide = found.groupBy("field").agg(*[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(name)
                                        for name, q in SUMMARY_COLUMNS])
    return join_by_keys(per_field, wide, ["field"]).where(F.col("non_null_count") > 0)


def _values_long(df: DataFrame, fields) -> DataFrame:
    """(field, v) rows for the non-null values of each field."""
    entries = [F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("v")) for f in fields]
    return df.select(F.inline(F.array(*entries))).where(F.col("v").isNotNull())


def extreme_outlier_report(df: DataFrame, dataset: str, fields=PROFILE_FIELDS, stats: dict | None = None,
                           multiplier: float = EXTREME_IQR_MULTIPLIER) -> DataFrame:
    """Values beyond ``multiplier`` IQRs of the quartiles, per field with a value."""
    stats = stats if stats is not None else field_stats(df, fields)
    entries, counts = [], []
    for i, (f, s) in enumerate(stats.items()):
        if s["n"] == 0:
            continue
        q1, q3 = float(s["q"][0.25]), float(s["q"][0.75])
        lower, upper = q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
        counts += [F.count_if(F.col(f) < lower).alias(f"low{i}"), F.count_if(F.col(f) > upper).alias(f"high{i}")]
        n, outside = F.lit(int(s["n"])).cast("bigint"), F.col(f"low{i}") + F.col(f"high{i}")
        values = {"non_null_count": n, "q1": F.lit(q1), "q3": F.lit(q3), "iqr": F.lit(q3 - q1), "extreme_lower_bound": F.lit(lower),
                  "extreme_upper_bound": F.lit(upper), "low_extreme_outlier_count": F.col(f"low{i}"),
                  "high_extreme_outlier_count": F.col(f"high{i}"), "total_extreme_outlier_count": outside,
                  "extreme_outlier_pct": percent(outside, n), "min_value": F.lit(float(s["min"])), "max_value": F.lit(float(s["max"]))}
        entries.append(F.struct(F.lit(f).alias("field"), *(v.alias(name) for name, v in values.items())))
    if not entries:
        return _empty_extreme(df, dataset)
    return df.agg(*counts).select(F.lit(dataset).alias("dataset"), F.inline(F.array(*entries)))


def _empty_extreme(df, dataset):
    schema = StructType([StructField("dataset", StringType()), StructField("field", StringType()),
                         StructField("non_null_count", LongType())]
                        + [StructField(c, DoubleType()) for c in ("q1", "q3", "iqr", "extreme_lower_bound",
                                                                   "extreme_upper_bound")]
                        + [StructField(c, LongType()) for c in ("low_extreme_outlier_count",
                                                                 "high_extreme_outlier_count",
                                                                 "total_extreme_outlier_count")]
                        + [StructField(c, DoubleType()) for c in ("extreme_outlier_pct", "min_value", "max_value")])
    return rows_frame(df.sparkSession, [], schema)


def histogram_bins(df: DataFrame, dataset: str, fields=PROFILE_FIELDS, stats: dict | None = None,
                   bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bin counts from min to max (a constant field spans value +/- 0.5), empty bins included."""
    stats = stats if stats is not None else field_ranges(df, fields)
    edges, values = [], []
    for f, s in stats.items():
        if s["n"] == 0:
            continue
        lo, hi = float(s["min"]), float(s["max"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / bins
        edges.append((f, lo, width))
        at = F.least(F.floor((F.col(f) - lo) / width) + 1, F.lit(bins)).cast("int")
        values.append(F.struct(F.lit(f).alias("field"), F.when(F.col(f).isNotNull(), at).alias("bin")))
    if not edges:
        return rows_frame(df.sparkSession, [], "dataset string, field string, bin int, bin_start double, "
                                               "bin_end double, count bigint")
    binned = df.select(F.inline(F.array(*values))).where("bin is not null").groupBy("field", "bin").agg(F.count("*").alias("count"))
    spine = rows_frame(df.sparkSession, edges, "field string, lo double, w double").select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(binned, ["field", "bin"], "left")
            .select(F.lit(dataset).alias("dataset"), "field", F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def boxplot_stats(df: DataFrame, dataset: str, fields=PROFILE_FIELDS, stats: dict | None = None,
                  multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Quartiles, whiskers at the furthest values within the fences, and flier counts."""
    stats = stats if stats is not None else field_stats(df, fields)
    entries, found = [], []
    for i, (f, s) in enumerate(stats.items()):
        if s["n"] == 0:
            continue
        q1, middle, q3 = (float(s["q"][q]) for q in (0.25, 0.5, 0.75))
        lower, upper, v = q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1), F.col(f).cast("double")
        parts = {"whisker_low": F.min(F.when(v >= lower, v)), "whisker_high": F.max(F.when(v <= upper, v)),
                 "flier_low_count": F.count_if(v < lower), "flier_high_count": F.count_if(v > upper)}
        found += [expr.alias(f"{name}{i}") for name, expr in parts.items()]
        entries.append(F.struct(F.lit(f).alias("field"), F.lit(q1).alias("q1"), F.lit(middle).alias("median"), F.lit(q3).alias("q3"),
                                F.lit(q3 - q1).alias("iqr"), *(F.col(f"{name}{i}").alias(name) for name in parts)))
    if not entries:
        return rows_frame(df.sparkSession, [], "dataset string, field string, q1 double, median double, q3 double, "
                                               "iqr double, whisker_low double, whisker_high double, "
                                               "flier_low_count bigint, flier_high_count bigint")
    return df.agg(*found).select(F.lit(dataset).alias("dataset"), F.inline(F.array(*entries)))


def dom_distribution(sold: DataFrame) -> DataFrame:
    """One row: count and distribution of non-null DaysOnMarket."""
    d = F.col("DaysOnMarket")
    qs = (("p25", 0.25), ("median", 0.5), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99))
    plain = sold.agg(F.count(d).alias("valid_days_on_market_rows"), F.min(d).cast("double").alias("min"),
                     F.avg(d).alias("mean"), F.max(d).cast("double").alias("max")).withColumn("field", F.lit("DaysOnMarket"))
    found = group_quantiles(_values_long(sold, ["DaysOnMarket"]), ["field"], "v", [q for _, q in qs])
    wide = found.groupBy("field").agg(*[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(n) for n, q in qs])
    return join_by_keys(plain, wide, ["field"]).select(
        "valid_days_on_market_rows", "min", "p25", "median", "mean", "p75", "p95", "p99", "max")


def _strict(a, op, b):
    return F.coalesce(op(F.col(a), F.col(b)), F.lit(False))


def date_consistency_report(sold: DataFrame) -> DataFrame:
    """One row: out-of-order listing, purchase-contract and close dates."""
    lac = _strict("ListingContractDate", lambda a, b: a > b, "CloseDate")
    pac = _strict("PurchaseContractDate", lambda a, b: a > b, "CloseDate")
    pbl = _strict("PurchaseContractDate", lambda a, b: a < b, "ListingContractDate")
    return sold.agg(F.count_if(lac).alias("listing_after_close_count"),
                    F.count_if(pac).alias("purchase_after_close_count"),
                    F.count_if(pbl).alias("purchase_before_listing_count"),
                    F.count_if(lac | pac | pbl).alias("rows_with_any_date_issue"))


def sale_to_list_report(sold: DataFrame) -> DataFrame:
    """One row: among comparable prices, counts and percents above, below and at list."""
    cp, lp = F.col("ClosePrice"), F.col("ListPrice")
    valid = F.coalesce(cp.isNotNull() & lp.isNotNull() & (lp > 0), F.lit(False))
    s = sold.agg(F.count_if(valid).alias("n"), F.count_if(valid & (cp > lp)).alias("above"),
                 F.count_if(valid & (cp < lp)).alias("below"), F.count_if(valid & (cp == lp)).alias("at"))
    return s.select(F.col("n").alias("valid_price_comparison_rows"),
                    F.col("above").alias("sold_above_list_count"), percent(F.col("above"), F.col("n")).alias("sold_above_list_pct"),
                    F.col("below").alias("sold_below_list_count"), percent(F.col("below"), F.col("n")).alias("sold_below_list_pct"),
                    F.col("at").alias("sold_at_list_count"), percent(F.col("at"), F.col("n")).alias("sold_at_list_pct"))


def county_price_report(sold: DataFrame) -> DataFrame:
    """Per exact county: sales, exact median and mean close price (null county or price dropped)."""
    return grouped_metrics(sold.dropna(subset=["CountyOrParish", "ClosePrice"]), ["CountyOrParish"], [
        ("sold_count", F.count("*")), ("median_close_price", Median(F.col("ClosePrice"))),
        ("average_close_price", F.avg("ClosePrice"))])


def top_counties(sold: DataFrame, min_sales: int = 100, n: int = 10) -> DataFrame:
    """The ``n`` counties with the highest median price among those with at least ``min_sales``."""
    report = county_price_report(sold).where(F.col("sold_count") >= min_sales)
    return (top_n(report, n, [F.desc("median_close_price"), F.asc("CountyOrParish")])
            .select("rank", "CountyOrParish", "sold_count", "median_close_price", "average_close_price"))


def field_groups(df: DataFrame, dataset: str) -> DataFrame:
    """Tag every column as 'market_analysis' or 'metadata_or_support' (from the schema alone)."""
    rows = [(dataset, c, "market_analysis" if c in MARKET_ANALYSIS_FIELDS else "metadata_or_support")
            for c in df.columns]
    return rows_frame(df.sparkSession, rows, "dataset string, column string, field_group string")


def field_group_counts(groups: DataFrame) -> DataFrame:
    return groups.groupBy("dataset", "field_group").agg(F.count("*").alias("column_count"))


def headline_metrics(combined: DataFrame, dataset: str, share: DataFrame, with_price: bool) -> DataFrame:
    """Shape, Residential share of raw rows and (sold) median and mean close price."""
    res = (share.where(F.col("PropertyType") == "Residential").agg(F.max("share_pct").alias("residential_share_pct"))
           .withColumn("dataset", F.lit(dataset)))
    tagged = combined.withColumn("dataset", F.lit(dataset))
    if with_price:
        shape = grouped_metrics(tagged, ["dataset"], [
            ("row_count", F.count("*")), ("median_close_price", Median(F.col("ClosePrice"))),
            ("mean_close_price", F.avg("ClosePrice"))])
    else:
        shape = tagged.groupBy("dataset").agg(F.count("*").alias("row_count"),
                                              F.lit(None).cast("double").alias("median_close_price"),
                                              F.lit(None).cast("double").alias("mean_close_price"))
    # One row per dataset on both sides, even for an empty table.
    shape = join_by_keys(res.select("dataset"), shape, ["dataset"])
    return join_by_keys(shape, res, ["dataset"]).select(
        "dataset", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(len(combined.columns)).cast(IntegerType()).alias("column_count"),
        "residential_share_pct", "median_close_price", "mean_close_price")


def metrics_long(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack one-row reports as (report, metric, value) rows with values as doubles."""
    out = None
    for name, df in reports.items():
        cols = df.columns
        long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
            [], cols, "metric", "value").select(F.lit(name).alias("report"), "metric", "value")
        out = long if out is None else out.unionByName(long)
    return out
