"""Monthly mortgage rates and the many-to-one join that puts one on every fact row.

The monthly table has one row per calendar month, so it is broadcast (after a
size check) and the fact rows are never shuffled. The join's preconditions are
checked from a per-month count of the fact table, which reads only the key date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.config import BROADCAST_ROW_LIMIT, DatasetSpec
from abode.functions.text import year_month
from abode.operators.quantiles import join_by_keys

RATE_COLUMNS = ("rate_30yr_fixed", "weekly_observation_count", "first_weekly_observation",
                "last_weekly_observation")


MONTHLY_SCHEMA = ("year_month string, rate_30yr_fixed double, weekly_observation_count bigint, "
                  "first_weekly_observation timestamp_ntz, last_weekly_observation timestamp_ntz")


class RateJoinError(RuntimeError):
    """Raised when the monthly rate join's preconditions fail."""


def monthly_rates(weekly: DataFrame) -> DataFrame:
    """Mean weekly rate per calendar month, with the week count and first and last week."""
    return (weekly.groupBy(year_month("date").alias("year_month"))
            .agg(F.avg("rate_30yr_fixed").alias("rate_30yr_fixed"),
                 F.count("*").alias("weekly_observation_count"),
                 F.min("date").cast("timestamp_ntz").alias("first_weekly_observation"),
                 F.max("date").cast("timestamp_ntz").alias("last_weekly_observation")))


def with_fact_month(fact: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add 'YYYY-MM' of the dataset's key date; the date column is unchanged."""
    return fact.withColumn("year_month", year_month(spec.date_column))


def fact_month_counts(fact: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Rows per key month of the fact table (a null month counts null key dates)."""
    return fact.groupBy(year_month(spec.date_column).alias("year_month")).agg(F.count("*").alias("row_count"))


def months_without_rate(month_counts: DataFrame, monthly: DataFrame, dataset: str) -> DataFrame:
    """Per non-null fact month: its rows and whether a monthly rate exists."""
    months = monthly.select("year_month", F.lit(True).alias("has_rate")).distinct()
    return (month_counts.where(F.col("year_month").isNotNull())
            .join(months, "year_month", "left")
            .select(F.lit(dataset).alias("dataset"), "year_month", F.col("row_count").cast("bigint"),
                    F.coalesce("has_rate", F.lit(False)).alias("has_rate")))


def rate_join_violations(month_counts: DataFrame, monthly: DataFrame, dataset: str) -> DataFrame:
    """Three checks: null key dates, repeated rate months, and rows whose month has no rate."""
    rate_months = monthly.groupBy("year_month").agg(F.count("*").alias("n"))
    dup = rate_months.agg(F.count_if(F.col("n") > 1).alias("v")).select(
        F.lit("duplicate_rate_month").alias("check"), "v")
    joined = month_counts.join(rate_months.select("year_month", F.lit(True).alias("has")), "year_month", "left")
    facts = joined.agg(
        F.coalesce(F.sum(F.when(F.col("year_month").isNull(), F.col("row_count"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("year_month").isNotNull() & F.col("has").isNull(), F.col("row_count"))),
                   F.lit(0)).alias("norate"))
    checks = facts.select(F.inline(F.array(
        F.struct(F.lit("null_key_date").alias("check"), F.col("nulls").alias("v")),
        F.struct(F.lit("row_without_rate").alias("check"), F.col("norate").alias("v")))))
    return (checks.unionByName(dup)
            .select(F.lit(dataset).alias("dataset"), "check", F.col("v").cast("bigint").alias("violations"))
            .withColumn("passed", F.col("violations") == 0))


def check_rate_join(month_counts: DataFrame, monthly: DataFrame, spec: DatasetSpec) -> int:
    """Fail on a null key date, a repeated rate month, or months without a rate (named).

    Both sides are small (one row per month); returns the monthly table's row count.
    """
    facts = month_counts.collect()
    rate_months = [r.year_month for r in monthly.select("year_month").collect()]
    nulls = sum(r.row_count for r in facts if r.year_month is None)
    if nulls:
        raise RateJoinError(f"{spec.name}: {nulls} rows have a null {spec.date_column}")
    if len(rate_months) != len(set(rate_months)):
        raise RateJoinError(f"{spec.name}: the monthly rate table repeats a month")
    have = set(rate_months)
    missing = sorted((r.year_month, r.row_count) for r in facts if r.year_month is not None
                     and r.year_month not in have)
    if missing:
        rows = sum(n for _, n in missing)
        raise RateJoinError(f"{spec.name}: {rows} rows get no rate; months: "
                            + ", ".join(m for m, _ in missing))
    return len(rate_months)


def _lookup_side(monthly: DataFrame, n: int | None = None) -> DataFrame:
    """Broadcast the monthly table when its (checked) row count is small; else a shuffle join."""
    if n is None:
        n = monthly.limit(BROADCAST_ROW_LIMIT + 1).count()
    return F.broadcast(monthly) if n <= BROADCAST_ROW_LIMIT else monthly


def enrich_with_rates(fact: DataFrame, monthly: DataFrame, spec: DatasetSpec, check: bool = True) -> DataFrame:
    """Left join of the calendar month's rate onto every fact row; input columns unchanged."""
    n = None
    if check:
        n = check_rate_join(fact_month_counts(fact, spec), monthly, spec)
    keyed = with_fact_month(fact, spec)
    joined = keyed.join(_lookup_side(monthly, n), "year_month", "left")
    return joined.select(*fact.columns, "year_month", *RATE_COLUMNS)


def rates_in_use(monthly: DataFrame, fact_months: DataFrame) -> DataFrame:
    """Monthly rates whose month occurs in any fact table (``fact_months`` has year_month)."""
    return monthly.join(fact_months.select("year_month").distinct(), "year_month", "left_semi")


def rate_join_summary(source: DataFrame, enriched: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Shapes before and after the join, key column, month range and rate statistics."""
    before = source.agg(F.count("*").cast("bigint").alias("source_rows")).withColumn("dataset", F.lit(spec.name))
    after = enriched.agg(
        F.count("*").cast("bigint").alias("enriched_rows"),
        F.min("year_month").alias("min_year_month"),
        F.max("year_month").alias("max_year_month"),
        F.count_if(F.col("rate_30yr_fixed").isNull()).cast("bigint").alias("missing_rate_count"),
        F.min("rate_30yr_fixed").alias("min_rate_30yr_fixed"),
        F.max("rate_30yr_fixed").alias("max_rate_30yr_fixed"),
        F.avg("rate_30yr_fixed").alias("mean_rate_30yr_fixed"),
    ).withColumn("dataset", F.lit(spec.name))
    # Each side is one aggregate row for the dataset.
    return join_by_keys(before, after, ["dataset"]).select(
        "dataset", "source_rows", "enriched_rows",
        F.lit(len(source.columns)).cast("int").alias("source_columns"),
        F.lit(len(enriched.columns)).cast("int").alias("enriched_columns"),
        F.lit(spec.date_column).alias("merge_date_column"),
        "min_year_month", "max_year_month", "missing_rate_count",
        "min_rate_30yr_fixed", "max_rate_30yr_fixed", "mean_rate_30yr_fixed",
    )
