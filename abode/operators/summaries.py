"""Market summaries at several levels, stacked into one table.

Counts and means of all levels come from one grouping-sets aggregate: Spark's
Expand replicates each row once per grouping set and partial aggregation runs
before the exchange. Medians are exact and come from the grouped-quantile
operator over the same levels, which never holds a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.config import MISSING_LABEL
from abode.operators.quantiles import Median, grouped_metrics, join_by_keys, quantile_columns
from abode.operators.topk import top_n

KEY_COLUMNS = ("year_month", "CountyOrParish", "City", "UnifiedSchoolDistrict")
LEVELS = (
    ("monthly", ("year_month",)),
    ("county", ("CountyOrParish",)),
    ("city", ("CountyOrParish", "City")),
    ("school_district", ("UnifiedSchoolDistrict",)),
)


def sold_metrics():
    return [
        ("sales_count", F.count("ListingKey")),
        ("median_close_price", Median(F.col("ClosePrice"))),
        ("average_close_price", F.avg("ClosePrice")),
        ("median_price_per_sqft", Median(F.col("close_price_per_sqft"))),
        ("median_days_on_market", Median(F.col("DaysOnMarket"))),
        ("average_days_on_market", F.avg("DaysOnMarket")),
        ("median_close_to_list_ratio", Median(F.col("close_to_list_ratio"))),
        ("average_mortgage_rate", F.avg("rate_30yr_fixed")),
        ("pct_sold_above_list", F.count_if(F.col("sold_above_list_flag")) / F.count("*")),
        ("pct_sold_below_list", F.count_if(F.col("sold_below_list_flag")) / F.count("*")),
    ]


def listing_metrics(has_close_price: bool = True):
    metrics = [
        ("listing_count", F.count("ListingKey")),
        ("median_list_price", Median(F.col("ListPrice"))),
        ("average_list_price", F.avg("ListPrice")),
        ("median_list_price_per_sqft", Median(F.col("list_price_per_sqft"))),
        ("median_days_on_market", Median(F.col("DaysOnMarket"))),
        ("average_days_on_market", F.avg("DaysOnMarket")),
        ("average_mortgage_rate", F.avg("rate_30yr_fixed")),
    ]
    if has_close_price:
        metrics.append(("closed_listing_count", F.count("ClosePrice")))
    return metrics


def _gid(level_keys) -> int:
    n = len(KEY_COLUMNS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(KEY_COLUMNS) if k not in level_keys)


def market_summaries(df: DataFrame, metrics, levels=LEVELS) -> DataFrame:
    """Stacked summaries: summary_level, the four keys (null where a level doesn't use one), metrics.

    Null key values become 'Missing' before grouping, so they are told apart from unused keys.
    """
    filled = df.withColumns({k: F.coalesce(F.col(k).cast("string"), F.lit(MISSING_LABEL))
                             if k in df.columns else F.lit(MISSING_LABEL) for k in KEY_COLUMNS})
    sets = [[F.col(k) for k in keys] for _, keys in levels]
    plain = [(name, expr) for name, expr in metrics if not isinstance(expr, Median)]
    medians = [(name, expr.values) for name, expr in metrics if isinstance(expr, Median)]
    grouped = filled.groupingSets(sets, *KEY_COLUMNS).agg(*[e.alias(name) for name, e in plain], F.grouping_id().alias("__gid"))
    level = F.coalesce(*[F.when(F.col("__gid") == _gid(keys), F.lit(name)) for name, keys in levels])
    stacked = grouped.select(level.alias("summary_level"), *KEY_COLUMNS, *[name for name, _ in plain])
    if medians:
        # The same levels as the grouping sets: one copy of each row per level, unused keys null.
        per_level = [F.struct(F.lit(name).alias("summary_level"),
                              *[(F.col(k) if k in keys else F.lit(None).cast("string")).alias(k) for k in KEY_COLUMNS],
                              *[values.cast("double").alias(f"__m{i}") for i, (_, values) in enumerate(medians)])
                     for name, keys in levels]
        expanded = filled.select(F.inline(F.array(*per_level)))
        found = quantile_columns(expanded, ["summary_level", *KEY_COLUMNS],
                                 [(name, F.col(f"__m{i}"), 0.5) for i, (name, _) in enumerate(medians)])
        stacked = join_by_keys(stacked, found, ["summary_level", *KEY_COLUMNS])
    return stacked.select("summary_level", *KEY_COLUMNS, *[name for name, _ in metrics])


def level_table(stacked: DataFrame, level: str) -> DataFrame:
    """One level of the stacked summaries with only the keys it uses, sorted by key."""
    keys = dict(LEVELS)[level]
    metrics = [c for c in stacked.columns if c not in KEY_COLUMNS and c != "summary_level"]
    return (stacked.where(F.col("summary_level") == level)
            .select(*keys, *metrics).orderBy(*keys))


def sold_monthly_market(enriched: DataFrame) -> DataFrame:
    """Per month: sales, median price, median price per square foot, share above list, mean rate."""
    ppsf = F.when(F.col("LivingArea") > 0, F.col("ClosePrice") / F.col("LivingArea"))
    return grouped_metrics(enriched, ["year_month"], [
        ("sales_count", F.count("ListingKey")),
        ("median_close_price", Median(F.col("ClosePrice"))),
        ("median_price_per_sqft", Median(ppsf)),
        ("pct_sold_above_list", F.count_if(F.coalesce(F.col("ClosePrice") > F.col("ListPrice"), F.lit(False)))
         / F.count("*")),
        ("average_mortgage_rate", F.avg("rate_30yr_fixed")),
    ])


def monthly_preview(stacked: DataFrame, dataset: str, count_col: str, price_col: str, n: int = 12) -> DataFrame:
    """The ``n`` earliest months of a stacked summary's monthly level."""
    monthly = stacked.where(F.col("summary_level") == "monthly")
    months = monthly.select("year_month", F.col(count_col).cast("bigint").alias("row_count"),
                            F.col(price_col).alias("median_price"))
    return (top_n(months, n, [F.asc("year_month")], "__n")
            .select(F.lit(dataset).alias("dataset"), "year_month", "row_count", "median_price"))
