"""Approximate monthly statistics with stated error bounds, for very large groups.

``percentile_approx`` keeps a bounded quantile summary per group whose rank
error is at most 1/accuracy of the group's size, and ``approx_count_distinct``
keeps a fixed-size HyperLogLog++ sketch; both merge partially before the shuffle,
so no group's values are ever held whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error 1/accuracy = 0.01% of n, well inside a 1% allowance.
MEDIAN_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (allowance 5%).
DISTINCT_RSD = 0.01


def approx_monthly_medians(combined: DataFrame, date_col: str = "CloseDate") -> DataFrame:
    return (combined.groupBy(F.date_format(date_col, "yyyy-MM").alias("year_month"))
            .agg(F.count("*").alias("sales_count"),
                 F.percentile_approx("ClosePrice", 0.5, MEDIAN_ACCURACY).cast("double")
                 .alias("approx_median_close_price"),
                 F.percentile_approx("DaysOnMarket", 0.5, MEDIAN_ACCURACY).cast("double")
                 .alias("approx_median_days_on_market")))


def approx_distinct_listings(combined: DataFrame, date_col: str = "ListingContractDate") -> DataFrame:
    return (combined.groupBy(F.date_format(date_col, "yyyy-MM").alias("year_month"))
            .agg(F.count("*").alias("row_count"),
                 F.approx_count_distinct("ListingKey", DISTINCT_RSD).alias("approx_distinct_keys")))
