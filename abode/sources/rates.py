"""The landed weekly mortgage-rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.functions.parse import parse_decimal

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def rates_scan(weekly_rates: DataFrame) -> DataFrame:
    """Typed weekly observations (date, rate_30yr_fixed); unpublished or malformed weeks are dropped."""
    day = F.when(F.col("observation_date").rlike(_ISO_DAY),
                 F.try_to_date("observation_date", "yyyy-MM-dd"))
    return (weekly_rates
            .select(day.alias("date"), parse_decimal("MORTGAGE30US").alias("rate_30yr_fixed"))
            .dropna(subset=["date", "rate_30yr_fixed"]))
