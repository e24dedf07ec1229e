"""Arithmetic and statistics helpers that follow the tables' null rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den when den > 0, else null."""
    return F.when(den > 0, num / den)


def percent(n: Column, total: Column) -> Column:
    """n / total * 100, null when total is 0 or null."""
    return F.try_divide(n.cast("double"), total.cast("double")) * F.lit(100.0)


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, ties to even."""
    return F.bround(c, places)
