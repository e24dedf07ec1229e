"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space; (?U) makes \s match Unicode spaces in Java regex.
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c.cast("string"), _EDGE_WS, "")


def is_equal_stripped(c: Column | str, value: str) -> Column:
    """True when the stripped value equals ``value`` exactly; false for null."""
    return F.coalesce(strip_ws(c) == F.lit(value), F.lit(False))


def year_month(c: Column | str) -> Column:
    """'YYYY-MM' of a date or timestamp column."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM")
