"""Null-safe parsing of numbers and dates from text.

Spark's ``try_cast`` is too lenient for these inputs (it reads 'NaN', '1d' and
'2024' as values), so every parse is guarded by a regular expression first and
anything that does not match becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

from abode.functions.text import strip_ws

# Optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The same with an optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An ISO date, optionally followed by a time.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"
# A feed date: an ISO date alone, or followed by 'T', a time and an optional 'Z'.
FEED_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?Z?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded_double(c: Column | str, pattern: str) -> Column:
    s = strip_ws(_col(c))
    return F.when(s.rlike(pattern), s.try_cast("double"))


def parse_decimal(c: Column | str) -> Column:
    """Plain decimal literal after trimming white space, else null."""
    return _guarded_double(c, DECIMAL_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Decimal or exponent literal after trimming white space, else null."""
    return _guarded_double(c, NUMBER_PATTERN)


def _leading_date(s: Column, pattern: str) -> Column:
    return F.when(s.rlike(pattern), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def parse_iso_date(c: Column | str) -> Column:
    """ISO date 'YYYY-MM-DD', optionally followed by a time, as a date; else null."""
    return _leading_date(strip_ws(_col(c)), ISO_DATE_PATTERN)


def parse_feed_date(c: Column | str) -> Column:
    """Feed date text (no trimming) as a date; invalid calendar dates are null."""
    return _leading_date(_col(c), FEED_DATE_PATTERN)


def to_number(c: Column | str, dtype: DataType) -> Column:
    """A numeric column as double; a text column parsed as a number literal."""
    c = _col(c)
    if isinstance(dtype, NumericType):
        return c.cast("double")
    if isinstance(dtype, StringType):
        return parse_number(c)
    return F.lit(None).cast("double")


def to_date(c: Column | str, dtype: DataType) -> Column:
    """A date column as itself, a timestamp truncated to its date, text parsed as an ISO date."""
    c = _col(c)
    if isinstance(dtype, DateType):
        return c
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(c)
    if isinstance(dtype, StringType):
        return parse_iso_date(c)
    return F.lit(None).cast("date")
