"""Column expressions shared by the operators (parsing, text and statistics helpers)."""

from abode.functions.parse import parse_decimal, parse_feed_date, parse_iso_date, parse_number, to_number
from abode.functions.stats import percent, round_half_even, safe_ratio
from abode.functions.text import is_equal_stripped, strip_ws, year_month

__all__ = [
    "is_equal_stripped", "parse_decimal", "parse_feed_date", "parse_iso_date", "parse_number",
    "percent", "round_half_even", "safe_ratio", "strip_ws", "to_number", "year_month",
]
