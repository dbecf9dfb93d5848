"""Column expressions shared by every report: parsing, day arithmetic,
exact money and ratio rounding, missing-value tests and labels."""

from orderlens.functions.labels import LATE_LABEL, ON_TIME_LABEL, delivery_segment
from orderlens.functions.numeric import MONEY, div_round, mean, money, pct, round_to
from orderlens.functions.text import NULL_TOKENS, format_percent, is_missing, null_if_token
from orderlens.functions.timestamps import (
    calendar_days,
    floor_days,
    fractional_days,
    is_invalid_timestamp,
    month_key,
    parse_timestamp,
    seconds_between,
)

__all__ = [
    "LATE_LABEL", "ON_TIME_LABEL", "delivery_segment",
    "MONEY", "div_round", "mean", "money", "pct", "round_to",
    "NULL_TOKENS", "format_percent", "is_missing", "null_if_token",
    "calendar_days", "floor_days", "fractional_days", "is_invalid_timestamp",
    "month_key", "parse_timestamp", "seconds_between",
]
