"""Timestamp parsing and day arithmetic on zone-free timestamps.

The extracts carry timestamps as text in the form ``yyyy-MM-dd HH:mm:ss``.
Parsing goes straight to ``timestamp_ntz`` so the session time zone never
shifts a wall-clock value (a zoned parser moves times that fall into a
daylight-saving gap).  Everything here is a built-in Catalyst expression, so
it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.columns import as_column

# The only accepted timestamp text: four-digit year, two-digit month, day,
# hour, minute and second, separated by '-', ' ' and ':'.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

SECONDS_PER_DAY = 86_400


def parse_timestamp(col: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``.

    Text of any other shape, and text naming an impossible date or time
    (day 30 of February, hour 25), becomes null.  Nulls stay null.
    """
    c = as_column(col)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def is_invalid_timestamp(col: Column | str) -> Column:
    """True where text is present but is not a valid timestamp."""
    c = as_column(col)
    return c.isNotNull() & parse_timestamp(c).isNull()


def month_key(ts: Column | str) -> Column:
    """Year and month of a timestamp as ``yyyy-MM`` text (null stays null).

    Built from the year and month fields, which on ``timestamp_ntz`` involve
    no time zone, unlike ``date_format``.
    """
    c = as_column(ts)
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Signed difference of the date parts: 23:00 to 01:00 the next day is 1."""
    return F.datediff(as_column(end).cast("date"), as_column(start).cast("date"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative if end is earlier), in any session time zone."""
    return (as_column(end) - as_column(start)).cast("interval second").cast("bigint")


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed time in whole days, floored: minus half a day gives -1."""
    secs = seconds_between(start, end)
    return F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("bigint")


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed time in days as a double (hours / 24)."""
    return seconds_between(start, end).cast("double") / F.lit(float(SECONDS_PER_DAY))
