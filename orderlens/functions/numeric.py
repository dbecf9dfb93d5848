"""Exact money and ratio arithmetic.

Money is carried as ``decimal(18,2)`` so sums do not depend on partition
order, and every rounding is half away from zero.  Quotients are taken on
decimals with 18 fractional digits and rounded once: with a denominator below
10^16 (any row count, or a money sum below 10^14 in cents) the intermediate
rounding at 18 digits can never move a result across a rounding boundary, so
the final value equals the exact quotient rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.columns import as_column

MONEY = DecimalType(18, 2)
_WIDE = DecimalType(38, 18)


def money(col: Column | str) -> Column:
    """Cast an amount to cents-exact ``decimal(18,2)``."""
    return as_column(col).cast(MONEY)


def round_to(col: Column | str, places: int) -> Column:
    """Round half away from zero and type the result ``decimal(18, places)``."""
    return F.round(as_column(col), places).cast(DecimalType(18, places))


def div_round(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded once to ``places``; null when ``den`` is 0 or null."""
    q = F.try_divide(as_column(num).cast(_WIDE), as_column(den))
    return round_to(q, places)


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``100 * num / den`` rounded once; null when ``den`` is 0 or null."""
    return div_round(as_column(num).cast(_WIDE) * F.lit(100), den, places)


def mean(col: Column | str, places: int) -> Column:
    """Aggregate: exact mean of the non-null values, rounded once."""
    c = as_column(col)
    return div_round(F.sum(c), F.count(c), places)
