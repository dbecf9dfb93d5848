"""Text predicates: missing-value tokens and percent formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from orderlens.functions.columns import as_column

# Text that the extracts use for a missing value, besides a real null:
# the empty string and these seven tokens, compared exactly.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")


def is_missing(col: Column | str, data_type=None) -> Column:
    """True where a value is missing.

    A null is always missing.  For text, so is one of ``NULL_TOKENS``; for a
    floating column, so is NaN.  ``data_type`` is the column's Spark type.
    """
    c = as_column(col)
    if data_type is None:
        return c.isNull()
    if data_type.typeName() == "string":
        return c.isNull() | c.isin(*NULL_TOKENS)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_if_token(col: Column | str) -> Column:
    """Text with the missing-value tokens turned into null."""
    c = as_column(col)
    return F.when(~c.isin(*NULL_TOKENS), c)


def format_percent(col: Column | str) -> Column:
    """Render a rate with two decimals and a percent sign, e.g. ``8.10%``."""
    c = as_column(col)
    return F.concat(F.round(c, 2).cast("decimal(38,2)").cast("string"), F.lit("%"))
