"""Small stored summaries that answer questions about any period without reading its rows again.

A summary of one day or month has a fixed largest size, whatever it covers, and
summaries merge: those of a year are combined from those of its months.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Products a summary keeps counters for.  Estimates are off by at most 3.5 / 16384 = 0.02% of the lines.
TRACKED = 10_000
#: Size of buyer summaries as a power of two: distinct counts have a standard error of 0.4%.
BUYER_BITS = 16


def product_summary(product: str = "product_id") -> Column:
    """Aggregate: the summary of the most frequent products."""
    return F.expr(f"approx_top_k_accumulate({product}, {TRACKED})")


def product_summaries(lines: DataFrame, period: str) -> DataFrame:
    """``period, lines, summary`` per value of column ``period`` of ``lines`` (with ``product_id``), in one pass."""
    return lines.groupBy(period).agg(F.count(F.lit(1)).alias("lines"), product_summary().alias("summary"))


def frequent_products(summaries: DataFrame, period: Column, name: str, share: float = 0.005) -> DataFrame:
    """``name, product_id, lines_estimate`` of products that fill at least ``share`` of a period's lines.

    ``period`` maps the stored periods to the longer ones asked for.
    """
    merged = summaries.groupBy(period.alias(name)).agg(
        F.sum("lines").alias("lines"), F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary")
    )
    # No more than 1 / share products can reach the share; twice as many leave room for errors.
    listed = F.expr(f"approx_top_k_estimate(summary, {2 * math.ceil(1 / share)})")
    return (
        merged.select(name, "lines", F.explode(listed).alias("found"))
        .where(F.col("found.count") >= F.col("lines") * F.lit(share))
        .select(name, F.col("found.item").alias("product_id"), F.col("found.count").alias("lines_estimate"))
    )


def buyer_summaries(purchases: DataFrame, day: str = "day") -> DataFrame:
    """``day, buyers`` per day of ``purchases`` (``day, customer_unique_id``)."""
    return purchases.groupBy(day).agg(F.expr(f"theta_sketch_agg(customer_unique_id, {BUYER_BITS})").alias("buyers"))


def buyers_by_period(summaries: DataFrame, period: Column, name: str = "period") -> DataFrame:
    """``name, buyers``: the daily summaries merged into longer periods."""
    return summaries.groupBy(period.alias(name)).agg(F.expr(f"theta_union_agg(buyers, {BUYER_BITS})").alias("buyers"))


def buyers_in_common(first: str, second: str) -> tuple[Column, Column, Column, Column]:
    """Estimated distinct buyers of two summaries: of the first, the second, either and both."""

    def count(sketch: str) -> Column:
        return F.expr(f"theta_sketch_estimate({sketch})").cast("double")

    either, both = f"theta_union({first}, {second}, {BUYER_BITS})", f"theta_intersection({first}, {second})"
    return count(first), count(second), count(either), count(both)
