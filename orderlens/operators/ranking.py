"""Position of each value among all rows, without a single-partition window.

A window ordered over a whole table runs in one task.  Instead, values are
counted per distinct value, the distinct values are cut into buckets at
approximate quantiles (a small list of bounds that Spark computes), running
counts are taken inside each bucket in parallel, and each bucket is offset
by the total of the buckets before it.  Bucket bounds are literals, so every
recomputation assigns rows to the same buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(value: F.Column, bounds: list) -> F.Column:
    """Index of the bucket holding ``value``: the number of bounds below or at it."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= value))


def bucket_bounds(df: DataFrame, columns: list[str], buckets: int = 64) -> dict[str, list[float]]:
    """Approximate quantile cut points of each column, from one pass over ``df``."""
    probs = [i / buckets for i in range(1, buckets)]
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    found = cast.approxQuantile(columns, probs, 0.001)
    return {c: sorted(set(b)) for c, b in zip(columns, found)}


def value_positions(df: DataFrame, column: str, bounds: list[float] | None = None, buckets: int = 64) -> DataFrame:
    """Per distinct non-null value of ``column``: rows with a smaller value, rows with it, and all rows.

    Returns ``column, below, equal, total``.  ``bounds`` are bucket cut
    points (from :func:`bucket_bounds`); they are computed if not given.
    """
    if bounds is None:
        bounds = bucket_bounds(df, [column], buckets)[column]
    hist = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("equal"))
    bucketed = hist.withColumn("_b", _bucket(F.col(column).cast("double"), bounds))
    inside = Window.partitionBy("_b").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local", F.coalesce(F.sum("equal").over(inside), F.lit(0)))
    sizes = bucketed.groupBy("_b").agg(F.sum("equal").alias("_size"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_b",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("total"),
    )
    # One row per bucket: at most ``buckets`` rows, so broadcasting is bounded.
    return local.join(F.broadcast(offsets), "_b").select(
        column,
        (F.col("_local") + F.col("_offset")).cast("bigint").alias("below"),
        F.col("equal").cast("bigint").alias("equal"),
        F.col("total").cast("bigint").alias("total"),
    )
