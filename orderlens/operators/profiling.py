"""Profiling of a raw extract: structure, gaps and delivery performance.

These work on a table exactly as stored (repeated rows counted, no status
filter).  Each summary is one distributed aggregation returning a small
DataFrame; per-column figures are computed in a single pass and reshaped
with ``inline``, never one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import floor_days, format_percent, is_missing, parse_timestamp, pct


def _present_counts(df: DataFrame) -> tuple[list[str], list[Column]]:
    names = df.columns
    aggs = [F.count_if(~is_missing(F.col(f"`{c}`"), df.schema[c].dataType)).alias(f"c{i}") for i, c in enumerate(names)]
    return names, aggs


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, stored type and present-value count of every column, with the row total."""
    names, aggs = _present_counts(df)
    counts = df.agg(F.count(F.lit(1)).alias("row_count"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").alias("non_null_count"),
            )
            for i, c in enumerate(names)
        ]
    )
    return counts.select(F.inline(rows), "row_count")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, in table order, zeros included."""
    return schema_profile(df).select(
        "column_name", (F.col("row_count") - F.col("non_null_count")).alias("null_count")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value of ``column``, largest first, ties by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc(column))
    )


def missing_by_group(df: DataFrame, column: str, by: str) -> DataFrame:
    """Explain the gaps of ``column`` by ``by``: rows lacking it, counted per ``by`` value."""
    by_type = df.schema[by].dataType
    gaps = df.where(is_missing(column, df.schema[column].dataType) & ~is_missing(by, by_type))
    return value_counts(gaps, by)


def with_arrival_delay(
    orders: DataFrame,
    delivered: str = "order_delivered_customer_date",
    estimated: str = "order_estimated_delivery_date",
    name: str = "arrival_delay_days",
) -> DataFrame:
    """Add the floored days from estimate to delivery; null if either is missing or invalid."""
    return orders.withColumn(name, floor_days(parse_timestamp(estimated), parse_timestamp(delivered)))


def late_delivery_rate(orders: DataFrame) -> DataFrame:
    """Rows delivered after the estimate as a percentage of rows with a delivery date."""
    delayed = with_arrival_delay(orders)
    late = F.count_if(F.col("arrival_delay_days") > 0)
    delivered = F.count(parse_timestamp("order_delivered_customer_date"))
    summary = delayed.agg(late.alias("late_orders"), delivered.alias("orders_with_delivery"))
    rate = pct("late_orders", "orders_with_delivery", 2)
    return summary.select(
        "late_orders",
        "orders_with_delivery",
        rate.alias("late_delivery_rate_pct"),
        format_percent(rate).alias("late_delivery_rate_text"),
    )


def worst_delay(orders: DataFrame) -> DataFrame:
    """Largest arrival delay in whole days; negative if everything came early."""
    return with_arrival_delay(orders).agg(F.max("arrival_delay_days").alias("worst_delay_days"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable only when ``order_by`` is given (then a top-n)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
