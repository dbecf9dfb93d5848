"""Typed, deduplicated inputs for the reports, read from a folder of tables.

Each loader reads only the columns a report asks for, applies the report's
row filters before deduplication so they reach the Parquet scan, and parses
timestamp text into ``timestamp_ntz``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import ORDER_TIMESTAMPS, parse_timestamps, read_distinct


def status_in(statuses: Sequence[str]) -> Column:
    return F.col("order_status").isin(*statuses)


def orders(
    spark: SparkSession, folder: str, columns: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Distinct order rows with the requested columns; timestamps parsed."""
    df = read_distinct(spark, folder, "shop_orders", columns, where)
    return parse_timestamps(df, ORDER_TIMESTAMPS)


def customers(spark: SparkSession, folder: str, columns: Sequence[str] = ("customer_unique_id", "customer_state")) -> DataFrame:
    return read_distinct(spark, folder, "customers", columns)


def items(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = ("price", "freight_value"),
    where: Column | None = None,
) -> DataFrame:
    """Distinct order lines."""
    return read_distinct(spark, folder, "order_items", columns, where)


def reviews(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = ("review_score",),
    where: Column | None = None,
) -> DataFrame:
    """Distinct review rows."""
    return read_distinct(spark, folder, "order_reviews", columns, where)


def payments(spark: SparkSession, folder: str, columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """Distinct payment rows."""
    return read_distinct(spark, folder, "order_payments", columns, where)


def products(spark: SparkSession, folder: str, columns: Sequence[str] = ("product_category_name",)) -> DataFrame:
    return read_distinct(spark, folder, "products", columns)


def sellers(spark: SparkSession, folder: str, columns: Sequence[str] = ("seller_state",)) -> DataFrame:
    return read_distinct(spark, folder, "sellers", columns)


def translations(spark: SparkSession, folder: str) -> DataFrame:
    return read_distinct(spark, folder, "category_translation", ["product_category_name_english"])
