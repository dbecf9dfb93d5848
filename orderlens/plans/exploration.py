"""Profiling jobs over the raw orders extract (every stored row, no filter)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import profiling
from orderlens.sources.tables import read_raw


def _raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "shop_orders")


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.schema_profile(_raw_orders(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(_raw_orders(spark, folder))


def missing_delivery_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_by_group(_raw_orders(spark, folder), "order_delivered_customer_date", "order_status")


def status_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.value_counts(_raw_orders(spark, folder), "order_status")


def arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.with_arrival_delay(_raw_orders(spark, folder))


def late_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.late_delivery_rate(_raw_orders(spark, folder))


def worst_delay(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.worst_delay(_raw_orders(spark, folder))


def preview_rows(spark: SparkSession, folder: str, order_by: Sequence[str] | None = None) -> DataFrame:
    return profiling.preview(_raw_orders(spark, folder), 10, order_by)


def orders_exploration(spark: SparkSession, folder: str) -> DataFrame:
    """All profiling sections of the raw orders extract as one long table.

    Rows are ``(section, item, value)`` text: the column profile, null
    counts, statuses of orders lacking a delivery date, the late-delivery
    rate and the worst delay.  The preview section lists ten order ids.
    """
    raw = _raw_orders(spark, folder)

    def section(name: str, df: DataFrame, item: str, value) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            F.col(item).cast("string").alias("item"),
            value.cast("string").alias("value"),
        )

    profile = profiling.schema_profile(raw)
    parts = [
        section("preview", profiling.preview(raw, 10), "order_id", F.col("order_status")),
        section("column_profile", profile, "column_name",
                F.concat_ws(" ", "data_type", F.col("non_null_count").cast("string"), F.col("row_count").cast("string"))),
        section("null_counts", profiling.null_counts(raw), "column_name", F.col("null_count")),
        section("missing_delivery_by_status",
                profiling.missing_by_group(raw, "order_delivered_customer_date", "order_status"),
                "order_status", F.col("count")),
        section("late_delivery_rate", profiling.late_delivery_rate(raw).withColumn("k", F.lit("rate")),
                "k", F.col("late_delivery_rate_text")),
        section("worst_delay", profiling.worst_delay(raw).withColumn("k", F.lit("days")), "k", F.col("worst_delay_days")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
