"""Delivery performance jobs over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import delivery
from orderlens.plans import loaders as load
from orderlens.sources.tables import ORDER_COLUMNS, parse_timestamps



def delivered_where():
    return (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()

DELAY_COLS = ("order_status", "order_delivered_customer_date", "order_estimated_delivery_date")


def late_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_rate_by_month(
        load.orders(spark, folder, DELAY_COLS + ("order_purchase_timestamp",), delivered_where())
    )


def late_rate_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_rate_by_customer_state(
        load.orders(spark, folder, ("customer_id", "order_purchase_timestamp") + DELAY_COLS, delivered_where()),
        load.customers(spark, folder, ("customer_state",)),
    )


def late_rate_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_rate_by_route(
        load.orders(spark, folder, ("customer_id",) + DELAY_COLS, delivered_where()),
        load.customers(spark, folder, ("customer_state",)),
        load.items(spark, folder, ("seller_id", "price", "freight_value")),
        load.sellers(spark, folder),
    )


def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.review_score_by_delay(
        load.orders(spark, folder, DELAY_COLS, delivered_where()), load.reviews(spark, folder)
    )


def delay_review_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delay_review_correlation(
        load.orders(spark, folder, DELAY_COLS, delivered_where()), load.reviews(spark, folder)
    )


def approval_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.approval_lag_by_month(
        load.orders(spark, folder, ("order_purchase_timestamp", "order_approved_at"))
    )


def delivery_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_days_quantiles(
        load.orders(spark, folder, DELAY_COLS + ("order_purchase_timestamp",), delivered_where())
    )


def seller_dispatch_performance(spark: SparkSession, folder: str) -> DataFrame:
    lines = parse_timestamps(load.items(spark, folder, ("seller_id", "shipping_limit_date")), ["shipping_limit_date"])
    return delivery.seller_dispatch_performance(
        load.orders(spark, folder, ("order_delivered_carrier_date",), F.col("order_delivered_carrier_date").isNotNull()),
        lines,
    )


def negative_duration_orders(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.negative_duration_orders(load.orders(spark, folder, ORDER_COLUMNS))


def order_lifecycle_events(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.order_lifecycle_events(load.orders(spark, folder, ORDER_COLUMNS))
