"""The nine KPI reports as jobs over a folder of marketplace tables.

Each function takes a Spark session and the folder holding the tables
(``shop_orders``, ``customers``, ``order_items``, ... as Parquet) and returns
the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import kpis
from orderlens.plans import loaders as load
from orderlens.plans.loaders import status_in

ORDER_BASE = ("customer_id", "order_status")


def clv_by_state(spark: SparkSession, folder: str) -> DataFrame:
    where = status_in(kpis.DELIVERED)
    return kpis.clv_by_state(
        load.orders(spark, folder, ORDER_BASE, where),
        load.customers(spark, folder),
        load.items(spark, folder),
    )


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    where = status_in(kpis.DELIVERED_OR_SHIPPED)
    return kpis.monthly_revenue(
        load.orders(spark, folder, ("order_status", "order_purchase_timestamp"), where),
        load.items(spark, folder),
    )


def average_purchase_value(spark: SparkSession, folder: str) -> DataFrame:
    where = status_in(kpis.DELIVERED_OR_SHIPPED)
    return kpis.average_purchase_value(
        load.orders(spark, folder, ("order_status", "order_purchase_timestamp"), where),
        load.items(spark, folder),
    )


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    where = status_in(kpis.DELIVERED)
    return kpis.repeat_purchase_rate(
        load.orders(spark, folder, ORDER_BASE, where), load.customers(spark, folder)
    )


def loyalty_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    where = status_in(kpis.DELIVERED) & F.col("order_delivered_customer_date").isNotNull()
    cols = ORDER_BASE + ("order_delivered_customer_date", "order_estimated_delivery_date")
    return kpis.loyalty_by_delivery(load.orders(spark, folder, cols, where), load.customers(spark, folder))


def sales_growth(spark: SparkSession, folder: str, from_month: str = "2017-02") -> DataFrame:
    where = status_in(kpis.DELIVERED_OR_SHIPPED)
    return kpis.sales_growth(
        load.orders(spark, folder, ("order_status", "order_purchase_timestamp"), where),
        load.items(spark, folder),
        from_month,
    )


def top_categories(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    where = status_in(kpis.DELIVERED)
    return kpis.top_categories(
        load.orders(spark, folder, ("order_status",), where),
        load.items(spark, folder, ("product_id", "price", "freight_value")),
        load.products(spark, folder),
        k,
    )


def review_score_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    where = status_in(kpis.DELIVERED) & F.col("order_delivered_customer_date").isNotNull()
    cols = ("order_status", "order_delivered_customer_date", "order_estimated_delivery_date")
    return kpis.review_score_by_delivery(
        load.orders(spark, folder, cols, where), load.reviews(spark, folder)
    )


def fulfilment_cycle(spark: SparkSession, folder: str, from_month: str = "2017-02") -> DataFrame:
    # The text bound is a superset of "valid timestamp in or after from_month"
    # and reaches the Parquet scan; the exact test stays in the operator.
    where = (
        status_in(kpis.DELIVERED)
        & (F.col("order_purchase_timestamp") >= F.lit(from_month))
        & F.col("order_delivered_carrier_date").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    )
    cols = ("order_status", "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date")
    return kpis.fulfilment_cycle(load.orders(spark, folder, cols, where), from_month)
