"""Revenue breakdown jobs over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import revenue
from orderlens.operators.kpis import DELIVERED, DELIVERED_OR_SHIPPED
from orderlens.plans import loaders as load
from orderlens.plans.loaders import status_in

MONTHLY = ("order_status", "order_purchase_timestamp")
LINE_MONEY = ("product_id", "price", "freight_value")


def monthly_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_revenue_by_state(
        load.orders(spark, folder, ("customer_id",) + MONTHLY, status_in(DELIVERED_OR_SHIPPED)),
        load.customers(spark, folder, ("customer_state",)),
        load.items(spark, folder),
    )


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_revenue_by_category(
        load.orders(spark, folder, MONTHLY, status_in(DELIVERED_OR_SHIPPED)),
        load.items(spark, folder, LINE_MONEY),
        load.products(spark, folder),
    )


def revenue_by_english_category(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_english_category(
        load.orders(spark, folder, ("order_status",), status_in(DELIVERED)),
        load.items(spark, folder, LINE_MONEY),
        load.products(spark, folder),
        load.translations(spark, folder),
    )


def top_products(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return revenue.top_products(
        load.orders(spark, folder, ("order_status",), status_in(DELIVERED)),
        load.items(spark, folder, LINE_MONEY),
        load.products(spark, folder),
        k,
    )


def rolling_revenue_3m(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.rolling_revenue_3m(
        load.orders(spark, folder, MONTHLY, status_in(DELIVERED_OR_SHIPPED)), load.items(spark, folder)
    )


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.cumulative_revenue(
        load.orders(spark, folder, MONTHLY, status_in(DELIVERED_OR_SHIPPED)), load.items(spark, folder)
    )


def category_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.category_sales_growth(
        load.orders(spark, folder, MONTHLY, status_in(DELIVERED_OR_SHIPPED)),
        load.items(spark, folder, LINE_MONEY),
        load.products(spark, folder),
    )


def order_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.order_value_bands(
        load.orders(spark, folder, ("order_status",), status_in(DELIVERED)), load.items(spark, folder)
    )


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.order_totals(
        load.orders(spark, folder, MONTHLY),
        load.items(spark, folder),
        load.payments(spark, folder, ("payment_value",)),
    )


def seller_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.seller_revenue_ranking(
        load.orders(spark, folder, ("order_status",), status_in(DELIVERED_OR_SHIPPED)),
        load.items(spark, folder, ("seller_id", "price", "freight_value")),
        load.sellers(spark, folder),
    )


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.order_status_funnel(
        load.orders(spark, folder, MONTHLY + ("order_delivered_customer_date",))
    )


def purchase_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.purchase_weekday_hour(load.orders(spark, folder, ("order_purchase_timestamp",)))


def daily_orders_filled(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.daily_orders_filled(load.orders(spark, folder, ("order_purchase_timestamp",)))


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.payment_mix_by_month(
        load.orders(spark, folder, ("order_purchase_timestamp",)),
        load.payments(spark, folder, ("payment_type", "payment_installments", "payment_value")),
    )

