"""Approximate summaries and bought-together graph jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import approx, graph
from orderlens.plans import loaders as load


def approx_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_buyers_by_month(
        load.orders(spark, folder, ("customer_id", "order_purchase_timestamp")),
        load.customers(spark, folder, ("customer_unique_id",)),
        load.items(spark, folder, ("product_id",)),
    )


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_products(load.items(spark, folder, ("product_id",)))


def approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_price_quantiles_by_category(
        load.items(spark, folder, ("product_id", "price")), load.products(spark, folder)
    )


def product_copurchase_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.product_components(load.items(spark, folder, ("product_id",)))


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.product_rank(load.items(spark, folder, ("product_id",)))


def product_pair_support(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pair_support(load.items(spark, folder, ("product_id",)))
