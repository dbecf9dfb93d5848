"""Approximate and bounded-memory summaries.

Distinct counts use HyperLogLog sketches, quantiles Spark's Greenwald-Khanna
summaries and frequent products a fixed set of counters, all merged map-side, so no group is ever
gathered in one place whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_key
from orderlens.operators.sketches import frequent_products, product_summaries

# Size of the distinct-count sketches as a power of two: their relative
# standard deviation is 0.4%, so a 2% error is almost five of them away.
SKETCH_BITS = 16


def approx_buyers_by_month(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Exact orders and estimated distinct buyers and products per purchase month."""
    lines = (
        orders.select("order_id", "customer_id", month_key("order_purchase_timestamp").alias("order_month"))
        .join(items.select("order_id", "product_id"), "order_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    )
    def distinct(column: str) -> F.Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).cast("double")

    return lines.groupBy("order_month").agg(
        F.count_distinct("order_id").alias("orders"),
        distinct("customer_unique_id").alias("buyers_estimate"),
        distinct("product_id").alias("products_estimate"),
    )


def heavy_products(items: DataFrame, share: float = 0.005) -> DataFrame:
    """Products estimated to hold at least ``share`` of all lines, with their line counts.

    One pass with memory of a fixed size in every task, however many products
    there are.  Counts are off by at most 0.02% of the lines.
    """
    summary = product_summaries(items.withColumn("period", F.lit(0)), "period")
    return frequent_products(summary, F.col("period"), "period", share).drop("period").orderBy(
        F.desc("lines_estimate"), "product_id"
    )


def approx_price_quantiles_by_category(items: DataFrame, products: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles and 95th percentile of line price per category (rank error 1/accuracy)."""
    priced = items.where(F.col("price").isNotNull()).join(
        products.select("product_id", "product_category_name"), "product_id"
    )
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        priced.groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select(
            "product_category_name",
            "lines",
            *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])],
        )
        .orderBy(F.asc_nulls_first("product_category_name"))
    )
