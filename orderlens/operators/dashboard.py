"""One wide table of order lines with the facts that sales dashboards filter and group by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import calendar_days, mean, money, month_key


def dashboard_order_lines(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    translations: DataFrame,
) -> DataFrame:
    """Each line of a known order with its buyer, product, seller, delivery and mean review score.

    Facts of the order are joined once per order and those of the product and
    seller afterwards; a lookup that finds nothing leaves nulls.
    ``purchase_month`` (``yyyy-MM``) comes last, for a table stored by month.
    """
    scores = reviews.groupBy("order_id").agg(mean("review_score", 2).alias("avg_review_score"))
    facts = (
        orders.select(
            "order_id",
            "order_status",
            "customer_id",
            F.col("order_purchase_timestamp").cast("date").alias("purchase_date"),
            month_key("order_purchase_timestamp").alias("purchase_month"),
            calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay_days"),
        )
        .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
        .join(scores, "order_id", "left")
    )
    english = F.coalesce("product_category_name_english", "product_category_name").alias("category_english")
    named = products.join(translations, "product_category_name", "left").select("product_id", english)
    return (
        items.join(facts, "order_id")
        .join(named, "product_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .select(
            "order_id", "order_item_id", "order_status", "purchase_date", "customer_unique_id", "customer_state",
            "product_id", "category_english", "seller_id", "seller_state",
            money("price").alias("price"), money("freight_value").alias("freight_value"),
            F.col("delay_days").cast("int").alias("delay_days"), "avg_review_score", "purchase_month",
        )
    )
