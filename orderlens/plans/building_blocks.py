"""Single-operator queries over the marketplace tables.

Each job applies one basic operation that the reports are built from (a
filter, a join, an aggregate, a window, a scalar function) to the distinct
rows of the tables, so each can be inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    LATE_LABEL,
    calendar_days,
    delivery_segment,
    div_round,
    floor_days,
    format_percent,
    mean,
    money,
    month_key,
    pct,
    round_to,
)
from orderlens.operators import kpis
from orderlens.plans import loaders as load
from orderlens.sources.tables import ORDER_TIMESTAMPS, read_raw


def _orders(spark: SparkSession, folder: str, *cols: str, where=None) -> DataFrame:
    return load.orders(spark, folder, cols, where)


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer record's person and state under report names."""
    return load.customers(spark, folder).select(
        F.col("customer_unique_id").alias("person"), F.col("customer_state").alias("state")
    )


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its calendar days from purchase to delivery added."""
    o = _orders(spark, folder, "order_purchase_timestamp", "order_delivered_customer_date")
    return o.withColumn(
        "delivery_days", calendar_days("order_purchase_timestamp", "order_delivered_customer_date")
    ).select("order_id", "delivery_days")


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders."""
    where = F.col("order_status") == "delivered"
    return _orders(spark, folder, "customer_id", "order_status", where=where).where(where)


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered or shipped orders."""
    where = F.col("order_status").isin("delivered", "shipped")
    return _orders(spark, folder, "order_status", where=where).where(where)


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with a valid delivery time."""
    o = _orders(spark, folder, "order_delivered_customer_date")
    return o.dropna(subset=["order_delivered_customer_date"])


def filter_is_null(spark: SparkSession, folder: str) -> DataFrame:
    """Orders lacking a valid delivery time, with their status."""
    o = _orders(spark, folder, "order_status", "order_delivered_customer_date")
    return o.where(F.col("order_delivered_customer_date").isNull()).select("order_id", "order_status")


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered a positive number of whole days after the estimate."""
    o = _orders(spark, folder, "order_delivered_customer_date", "order_estimated_delivery_date")
    delay = floor_days("order_estimated_delivery_date", "order_delivered_customer_date")
    return o.select("order_id", delay.alias("arrival_delay_days")).where(F.col("arrival_delay_days") > 0)


def filter_from_month(spark: SparkSession, folder: str, from_month: str = "2017-02") -> DataFrame:
    """Monthly revenue rows from ``from_month`` on (text comparison of months)."""
    return kpi_monthly(spark, folder).where(F.col("sales_month") >= F.lit(from_month))


def kpi_monthly(spark: SparkSession, folder: str) -> DataFrame:
    where = F.col("order_status").isin(*kpis.DELIVERED_OR_SHIPPED)
    return kpis.monthly_revenue(
        _orders(spark, folder, "order_status", "order_purchase_timestamp", where=where), load.items(spark, folder)
    )


def filter_conjunction(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders whose purchase, carrier and delivery times are all valid."""
    o = _orders(spark, folder, "order_status", *ORDER_TIMESTAMPS)
    return o.where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_carrier_date").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    ).select("order_id")


def case_label(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders labelled late or on time by their calendar-day delay."""
    o = _orders(spark, folder, "order_status", "order_delivered_customer_date", "order_estimated_delivery_date")
    delay = calendar_days("order_estimated_delivery_date", "order_delivered_customer_date")
    return o.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    ).select("order_id", delivery_segment(delay).alias("logistics_experience"))


def join_orders_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the person and state behind it."""
    return _orders(spark, folder, "customer_id").join(load.customers(spark, folder), "customer_id").select(
        "order_id", "customer_unique_id", "customer_state"
    )


def join_orders_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line with its order; orders without lines drop out."""
    return _orders(spark, folder, "order_status").join(load.items(spark, folder, ("price",)), "order_id").select(
        "order_id", "order_item_id", "order_status", money("price").alias("price")
    )


def join_orders_customers_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line with its order's person."""
    return (
        _orders(spark, folder, "customer_id")
        .join(load.customers(spark, folder, ("customer_unique_id",)), "customer_id")
        .join(load.items(spark, folder, ("price",)), "order_id")
        .select("order_id", "order_item_id", "customer_unique_id", money("price").alias("price"))
    )


def join_orders_items_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line with its product's category; unknown products drop out."""
    return (
        _orders(spark, folder, "order_status")
        .join(load.items(spark, folder, ("product_id",)), "order_id")
        .join(load.products(spark, folder), "product_id")
        .select("order_id", "order_item_id", "product_category_name")
    )


def join_segments_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each review of a delivered order with the order's delivery label."""
    return case_label(spark, folder).join(load.reviews(spark, folder), "order_id").select(
        "order_id", "review_id", "logistics_experience", "review_score"
    )


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines with rows equal in every column kept once."""
    return read_raw(spark, folder, "order_items").distinct()


def group_by_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records per state and city."""
    return load.customers(spark, folder, ("customer_state", "customer_city")).groupBy(
        "customer_state", "customer_city"
    ).agg(F.count(F.lit(1)).alias("customers"))


def group_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per purchase month."""
    return _orders(spark, folder, "order_purchase_timestamp").groupBy(
        month_key("order_purchase_timestamp").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("orders"))


def global_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """One row: orders, delivered orders and the first and last purchase."""
    o = _orders(spark, folder, "order_status", "order_purchase_timestamp")
    return o.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


def agg_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of line prices per seller (nulls skipped)."""
    return load.items(spark, folder, ("seller_id", "price")).groupBy("seller_id").agg(
        round_to(F.sum(money("price")), 2).alias("price_sum")
    )


def agg_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score per score-holding order, rounded to 2 places."""
    return load.reviews(spark, folder).groupBy("order_id").agg(mean("review_score", 2).alias("avg_score"))


def agg_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest line price per seller."""
    return load.items(spark, folder, ("seller_id", "price")).groupBy("seller_id").agg(
        F.min(money("price")).alias("min_price"), F.max(money("price")).alias("max_price")
    )


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines per order."""
    return load.items(spark, folder, ()).groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))


def count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products sold per purchase month (any status)."""
    return (
        _orders(spark, folder, "order_purchase_timestamp")
        .join(load.items(spark, folder, ("product_id",)), "order_id")
        .groupBy(month_key("order_purchase_timestamp").alias("order_month"))
        .agg(F.count_distinct("product_id").alias("products"))
    )


def conditional_count(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders per month and those delivered after the estimated day."""
    d = case_label(spark, folder).join(_orders(spark, folder, "order_purchase_timestamp"), "order_id")
    late = F.col("logistics_experience") == F.lit(LATE_LABEL)
    return d.groupBy(month_key("order_purchase_timestamp").alias("order_month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_orders"),
    )


def ratio_of_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Freight as a percentage of price per seller, from the two sums."""
    lines = kpis.line_gross(load.items(spark, folder, ("seller_id", "price", "freight_value")))
    return lines.groupBy("seller_id").agg(pct(F.sum("freight_value"), F.sum("price"), 2).alias("freight_pct"))


def window_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per purchase month with the previous month's count."""
    monthly = group_by_month(spark, folder).where(F.col("order_month").isNotNull())
    return monthly.withColumn("previous_orders", F.lag("orders").over(Window.orderBy("order_month")))


def sort_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per purchase month, earliest month first."""
    return group_by_month(spark, folder).orderBy(F.asc_nulls_first("order_month"))


def sort_descending(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers by rounded price sum, largest first, ties by seller."""
    return agg_sum(spark, folder).orderBy(F.desc_nulls_last("price_sum"), "seller_id")


def top_k(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The ``k`` sellers with the largest price sum, ties by seller."""
    return sort_descending(spark, folder).limit(k)


def month_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's purchase month as yyyy-MM text."""
    return _orders(spark, folder, "order_purchase_timestamp").select(
        "order_id", month_key("order_purchase_timestamp").alias("order_month")
    )


def calendar_day_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days between the date parts of purchase and delivery."""
    return derive_column(spark, folder)


def parse_timestamp_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's five timestamps parsed (invalid text null)."""
    return _orders(spark, folder, *ORDER_TIMESTAMPS)


def elapsed_day_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days from purchase to delivery, floored."""
    o = _orders(spark, folder, "order_purchase_timestamp", "order_delivered_customer_date")
    return o.select("order_id", floor_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days"))


def round_places(spark: SparkSession, folder: str) -> DataFrame:
    """Mean line price per seller to two places and mean freight to one."""
    lines = kpis.line_gross(load.items(spark, folder, ("seller_id", "price", "freight_value")))
    return lines.groupBy("seller_id").agg(mean("price", 2).alias("avg_price"), mean("freight_value", 1).alias("avg_freight"))


def arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: gross value, price less freight, and price times 100 (null in, null out)."""
    lines = kpis.line_gross(load.items(spark, folder))
    return lines.select(
        "order_id",
        "order_item_id",
        F.col("gross").alias("gross"),
        (F.col("price") - F.col("freight_value")).alias("net_of_freight"),
        (F.col("price") * F.lit(100)).alias("price_cents"),
    )


def safe_divide(spark: SparkSession, folder: str) -> DataFrame:
    """Freight over price per line, null where the price is zero or missing."""
    lines = kpis.line_gross(load.items(spark, folder))
    return lines.select("order_id", "order_item_id", div_round("freight_value", "price", 4).alias("freight_per_price"))


def format_percent_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each status's share of distinct orders as text with two decimals and '%'."""
    counts = _orders(spark, folder, "order_status").groupBy("order_status").agg(F.count(F.lit(1)).alias("n"))
    share = pct("n", F.sum("n").over(Window.partitionBy()), 2)
    return counts.select("order_status", format_percent(share).alias("share_text"))
