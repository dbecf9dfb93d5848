"""Jobs over changed orders, stored summaries and the wide sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import parse_timestamp
from orderlens.operators import changepoints, changes, dashboard, retention, sketches, visits
from orderlens.operators.kpis import DELIVERED, DELIVERED_OR_SHIPPED
from orderlens.plans import loaders as load
from orderlens.plans.loaders import status_in
from orderlens.session import fresh_folder, reloaded
from orderlens.sources import monthly
from orderlens.sources.catalog import publish, qualified
from orderlens.sources.tables import read_raw


def incremental_monthly_revenue(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load orders and lines into a monthly store, apply the later extracts, and return the refreshed revenue.

    ``changed`` marks the months whose figures the extracts altered.
    """
    root = root or fresh_folder(spark, "sales-store")
    monthly.create_sales_store(read_raw(spark, folder, "shop_orders"), read_raw(spark, folder, "order_items"), root)
    return monthly.apply_changes(
        spark, root, read_raw(spark, folder, "order_changes"), read_raw(spark, folder, "order_item_changes")
    )


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return changes.order_status_history(read_raw(spark, folder, "order_changes"))


def late_rate_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return changes.late_rate_restatements(read_raw(spark, folder, "order_changes"))


def extract_differences(spark: SparkSession, folder: str) -> DataFrame:
    orders = changes.differences(
        read_raw(spark, folder, "shop_orders"), read_raw(spark, folder, "order_changes"), ["order_id"]
    )
    lines = changes.differences(
        read_raw(spark, folder, "order_items"), read_raw(spark, folder, "order_item_changes"), monthly.LINE_KEY
    )
    columns = ["table_name", "order_id", "order_item_id", "column_name", "loaded_value", "newer_value"]
    orders = orders.withColumns({"table_name": F.lit("shop_orders"), "order_item_id": F.lit(None).cast("int")})
    return orders.select(columns).unionByName(lines.withColumn("table_name", F.lit("order_items")).select(columns))


def dashboard_order_lines(
    spark: SparkSession, folder: str, root: str | None = None, database: str = "marketplace_dashboards"
) -> DataFrame:
    """Store the wide sales table by purchase month in ``database`` and return its rows.

    Readers that filter ``purchase_month`` read that month's files alone.
    """
    wide = dashboard.dashboard_order_lines(
        load.orders(spark, folder, (
            "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
        )),
        load.customers(spark, folder),
        load.items(spark, folder, ("product_id", "seller_id", "price", "freight_value")),
        load.reviews(spark, folder),
        load.products(spark, folder),
        load.sellers(spark, folder),
        load.translations(spark, folder),
    )
    # Whole months to few tasks, large ones to several, so that files are neither tiny nor huge.
    gathered = wide.hint("rebalance", F.col("purchase_month"))
    publish(gathered, "order_lines", root or fresh_folder(spark, "dashboards"), database, partition_by="purchase_month")
    return spark.table(qualified("order_lines", database)).drop("purchase_month")


def frequent_products_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least 0.5% of a calendar year's lines, from one stored summary per month."""
    bought = load.orders(spark, folder, ("order_purchase_timestamp",)).where("order_purchase_timestamp IS NOT NULL")
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month").alias("month")
    lines = bought.select("order_id", month).join(load.items(spark, folder, ("product_id",)), "order_id")
    stored = reloaded(sketches.product_summaries(lines, "month"), "product-summaries")
    return sketches.frequent_products(stored, F.year("month"), "purchase_year")


def buyers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers of every two calendar quarters and of both, from one stored summary per day."""
    bought = load.orders(
        spark, folder, ("customer_id", "order_status", "order_purchase_timestamp"), status_in(DELIVERED)
    ).select("customer_id", F.col("order_purchase_timestamp").cast("date").alias("day"))
    buyers = load.customers(spark, folder, ("customer_unique_id",)).where("customer_unique_id IS NOT NULL")
    stored = reloaded(sketches.buyer_summaries(bought.where("day IS NOT NULL").join(buyers, "customer_id")), "buyer-summaries")
    quarter = F.concat(F.year("day"), F.lit("-Q"), F.quarter("day"))
    quarters = reloaded(sketches.buyers_by_period(stored, quarter), "buyer-quarters")
    pairs = quarters.select(F.col("period").alias("first_quarter"), F.col("buyers").alias("first")).join(
        quarters.select(F.col("period").alias("second_quarter"), F.col("buyers").alias("second")),
        F.col("first_quarter") < F.col("second_quarter"),
    )
    names = ("first_buyers", "second_buyers", "either_buyers", "both_buyers")
    figures = sketches.buyers_in_common("first", "second")
    return pairs.select("first_quarter", "second_quarter", *(c.alias(n) for c, n in zip(figures, names)))


def time_to_second_order(spark: SparkSession, folder: str) -> DataFrame:
    return retention.time_to_second_order(
        load.orders(spark, folder, (
            "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
        ), status_in(DELIVERED)),
        load.customers(spark, folder, ("customer_unique_id",)),
    )


def last_visit_before_order(spark: SparkSession, folder: str) -> DataFrame:
    seen = read_raw(spark, folder, "shop_visits").distinct()
    return visits.last_visit_before_order(
        load.orders(spark, folder, ("customer_id", "order_purchase_timestamp")),
        load.customers(spark, folder, ("customer_unique_id",)),
        seen.withColumn("visited_at", parse_timestamp("visited_at")),
    )


def revenue_change_points(spark: SparkSession, folder: str) -> DataFrame:
    return changepoints.revenue_change_points(
        load.orders(spark, folder, ("order_status", "order_purchase_timestamp"), status_in(DELIVERED_OR_SHIPPED)),
        load.items(spark, folder, ("product_id", "price")),
        load.products(spark, folder),
    )
