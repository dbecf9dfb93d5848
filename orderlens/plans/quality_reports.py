"""Data-quality and load-check jobs over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import quality
from orderlens.plans import loaders as load
from orderlens.session import fresh_folder
from orderlens.sources.tables import TABLE_KEYS, read_distinct, read_raw


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_order_lines(
        load.items(spark, folder, ("product_id",)),
        read_raw(spark, folder, "shop_orders").select("order_id"),
        read_raw(spark, folder, "products").select("product_id"),
    )


def quarantine_order_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined order lines under ``out_dir``; return the quarantine.

    Lines are flagged once and the flagged table is written once; the two
    outputs are then read from it, so the input is scanned a single time
    and every line lands in exactly one output.
    """
    out_dir = out_dir or fresh_folder(spark, "order_lines")
    lines = read_raw(spark, folder, "order_items")
    distinct_lines = lines.repartition("order_id").distinct()
    flagged = quality.flag_order_lines(
        distinct_lines,
        read_raw(spark, folder, "shop_orders").select("order_id"),
        read_raw(spark, folder, "products").select("product_id"),
    )
    flagged.write.mode("overwrite").parquet(f"{out_dir}/flagged")
    stored = spark.read.parquet(f"{out_dir}/flagged")
    clean = stored.where(F.size("reasons") == 0).drop("reasons")
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    quarantined = stored.where(F.size("reasons") > 0)
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def validate_order_timestamps(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed orders table under ``out_dir`` and return the rejected values."""
    out_dir = out_dir or fresh_folder(spark, "typed_orders")
    orders = read_distinct(spark, folder, "shop_orders")
    typed, rejected = quality.validate_order_timestamps(orders)
    typed.write.mode("overwrite").parquet(f"{out_dir}/orders")
    return rejected


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.payment_reconciliation(
        load.items(spark, folder), load.payments(spark, folder, ("payment_value",))
    )


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.price_outliers(load.items(spark, folder, ("product_id", "price")))


def category_translation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.category_translation_gaps(
        load.products(spark, folder), load.translations(spark, folder), load.items(spark, folder, ("product_id",))
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_counts({name: read_raw(spark, folder, name) for name in TABLE_KEYS})


def profile_all_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_tables({name: read_raw(spark, folder, name) for name in TABLE_KEYS})
