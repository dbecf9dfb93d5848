"""Jobs that lay out loaded tables and refresh the KPI reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlens.operators import kpis
from orderlens.session import fresh_folder
from orderlens.sources.catalog import qualified
from orderlens.sources.layout import JOIN_LAYOUT, write_join_layout
from orderlens.sources.tables import ORDER_TIMESTAMPS, parse_timestamps, read_raw


def bucketed_join_layout(
    spark: SparkSession, folder: str, root: str | None = None, database: str = "marketplace_layout", buckets: int = 64
) -> DataFrame:
    """Write the join-keyed tables of ``folder`` bucketed by key into ``database``; report rows."""
    root = root or fresh_folder(spark, "layout")
    tables = {name: read_raw(spark, folder, name) for name in JOIN_LAYOUT}
    return write_join_layout(tables, root, buckets, JOIN_LAYOUT, database)


def kpi_inputs(spark: SparkSession, database: str, customers: DataFrame) -> dict[str, DataFrame]:
    """The laid-out tables (already distinct) typed for the KPI operators."""
    def table(name: str) -> DataFrame:
        return spark.table(qualified(name, database))

    return {
        "orders": parse_timestamps(table("shop_orders"), ORDER_TIMESTAMPS),
        "items": table("order_items"),
        "reviews": table("order_reviews"),
        "products": table("products"),
        "customers": customers,
    }


def run_kpis(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All nine KPI reports over typed, distinct tables."""
    o, c, i, r, p = t["orders"], t["customers"], t["items"], t["reviews"], t["products"]
    return {
        "clv_by_state": kpis.clv_by_state(o, c, i),
        "monthly_revenue": kpis.monthly_revenue(o, i),
        "average_purchase_value": kpis.average_purchase_value(o, i),
        "repeat_purchase_rate": kpis.repeat_purchase_rate(o, c),
        "loyalty_by_delivery": kpis.loyalty_by_delivery(o, c),
        "sales_growth": kpis.sales_growth(o, i),
        "top_categories": kpis.top_categories(o, i, p),
        "review_score_by_delivery": kpis.review_score_by_delivery(o, r),
        "fulfilment_cycle": kpis.fulfilment_cycle(o),
    }


REFRESH_SCHEMA = StructType(
    [StructField("report", StringType()), StructField("rows", LongType()), StructField("location", StringType())]
)


def kpi_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Lay out the tables by join key, then compute and store all nine KPI reports.

    Returns one row per report with its row count and where it was written.
    The order-keyed tables share a bucketing, so the order/line and
    order/review joins of the reports read matching buckets without an
    exchange.
    """
    root = root or fresh_folder(spark, "kpi_refresh")
    database = "marketplace_layout"
    bucketed_join_layout(spark, folder, f"{root}/layout", database)
    customers = read_raw(spark, folder, "customers").distinct()
    reports = run_kpis(kpi_inputs(spark, database, customers))
    rows = []
    for name, df in reports.items():
        location = f"{root}/reports/{name}"
        df.write.mode("overwrite").parquet(location)
        rows.append((name, spark.read.parquet(location).count(), location))
    return spark.createDataFrame(rows, REFRESH_SCHEMA).withColumn("rows", F.col("rows").cast("bigint"))
