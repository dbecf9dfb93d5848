"""Laying out loaded tables by their join keys.

Tables that are joined on a key are written bucketed and sorted on it; the
order-keyed tables share one bucket count, so a join between any two of them
reads matching buckets side by side with no exchange.  This stands in for
the secondary indexes a row store would build on the same columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlens.sources.catalog import publish

# Table → the join key it is laid out by.
JOIN_LAYOUT = {
    "shop_orders": "order_id",
    "order_items": "order_id",
    "order_reviews": "order_id",
    "products": "product_id",
    "sellers": "seller_id",
}

LAYOUT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("layout_key", StringType()),
        StructField("rows", LongType()),
    ]
)


def write_join_layout(
    tables: Mapping[str, DataFrame],
    root: str,
    buckets: int = 64,
    layout: Mapping[str, str] = JOIN_LAYOUT,
    database: str | None = None,
) -> DataFrame:
    """Write each table's distinct rows bucketed by its key; report rows per table.

    Every table uses ``buckets`` buckets, so the order-keyed ones match.
    Earlier layouts of the same tables are replaced.
    """
    spark: SparkSession | None = None
    report = []
    for name, key in layout.items():
        df = tables[name]
        spark = df.sparkSession
        counter = Observation(f"layout_{name}")
        rows = df.distinct().observe(counter, F.count(F.lit(1)).alias("rows"))
        publish(rows, name, root, database, bucket_by=key, buckets=buckets)
        report.append((name, key, int(counter.get["rows"])))
    return spark.createDataFrame(report, LAYOUT_SCHEMA)
