"""Reading the eight marketplace tables.

Each table has a key, and rows that agree on it are exact copies (one order
row per ``order_id``, one line per ``(order_id, order_item_id)``, and so on).
That makes "drop rows equal in every column" the same as "keep one row per
key", which lets a reader project only the columns a report needs, apply its
row filters first (so they reach the Parquet scan), and deduplicate with a
single shuffle on the key's first column, which later joins and groupings
on that column reuse instead of shuffling the table again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from orderlens.functions.timestamps import parse_timestamp

# Key columns of each table; rows equal on the key are copies of one row.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("order_id", "review_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
}

# Tables whose key never repeats, so they hold no duplicate rows at all.
UNIQUE_TABLES = frozenset({"products", "sellers", "category_translation"})

# The five timestamp columns of the orders table, in table order.
ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ORDER_COLUMNS = ("order_id", "customer_id", "order_status") + ORDER_TIMESTAMPS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table exactly as stored, repeated rows included."""
    return spark.read.parquet(table_path(folder, name))


def distinct_rows(
    df: DataFrame,
    name: str,
    columns: Iterable[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """One row per distinct row of table ``name``, projected to ``columns``.

    The key columns are always kept.  ``where`` is a row predicate applied
    before deduplication (equivalent, as copies agree on every column).
    Copies are dropped inside each input task before the shuffle, and the
    shuffle is keyed on every column, so a row copied many times, or a key
    with many different rows, is spread over many tasks.  Later joins and
    groupings add their own exchanges, which adaptive execution can split
    when a key is skewed (a partitioning requested by hand would rule that
    out).
    """
    key = TABLE_KEYS[name]
    if where is not None:
        df = df.where(where)
    wanted = list(dict.fromkeys([*key, *(columns if columns is not None else df.columns)]))
    df = df.select(*wanted)
    if name in UNIQUE_TABLES:
        return df
    return df.distinct()


def read_distinct(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Iterable[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read table ``name`` from ``folder`` and keep one row per distinct row."""
    return distinct_rows(read_raw(spark, folder, name), name, columns, where)


def parse_timestamps(df: DataFrame, columns: Iterable[str] = ORDER_TIMESTAMPS) -> DataFrame:
    """Replace the given text columns (those present) by parsed ``timestamp_ntz``."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_timestamp(c) for c in present})
