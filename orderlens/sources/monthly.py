"""Sales tables kept by purchase month, of which a refresh rewrites only the months it affects.

Orders, order lines and the monthly revenue report lie in one folder per
month.  A list of these folders says which are current.  A refresh writes new
folders for the affected months, then adds a new list in one step.  Until then
readers see all three tables as they were, and a refresh stopped part-way can
simply run again.  Other months' files are not read for their rows and never touched.

One refresh at a time may run on a store.  Superseded folders stay in place for a
retention job to remove.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import month_key, parse_timestamp
from orderlens.operators.changes import latest_rows
from orderlens.operators.kpis import monthly_revenue
from orderlens.session import reloaded

ORDERS, LINES, REVENUE = "orders", "lines", "revenue"
#: Folders of orders without a valid purchase time, and of lines whose order is unknown.
UNDATED, UNPLACED = "undated", "unplaced"
LINE_KEY = ["order_id", "order_item_id"]


class Folder(NamedTuple):
    """Where the rows of one table and month lie."""

    table_name: str
    month: str
    path: str


def current_folders(spark: SparkSession, root: str) -> list[Folder]:
    """The folders of the newest list; one per table and month."""
    lists = spark.read.parquet(f"{root}/folders")
    newest = lists.agg(F.max("version").alias("version"))
    rows = lists.join(F.broadcast(newest), "version").select(*Folder._fields).collect()
    return sorted(Folder(*r) for r in rows)


def _publish(spark: SparkSession, root: str, folders: list[Folder], version: int) -> None:
    """Add the list in a single file, which appears whole or not at all."""
    rows = [(version, *f) for f in folders]
    listed = spark.createDataFrame(rows, "version bigint, table_name string, month string, path string")
    listed.coalesce(1).write.mode("append").parquet(f"{root}/folders")


def _version(spark: SparkSession, root: str) -> int:
    return spark.read.parquet(f"{root}/folders").agg(F.max("version")).first()[0]


def _write(rows: DataFrame, root: str, table: str) -> list[Folder]:
    """Store ``rows`` in one folder per value of ``month``."""
    path = f"{root}/{table}/{uuid.uuid4().hex}"
    rows.withColumn("folder", F.col("month")).write.partitionBy("folder").parquet(path)
    stored = rows.sparkSession.read.schema("folder string").parquet(path)
    months = [r.folder for r in stored.distinct().collect()]
    return [Folder(table, month, f"{path}/folder={month}") for month in months]


def _read(spark: SparkSession, folders: list[Folder], table: str, months: set[str] | None = None) -> DataFrame:
    """Rows of ``table``, of the given months or all; nothing is read of other months but their columns' names."""
    paths = [f.path for f in folders if f.table_name == table]
    wanted = [f.path for f in folders if f.table_name == table and (months is None or f.month in months)]
    return spark.read.parquet(*wanted) if wanted else spark.read.parquet(paths[0]).where(F.lit(False))


def _dated(orders: DataFrame) -> DataFrame:
    month = F.coalesce(month_key(parse_timestamp("order_purchase_timestamp")), F.lit(UNDATED))
    return orders.withColumn("month", month)


def _placed(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with the month of their order."""
    return lines.join(orders.select("order_id", "month"), "order_id", "left").fillna(UNPLACED, ["month"])


def _revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    parsed = orders.withColumn("order_purchase_timestamp", parse_timestamp("order_purchase_timestamp"))
    return monthly_revenue(parsed, lines.drop("month")).withColumn("month", F.coalesce("sales_month", F.lit(UNDATED)))


def create_sales_store(orders: DataFrame, lines: DataFrame, root: str) -> None:
    """Store the loaded ``orders`` and ``lines`` (repeated rows once) and their monthly revenue under ``root``, a new folder."""
    spark = orders.sparkSession
    folders = _write(_dated(orders.distinct()), root, ORDERS)
    stored = _read(spark, folders, ORDERS)
    folders += _write(_placed(lines.distinct(), stored), root, LINES)
    folders += _write(_revenue(stored, _read(spark, folders, LINES)), root, REVENUE)
    _publish(spark, root, folders, 1)


def stored_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The stored monthly revenue report."""
    return _read(spark, current_folders(spark, root), REVENUE).drop("month")


def stored_rows(spark: SparkSession, root: str, table: str, months: set[str] | None = None) -> DataFrame:
    """The stored rows of ``ORDERS`` or ``LINES``, of the given months or all."""
    return _read(spark, current_folders(spark, root), table, months).drop("month")


def apply_changes(spark: SparkSession, root: str, order_changes: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Bring the store up to date and return its revenue, with ``changed`` where a month's figures are new.

    The latest row of each changed order and line replaces the stored one or is
    added.  A month is affected if a changed order, or the order of a changed
    line, lay in it before or lies in it now.  Only the order ids and months of
    all stored orders are read to find out.  Applying the same changes again
    changes no figure.
    """
    folders = current_folders(spark, root)
    orders = reloaded(_dated(latest_rows(order_changes, ["order_id"]).drop("extracted_at")), "changed-orders")
    lines = reloaded(latest_rows(line_changes, LINE_KEY).drop("extracted_at"), "changed-lines")
    touched = orders.select("order_id").union(lines.select("order_id")).distinct()
    before = _read(spark, folders, ORDERS).select("order_id", "month").join(touched, "order_id", "left_semi")
    months = {r[0] for r in before.select("month").union(orders.select("month")).distinct().collect()} | {UNPLACED}

    kept = _read(spark, folders, ORDERS, months).join(orders.select("order_id"), "order_id", "left_anti")
    written = _write(orders.unionByName(kept), root, ORDERS)
    merged_orders = _read(spark, written, ORDERS) if written else orders
    old_lines = _read(spark, folders, LINES, months).drop("month")
    merged_lines = lines.unionByName(old_lines.join(lines.select(LINE_KEY), LINE_KEY, "left_anti"))
    placed = _write(_placed(merged_lines, merged_orders), root, LINES)
    revenue = _revenue(merged_orders, _read(spark, placed, LINES)) if placed else None
    fresh = [*written, *placed, *(_write(revenue, root, REVENUE) if revenue is not None else [])]
    _publish(spark, root, [*(f for f in folders if f.month not in months), *fresh], _version(spark, root) + 1)
    return with_changes(_read(spark, folders, REVENUE), stored_revenue(spark, root))


def with_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The report ``after`` with ``changed``: whether the month is new or any of its figures differs from ``before``."""
    figures = [c for c in after.columns if c != "sales_month"]
    old = before.select("sales_month", F.struct(*figures).alias("old")).alias("b")
    new = after.alias("a")
    return new.join(old, F.col("a.sales_month").eqNullSafe(F.col("b.sales_month")), "left").select(
        "a.*", (~F.struct(*(F.col(f"a.{c}") for c in figures)).eqNullSafe(F.col("b.old"))).alias("changed")
    )
