"""Reports without a fixed reference statement, checked by their laws."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from orderlens.operators.quality import price_outliers
from orderlens.plans import exploration, quality_reports


def test_preview_rows_are_stored_rows(spark, sf0001):
    preview = exploration.preview_rows(spark, sf0001)
    stored = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    assert preview.columns == stored.columns
    assert preview.count() == 10
    assert preview.exceptAll(stored).count() == 0
    ordered = exploration.preview_rows(spark, sf0001, ["order_id"]).collect()
    assert [r.order_id for r in ordered] == [r.order_id for r in stored.orderBy("order_id").limit(10).collect()]


def test_orders_exploration_has_every_section(spark, sf0001):
    sections = {r.section for r in exploration.orders_exploration(spark, sf0001).collect()}
    assert sections == {
        "preview", "column_profile", "null_counts", "missing_delivery_by_status", "late_delivery_rate", "worst_delay",
    }


def test_price_outliers_on_built_lines(spark):
    # Made-up lines: product p has prices 10 x5, 40 and 2 (median 10);
    # product q has only four lines and gives no rows.
    rows = [("o%d" % i, 1, "p", 10.0) for i in range(5)] + [("o5", 1, "p", 40.0), ("o6", 1, "p", 2.0), ("o7", 1, "p", 30.0)]
    rows += [("q%d" % i, 1, "q", 100.0 * (i + 1)) for i in range(4)]
    items = spark.createDataFrame(rows, "order_id string, order_item_id int, product_id string, price double")
    got = {(r.order_id, str(r.median_price), str(r.ratio)) for r in price_outliers(items).collect()}
    assert got == {("o5", "10.00", "4.0000"), ("o6", "10.00", "0.2000")}


def test_quarantine_and_clean_split_every_line_once(spark, odd):
    out = tempfile.mkdtemp(prefix="orderlens-quarantine-")
    quarantined = quality_reports.quarantine_order_lines(spark, odd, out)
    clean = spark.read.parquet(f"{out}/clean")
    lines = spark.read.parquet(f"{odd}/order_items.parquet").distinct()
    assert clean.count() + quarantined.count() == lines.count()
    assert clean.unionByName(quarantined.drop("reasons")).exceptAll(lines).count() == 0
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    assert quarantined.where(F.array_contains("reasons", "missing_price")).count() > 0


def test_validate_writes_typed_orders(spark, odd):
    out = tempfile.mkdtemp(prefix="orderlens-typed-")
    rejected = quality_reports.validate_order_timestamps(spark, odd, out)
    typed = spark.read.parquet(f"{out}/orders")
    assert dict(typed.dtypes)["order_approved_at"] == "timestamp_ntz"
    assert typed.count() == spark.read.parquet(f"{odd}/shop_orders.parquet").distinct().count()
    assert rejected.count() > 0
