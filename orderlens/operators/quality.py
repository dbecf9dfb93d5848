"""Data-quality checks: unknown references, invalid values, reconciliation, load checks.

Existence checks are left joins against the distinct keys of the other
table, so each side is shuffled once on the key and no line is dropped.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import div_round, is_invalid_timestamp, is_missing, money, parse_timestamp, round_to
from orderlens.sources.tables import ORDER_TIMESTAMPS


def _known(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(flag, F.lit(True))


def orphan_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines whose order or product is unknown, with which reference is missing."""
    lines = items.select("order_id", "order_item_id", "product_id").distinct()
    flagged = lines.join(_known(orders, "order_id", "_o"), "order_id", "left").join(
        _known(products, "product_id", "_p"), "product_id", "left"
    )
    return flagged.select(
        "order_id",
        "order_item_id",
        "product_id",
        F.col("_o").isNull().alias("missing_order"),
        F.col("_p").isNull().alias("missing_product"),
    ).where(F.col("missing_order") | F.col("missing_product"))


# Quarantine reasons, in sorted order, with the condition that raises each.
LINE_REASONS = (
    "conflicting_line",
    "missing_freight",
    "missing_price",
    "negative_value",
    "unknown_order",
    "unknown_product",
)


def flag_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct order line with ``reasons``, the sorted list of problems found (maybe empty)."""
    # Counted by a map-side-combined aggregation and joined back, so a line
    # key with very many versions is neither held in one task nor shipped whole.
    # Null keys form one group, as in a grouping, hence the null-safe match.
    copies = items.groupBy(F.col("order_id").alias("_oid"), F.col("order_item_id").alias("_iid")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    same = items["order_id"].eqNullSafe(copies["_oid"]) & items["order_item_id"].eqNullSafe(copies["_iid"])
    lines = items.join(copies, same, "left").drop("_oid", "_iid")
    flagged = lines.join(_known(orders, "order_id", "_o"), "order_id", "left").join(
        _known(products, "product_id", "_p"), "product_id", "left"
    )
    checks = {
        "conflicting_line": F.col("_copies") > 1,
        "missing_freight": F.col("freight_value").isNull(),
        "missing_price": F.col("price").isNull(),
        "negative_value": (F.col("price") < 0) | (F.col("freight_value") < 0),
        "unknown_order": F.col("_o").isNull(),
        "unknown_product": F.col("_p").isNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in LINE_REASONS]),
        lambda r: r.isNotNull(),
    )
    return flagged.select(*items.columns, reasons.alias("reasons"))


def validate_order_timestamps(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw order text into a typed table and a list of rejected timestamp values.

    Returns ``(typed, rejected)``: ``typed`` has the five timestamp columns
    as ``timestamp_ntz`` with invalid text null; ``rejected`` has one row per
    order and column whose text is present but not a valid timestamp.
    """
    typed = orders.withColumns({c: parse_timestamp(c) for c in ORDER_TIMESTAMPS})
    values = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in ORDER_TIMESTAMPS]
    )
    rejected = (
        orders.select("order_id", F.inline(values))
        .where(is_invalid_timestamp("raw_value"))
        .select("order_id", "column_name", "raw_value")
    )
    return typed, rejected


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments and line totals differ by more than a cent, or lack a side.

    Both sides are summed per order first, so the full outer join matches
    one row per order on each side.
    """
    line_amount = F.coalesce(money("price"), F.lit(0)) + F.coalesce(money("freight_value"), F.lit(0))
    lines = items.groupBy("order_id").agg(F.sum(line_amount).alias("line_total"))
    paid = payments.groupBy("order_id").agg(F.sum(money("payment_value")).alias("paid_total"))
    both = lines.join(paid, "order_id", "full")
    diff = F.coalesce("paid_total", F.lit(0)) - F.coalesce("line_total", F.lit(0))
    issue = (
        F.when(F.col("paid_total").isNull(), F.lit("no_payment"))
        .when(F.col("line_total").isNull(), F.lit("no_lines"))
        .otherwise(F.lit("mismatch"))
    )
    return (
        both.where(F.abs(diff) > F.lit(Decimal("0.01")))
        .select(
            "order_id",
            round_to("line_total", 2).alias("line_total"),
            round_to("paid_total", 2).alias("paid_total"),
            round_to(diff, 2).alias("difference"),
            issue.alias("issue"),
        )
        .orderBy("order_id")
    )


def lower_medians(values: DataFrame, key: str, value: str, min_count: int = 1) -> DataFrame:
    """Exact lower median of ``value`` per ``key`` for keys with at least ``min_count`` values.

    Values are first counted per (key, value), so a key holding a large part
    of all rows costs one row per distinct value in the ordered pass, not one
    per row.
    """
    hist = values.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key)
    ranked = hist.withColumns(
        {
            "_upto": F.sum("_n").over(w.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)),
            "_count": F.sum("_n").over(w),
        }
    )
    middle = ((F.col("_count") + 1) / 2).cast("bigint")
    return (
        ranked.where((F.col("_count") >= min_count) & (F.col("_upto") >= middle))
        .groupBy(key)
        .agg(F.min(value).alias("median"), F.first("_count").alias("count"))
    )


def price_outliers(items: DataFrame, min_lines: int = 5, factor: int = 3) -> DataFrame:
    """Lines priced above ``factor`` times or below 1/``factor`` of their product's median."""
    lines = items.where(F.col("price").isNotNull()).withColumn("price", money("price"))
    medians = lower_medians(lines, "product_id", "price", min_lines).select(
        "product_id", F.col("median").alias("median_price")
    )
    far = (F.col("price") > F.col("median_price") * factor) | (F.col("price") * factor < F.col("median_price"))
    return (
        lines.join(medians, "product_id")
        .where(far)
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "price",
            "median_price",
            div_round("price", "median_price", 4).alias("ratio"),
        )
        .orderBy("product_id", "order_id", "order_item_id")
    )


def category_translation_gaps(products: DataFrame, translations: DataFrame, items: DataFrame) -> DataFrame:
    """Categories in use with no English name, with their products and order lines."""
    untranslated = products.where(F.col("product_category_name").isNotNull()).join(
        translations.select("product_category_name"), "product_category_name", "left_anti"
    )
    lines_per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return (
        untranslated.join(lines_per_product, "product_id", "left")
        .groupBy("product_category_name")
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("order_lines"),
        )
        .orderBy("product_category_name")
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows, distinct rows and first-column key counts of each table.

    Copies are counted per distinct row, then rows per first-column key, so
    each table is aggregated in one chain with map-side combining.
    """
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = per_row.groupBy(key).agg(F.sum("_copies").alias("_raw"), F.count(F.lit(1)).alias("_rows"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("_raw"), F.lit(0)).cast("bigint").alias("raw_rows"),
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count(key).alias("distinct_first_key"),
                F.count_if((F.col("_rows") > 1) & F.col(key).isNotNull()).alias("repeated_first_key"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column of the distinct rows of ``df``: type, present and distinct present values."""
    rows = df.distinct()
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(df.columns):
        present = ~is_missing(F.col(f"`{c}`"), df.schema[c].dataType)
        aggs.append(F.count_if(present).alias(f"n{i}"))
        aggs.append(F.count_distinct(F.when(present, F.col(f"`{c}`"))).alias(f"d{i}"))
    summary = rows.agg(*aggs)
    cols = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").alias("non_null_count"),
                F.col(f"d{i}").alias("distinct_count"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return summary.select(F.lit(name).alias("table_name"), F.inline(cols), "row_count").select(
        "table_name", "column_name", "position", "data_type", "row_count", "non_null_count", "distinct_count"
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [column_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
