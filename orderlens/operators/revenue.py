"""Revenue breakdowns: by state, category, product, seller, month and value band.

Inputs follow the conventions of :mod:`orderlens.operators.kpis`.  Lines are
summed per order (or per product and order) before they meet a wider table,
and windows only ever run over already-aggregated rows (one per month, or
per month and status), so no window sees raw rows without a partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import div_round, mean, money, month_key, pct, round_to
from orderlens.operators.kpis import (
    DELIVERED,
    DELIVERED_OR_SHIPPED,
    category_lines,
    category_performance,
    line_gross,
    monthly_sales,
    order_line_totals,
)


def _sold(orders: DataFrame, statuses: Sequence[str], *cols) -> DataFrame:
    return orders.where(F.col("order_status").isin(*statuses)).select("order_id", *cols)


def monthly_revenue_by_state(
    orders: DataFrame, customers: DataFrame, items: DataFrame, statuses: Sequence[str] = DELIVERED_OR_SHIPPED
) -> DataFrame:
    """Revenue, gross value and orders per purchase month and customer state."""
    sold = _sold(orders, statuses, "customer_id", month_key("order_purchase_timestamp").alias("sales_month"))
    per_order = sold.join(order_line_totals(items), "order_id").join(
        customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id"
    )
    return per_order.groupBy("sales_month", "state").agg(
        F.count(F.lit(1)).alias("total_orders_volume"),
        round_to(F.sum("price_sum"), 2).alias("pure_sales_revenue"),
        round_to(F.sum("gross_sum"), 2).alias("gross_merchandise_value"),
    )


def monthly_revenue_by_category(
    orders: DataFrame, items: DataFrame, products: DataFrame, statuses: Sequence[str] = DELIVERED_OR_SHIPPED
) -> DataFrame:
    """Revenue, gross value and orders per purchase month and product category."""
    sold = _sold(orders, statuses, month_key("order_purchase_timestamp").alias("sales_month"))
    lines = category_lines(sold.join(items, "order_id"), products)
    per_order = lines.groupBy("sales_month", "product_category_name", "order_id").agg(
        F.sum("price").alias("p"), F.sum("gross").alias("g")
    )
    return per_order.groupBy("sales_month", F.col("product_category_name").alias("product_category")).agg(
        F.count(F.lit(1)).alias("total_orders_volume"),
        round_to(F.sum("p"), 2).alias("pure_sales_revenue"),
        round_to(F.sum("g"), 2).alias("gross_merchandise_value"),
    )


def revenue_by_english_category(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    statuses: Sequence[str] = DELIVERED,
) -> DataFrame:
    """Category performance under English names; untranslated names are kept as they are."""
    sold = _sold(orders, statuses)
    lines = category_lines(sold.join(items, "order_id"), products).where(
        F.col("product_category_name").isNotNull()
    )
    named = lines.join(
        translations.select("product_category_name", "product_category_name_english"),
        "product_category_name",
        "left",
    ).withColumn("category_english", F.coalesce("product_category_name_english", "product_category_name"))
    return category_performance(named, "category_english")


def top_products(
    orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 20, statuses: Sequence[str] = DELIVERED
) -> DataFrame:
    """The ``k`` products with the most revenue, with units, distinct orders and category.

    Lines are aggregated per product before the category lookup, so the
    lookup join sees one row per product however popular it is.
    """
    lines = line_gross(_sold(orders, statuses).join(items, "order_id"))
    per_order = lines.groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("p")
    )
    per_product = per_order.groupBy("product_id").agg(
        F.sum("n").alias("units"), F.count(F.lit(1)).alias("orders"), round_to(F.sum("p"), 2).alias("revenue")
    )
    return (
        per_product.join(
            products.select("product_id", F.col("product_category_name").alias("product_category")),
            "product_id",
            "left",
        )
        .select("product_id", "product_category", "units", "orders", "revenue")
        .orderBy(F.desc_nulls_last("revenue"), "product_id")
        .limit(k)
    )


def gaps_filled(df: DataFrame, day: str, value: str, step: str) -> DataFrame:
    """``day, value`` with a row for every ``step`` between the first and last ``day``; missing ones are zero.

    ``df`` has one row per ``day``, each a whole number of steps apart.  Each row
    fills the gap up to the next one, so ``df`` is computed once.
    """
    interval = F.expr(f"INTERVAL {step}")
    following = F.lead(day).over(Window.orderBy(day))
    reaching = df.select(day, value, F.coalesce((following - interval).cast("date"), F.col(day)).alias("_until"))
    zero = F.lit(0).cast(df.schema[value].dataType)
    return reaching.select(value, F.posexplode(F.sequence(day, "_until", interval)).alias("_gap", day)).select(
        day, F.when(F.col("_gap") == 0, F.coalesce(value, zero)).otherwise(zero).alias(value)
    )


def _month_start(month: str):
    return F.to_date(F.concat(F.col(month), F.lit("-01")))


def rolling_revenue_3m(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = DELIVERED_OR_SHIPPED
) -> DataFrame:
    """Monthly revenue with a trailing three-calendar-month mean.

    Months without sales inside the range are filled with 0.00.
    """
    revenue = (
        monthly_sales(orders, items, statuses)
        .where(F.col("sales_month").isNotNull())
        .select(_month_start("sales_month").alias("m"), "price_sum")
    )
    filled = gaps_filled(revenue, "m", "price_sum", "1 MONTH")
    trailing = Window.orderBy("m").rowsBetween(-2, 0)
    return filled.select(
        F.date_format("m", "yyyy-MM").alias("sales_month"),
        round_to("price_sum", 2).alias("revenue"),
        div_round(F.sum("price_sum").over(trailing), F.count(F.lit(1)).over(trailing), 2).alias("moving_avg_3m"),
    ).orderBy("sales_month")


def cumulative_revenue(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = DELIVERED_OR_SHIPPED
) -> DataFrame:
    """Running totals of revenue and orders by purchase month."""
    monthly = monthly_sales(orders, items, statuses).where(F.col("sales_month").isNotNull())
    upto = Window.orderBy("sales_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "sales_month",
        round_to("price_sum", 2).alias("revenue"),
        round_to(F.sum("price_sum").over(upto), 2).alias("cumulative_revenue"),
        F.sum("orders").over(upto).cast("bigint").alias("cumulative_orders"),
    ).orderBy("sales_month")


def category_sales_growth(
    orders: DataFrame, items: DataFrame, products: DataFrame, statuses: Sequence[str] = DELIVERED_OR_SHIPPED
) -> DataFrame:
    """Revenue growth of each category against its previous month with sales."""
    sold = _sold(orders, statuses, month_key("order_purchase_timestamp").alias("sales_month")).where(
        F.col("sales_month").isNotNull()
    )
    lines = category_lines(sold.join(items, "order_id"), products).where(
        F.col("product_category_name").isNotNull()
    )
    monthly = lines.groupBy(F.col("product_category_name").alias("product_category"), "sales_month").agg(
        round_to(F.sum("price"), 2).alias("revenue")
    )
    prev = F.lag("revenue").over(Window.partitionBy("product_category").orderBy("sales_month"))
    return monthly.withColumn("previous_revenue", prev).withColumn(
        "growth_pct", pct(F.col("revenue") - F.col("previous_revenue"), "previous_revenue", 2)
    )


# Order value bands: label and inclusive lower bound, in ascending order.
VALUE_BANDS = (("0-50", 0), ("50-100", 50), ("100-200", 100), ("200-500", 200), ("500-1000", 500), ("1000+", 1000))


def value_band(value) -> F.Column:
    expr = F.lit(VALUE_BANDS[0][0])
    for label, lower in VALUE_BANDS[1:]:
        expr = F.when(value >= F.lit(lower), F.lit(label)).otherwise(expr)
    return F.when(value.isNotNull(), expr)


def order_value_bands(orders: DataFrame, items: DataFrame, statuses: Sequence[str] = DELIVERED) -> DataFrame:
    """Delivered orders and their revenue in fixed order-value bands."""
    per_order = _sold(orders, statuses).join(order_line_totals(items), "order_id").where(
        F.col("price_sum").isNotNull()
    )
    return per_order.groupBy(value_band(F.col("price_sum")).alias("value_band")).agg(
        F.count(F.lit(1)).alias("orders"),
        round_to(F.sum("price_sum"), 2).alias("revenue"),
        div_round(F.sum("price_sum"), F.count(F.lit(1)), 2).alias("avg_order_value"),
    )


def order_totals(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order: status, month, line count, price and freight totals, amount paid."""
    paid = payments.groupBy("order_id").agg(F.sum(money("payment_value")).alias("paid"))
    return (
        orders.select("order_id", "order_status", month_key("order_purchase_timestamp").alias("purchase_month"))
        .join(order_line_totals(items), "order_id", "left")
        .join(paid, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "purchase_month",
            F.coalesce("line_count", F.lit(0)).cast("bigint").alias("lines"),
            round_to("price_sum", 2).alias("items_price"),
            round_to("freight_sum", 2).alias("items_freight"),
            round_to("paid", 2).alias("paid"),
        )
    )


def seller_revenue_ranking(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, statuses: Sequence[str] = DELIVERED_OR_SHIPPED
) -> DataFrame:
    """Sellers ranked by revenue within their state, with their share of it.

    Lines are aggregated per seller before the seller lookup, so a seller
    holding a large part of all lines costs one row in that join.
    """
    lines = line_gross(_sold(orders, statuses).join(items, "order_id"))
    per_order = lines.groupBy("seller_id", "order_id").agg(F.sum("price").alias("p"))
    per_seller = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), round_to(F.sum("p"), 2).alias("revenue")
    )
    ranked = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id")
    state = Window.partitionBy("seller_state")
    return ranked.select(
        "seller_state",
        "seller_id",
        "orders",
        "revenue",
        pct("revenue", F.sum("revenue").over(state), 2).alias("state_share_pct"),
        F.rank().over(state.orderBy(F.desc_nulls_last("revenue"))).alias("state_rank"),
    ).orderBy("seller_state", "state_rank", "seller_id")


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and status, with the status's share of the month."""
    counts = orders.groupBy(month_key("order_purchase_timestamp").alias("order_month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_delivered_customer_date").alias("with_delivery_date"),
    )
    month = Window.partitionBy("order_month")
    return counts.select(
        "order_month",
        "order_status",
        "orders",
        pct("orders", F.sum("orders").over(month), 2).alias("status_share_pct"),
        "with_delivery_date",
    ).orderBy(F.asc_nulls_first("order_month"), F.asc_nulls_first("order_status"))


def purchase_weekday_hour(orders: DataFrame) -> DataFrame:
    """Order counts by weekday (1 = Monday) and hour of purchase, with their share."""
    ts = F.col("order_purchase_timestamp")
    counts = (
        orders.where(ts.isNotNull())
        .groupBy((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return counts.select(
        "weekday", "hour", "orders", pct("orders", F.sum("orders").over(Window.partitionBy()), 2).alias("share_pct")
    ).orderBy("weekday", "hour")


def daily_orders_filled(orders: DataFrame) -> DataFrame:
    """Orders per calendar day, empty days included, with a trailing seven-day mean."""
    daily = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.col("order_purchase_timestamp").cast("date").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    filled = gaps_filled(daily, "order_date", "orders", "1 DAY")
    week = Window.orderBy("order_date").rowsBetween(-6, 0)
    return filled.select(
        "order_date",
        F.col("orders").cast("bigint").alias("orders"),
        div_round(F.sum("orders").over(week), F.lit(7), 2).alias("orders_7d_avg"),
    ).orderBy("order_date")


def payment_mix_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments, orders, value share and mean installments per month and payment type."""
    paid = payments.join(
        orders.select("order_id", month_key("order_purchase_timestamp").alias("order_month")), "order_id"
    )
    mix = paid.groupBy("order_month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(money("payment_value")).alias("v"),
        mean("payment_installments", 2).alias("avg_installments"),
    )
    month = Window.partitionBy("order_month")
    return mix.select(
        "order_month",
        "payment_type",
        "payments",
        "orders",
        round_to("v", 2).alias("payment_value"),
        pct("v", F.sum("v").over(month), 2).alias("value_share_pct"),
        "avg_installments",
    ).orderBy(F.asc_nulls_first("order_month"), "payment_type")
