"""The nine marketplace KPI reports.

Every function takes deduplicated DataFrames and returns a DataFrame:

* ``orders``: ``order_id``, ``customer_id``, ``order_status`` and the order
  timestamps already parsed to ``timestamp_ntz``;
* ``customers``: ``customer_id``, ``customer_unique_id`` (the person),
  ``customer_state``;
* ``items``: ``order_id``, ``product_id``, ``price``, ``freight_value``;
* ``products``: ``product_id``, ``product_category_name``;
* ``reviews``: ``order_id``, ``review_id``, ``review_score``.

Each report filters its own population (the statuses and required
timestamps differ between reports, so no shared pre-filter is used).  Order
lines are summed per order before they meet any other table, so joins and
shuffles downstream of the line table carry one row per order, not per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    calendar_days,
    delivery_segment,
    div_round,
    mean,
    money,
    month_key,
    pct,
    round_to,
)

DELIVERED = ("delivered",)
DELIVERED_OR_SHIPPED = ("delivered", "shipped")


def line_gross(items: DataFrame) -> DataFrame:
    """Order lines with exact ``price``, ``freight`` and ``gross`` (price + freight).

    ``gross`` is null when either part is null, so summing it skips the whole
    line, as ``SUM(price + freight_value)`` does.
    """
    price = money("price")
    freight = money("freight_value")
    return items.withColumns({"price": price, "freight_value": freight, "gross": price + freight})


def order_line_totals(items: DataFrame) -> DataFrame:
    """One row per order that has lines: line count and unrounded money sums."""
    return (
        line_gross(items)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("price").alias("price_sum"),
            F.sum("freight_value").alias("freight_sum"),
            F.sum("gross").alias("gross_sum"),
        )
    )


def monthly_sales(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = DELIVERED_OR_SHIPPED
) -> DataFrame:
    """Per purchase month with lines: order count and unrounded price and gross sums.

    Shared by the revenue, purchase-value and growth reports.  A null
    purchase time forms a null month.
    """
    sold = orders.where(F.col("order_status").isin(*statuses)).select(
        "order_id", month_key("order_purchase_timestamp").alias("sales_month")
    )
    return (
        sold.join(order_line_totals(items), "order_id")
        .groupBy("sales_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price_sum").alias("price_sum"),
            F.sum("gross_sum").alias("gross_sum"),
        )
    )


def clv_by_state(
    orders: DataFrame, customers: DataFrame, items: DataFrame, statuses: Sequence[str] = DELIVERED
) -> DataFrame:
    """Customer lifetime spend summarised by state.

    Spend is the sum of price + freight per (person, state): someone who
    bought in two states has a spend in each.  ``total_customers`` counts
    distinct non-null persons; the four money figures cover every group,
    the null person's included.
    """
    sold = orders.where(F.col("order_status").isin(*statuses)).select("order_id", "customer_id")
    per_order = sold.join(order_line_totals(items).select("order_id", "gross_sum"), "order_id")
    spend = (
        per_order.join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
        .groupBy("customer_unique_id", "customer_state")
        .agg(F.sum("gross_sum").alias("spend"))
    )
    return (
        spend.groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.count_distinct("customer_unique_id").alias("total_customers"),
            round_to(F.sum("spend"), 2).alias("total_clv"),
            mean("spend", 2).alias("avg_clv"),
            round_to(F.max("spend"), 2).alias("max_clv"),
            round_to(F.min("spend"), 2).alias("min_clv"),
        )
        .orderBy(F.desc_nulls_last("avg_clv"), F.asc_nulls_first("state"))
    )


def monthly_revenue(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = DELIVERED_OR_SHIPPED
) -> DataFrame:
    """Orders, product revenue and gross merchandise value per purchase month."""
    return monthly_sales(orders, items, statuses).select(
        "sales_month",
        F.col("orders").alias("total_orders_volume"),
        round_to("price_sum", 2).alias("pure_sales_revenue"),
        round_to("gross_sum", 2).alias("gross_merchandise_value"),
    ).orderBy(F.asc_nulls_first("sales_month"))


def average_purchase_value(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = DELIVERED_OR_SHIPPED
) -> DataFrame:
    """Net and gross value per order, per month, from the unrounded sums."""
    return monthly_sales(orders, items, statuses).select(
        "sales_month",
        round_to("price_sum", 2).alias("monthly_pure_sales"),
        F.col("orders").alias("monthly_orders_volume"),
        div_round("price_sum", "orders", 2).alias("average_purchase_value_apv"),
        div_round("gross_sum", "orders", 2).alias("gross_average_purchase_value"),
    ).orderBy(F.asc_nulls_first("sales_month"))


def _buyer_rates(per_person: DataFrame) -> list:
    """Aggregates over persons with an ``order_count`` column."""
    persons = F.count(F.lit(1))
    repeat = F.sum(F.when(F.col("order_count") > 1, 1).otherwise(0))
    once = F.sum(F.when(F.col("order_count") == 1, 1).otherwise(0))
    return [persons, repeat, pct(repeat, persons, 2), pct(once, persons, 2)]


def repeat_purchase_rate(
    orders: DataFrame, customers: DataFrame, statuses: Sequence[str] = DELIVERED
) -> DataFrame:
    """Shares of repeat and one-time buyers; one row, ``(0, null, null, null)`` if empty."""
    per_person = (
        orders.where(F.col("order_status").isin(*statuses))
        .select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("order_count"))
    )
    persons, repeat, repeat_pct, once_pct = _buyer_rates(per_person)
    return per_person.agg(
        persons.cast("bigint").alias("total_unique_buyers"),
        repeat.cast("bigint").alias("repeat_customers_volume"),
        repeat_pct.alias("repeat_buyer_rate_pct"),
        once_pct.alias("one_time_buyer_rate_pct"),
    )


def loyalty_by_delivery(
    orders: DataFrame, customers: DataFrame, statuses: Sequence[str] = DELIVERED
) -> DataFrame:
    """Repeat and one-time shares, split by whether the person ever had a late delivery.

    A person is late if their worst delay is above zero.  People with more
    orders have more chances of a late one, so the late segment leans toward
    repeat buyers; the split describes, it does not prove a cause.
    """
    per_person = (
        orders.where(
            F.col("order_status").isin(*statuses) & F.col("order_delivered_customer_date").isNotNull()
        )
        .select(
            "order_id",
            "customer_id",
            calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay"),
        )
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("order_count"), F.max("delay").alias("worst_delay"))
    )
    persons, _, repeat_pct, once_pct = _buyer_rates(per_person)
    return per_person.groupBy(delivery_segment("worst_delay").alias("logistics_experience")).agg(
        persons.cast("bigint").alias("total_customers_in_segment"),
        repeat_pct.alias("repeat_buyer_rate_pct"),
        once_pct.alias("one_time_buyer_rate_pct"),
    )


def sales_growth(
    orders: DataFrame,
    items: DataFrame,
    from_month: str = "2017-02",
    statuses: Sequence[str] = DELIVERED_OR_SHIPPED,
) -> DataFrame:
    """Revenue against the previous month that had sales, from ``from_month`` on.

    The order of steps matters: revenue is rounded, lagged over all months,
    and only then filtered, so the first reported month still sees its
    predecessor.  The window has no partition key, but its input is one row
    per month, so it stays small at any data size.
    """
    revenue = monthly_sales(orders, items, statuses).select(
        "sales_month", round_to("price_sum", 2).alias("sales_revenue")
    )
    lagged = revenue.withColumn(
        "previous_month_sales", F.lag("sales_revenue", 1).over(Window.orderBy(F.asc_nulls_first("sales_month")))
    )
    return (
        lagged.where(F.col("sales_month") >= F.lit(from_month))
        .select(
            "sales_month",
            "sales_revenue",
            "previous_month_sales",
            pct(F.col("sales_revenue") - F.col("previous_month_sales"), "previous_month_sales", 2).alias(
                "sales_growth_rate_pct"
            ),
        )
        .orderBy("sales_month")
    )


def category_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their product's category; unknown products drop out."""
    return line_gross(items).join(products.select("product_id", "product_category_name"), "product_id")


def category_performance(lines: DataFrame, category: str = "product_category_name") -> DataFrame:
    """Orders, revenue, gross value and freight ratio per category of ``lines``.

    Lines are first summed per (category, order), so the distinct order
    count is a plain count and no distinct-aggregate expansion is needed.
    """
    per_order = lines.groupBy(category, "order_id").agg(
        F.sum("price").alias("p"), F.sum("freight_value").alias("f"), F.sum("gross").alias("g")
    )
    return per_order.groupBy(category).agg(
        F.count(F.lit(1)).alias("total_orders_volume"),
        round_to(F.sum("p"), 2).alias("pure_sales_revenue"),
        round_to(F.sum("g"), 2).alias("gross_merchandise_value"),
        pct(F.sum("f"), F.sum("p"), 2).alias("logistics_cost_ratio_pct"),
    )


def top_categories(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    k: int = 15,
    statuses: Sequence[str] = DELIVERED,
) -> DataFrame:
    """The ``k`` categories with the most product revenue; ties go to the smaller name."""
    sold = orders.where(F.col("order_status").isin(*statuses)).select("order_id")
    lines = category_lines(sold.join(items, "order_id"), products).where(
        F.col("product_category_name").isNotNull()
    )
    return (
        category_performance(lines)
        .withColumnRenamed("product_category_name", "product_category")
        .orderBy(F.desc_nulls_last("pure_sales_revenue"), "product_category")
        .limit(k)
    )


def review_score_by_delivery(
    orders: DataFrame, reviews: DataFrame, statuses: Sequence[str] = DELIVERED
) -> DataFrame:
    """Review count and mean score for orders delivered late versus on time.

    The unit is the review: two reviews of one order count twice, and a
    review with no score is counted but not averaged.
    """
    labelled = orders.where(
        F.col("order_status").isin(*statuses) & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id",
        delivery_segment(
            calendar_days("order_estimated_delivery_date", "order_delivered_customer_date")
        ).alias("logistics_experience"),
    )
    return (
        labelled.join(reviews.select("order_id", "review_id", "review_score"), "order_id")
        .groupBy("logistics_experience")
        .agg(
            F.count(F.lit(1)).alias("total_reviews_analyzed"),
            mean("review_score", 2).alias("avg_customer_satisfaction_score"),
        )
    )


def fulfilment_cycle(
    orders: DataFrame, from_month: str = "2017-02", statuses: Sequence[str] = DELIVERED
) -> DataFrame:
    """Mean calendar days purchase→delivery, purchase→carrier and carrier→delivery per month.

    Each mean is rounded to one place on its own, so the two parts can miss
    the total by 0.1.  Negative durations are kept.
    """
    done = orders.where(
        F.col("order_status").isin(*statuses)
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_carrier_date").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & (month_key("order_purchase_timestamp") >= F.lit(from_month))
    ).select(
        "order_id",
        month_key("order_purchase_timestamp").alias("order_month"),
        calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias("total"),
        calendar_days("order_purchase_timestamp", "order_delivered_carrier_date").alias("warehouse"),
        calendar_days("order_delivered_carrier_date", "order_delivered_customer_date").alias("shipping"),
    )
    return (
        done.groupBy("order_month")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            mean("total", 1).alias("total_delivery_days"),
            mean("warehouse", 1).alias("warehouse_days"),
            mean("shipping", 1).alias("shipping_days"),
        )
        .orderBy("order_month")
    )
