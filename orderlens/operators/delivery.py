"""Delivery performance: late shares, delays, lead times and timestamp checks.

Inputs follow :mod:`orderlens.operators.kpis` (timestamps already parsed).
"Late" always means a calendar-day delay above zero from the estimated day
to the delivery day; the delivered population is orders with status
``delivered`` and a valid delivery timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    calendar_days,
    div_round,
    fractional_days,
    mean,
    month_key,
    pct,
    seconds_between,
)
from orderlens.operators.kpis import line_gross


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders with a valid delivery time, with their calendar-day ``delay``."""
    return orders.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    ).withColumn("delay", calendar_days("order_estimated_delivery_date", "order_delivered_customer_date"))


def late_rate_by_month(orders: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived late, and the mean delay, per purchase month."""
    d = delivered_orders(orders)
    return (
        d.groupBy(month_key("order_purchase_timestamp").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(F.col("delay") > 0).alias("late_orders"),
            mean("delay", 1).alias("avg_delay_days"),
        )
        .select(
            "order_month",
            "delivered_orders",
            "late_orders",
            pct("late_orders", "delivered_orders", 2).alias("late_rate_pct"),
            "avg_delay_days",
        )
        .orderBy(F.asc_nulls_first("order_month"))
    )


def late_rate_by_customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Late share and mean purchase-to-delivery days per customer state."""
    d = delivered_orders(orders).withColumn(
        "days", calendar_days("order_purchase_timestamp", "order_delivered_customer_date")
    )
    per_state = (
        d.join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(F.col("delay") > 0).alias("late"),
            mean("days", 1).alias("avg_delivery_days"),
        )
    )
    return per_state.select(
        "customer_state",
        "delivered_orders",
        pct("late", "delivered_orders", 2).alias("late_rate_pct"),
        "avg_delivery_days",
    ).orderBy(F.desc_nulls_last("late_rate_pct"), "customer_state")


def late_rate_by_route(
    orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Late share and freight burden per route from seller state to customer state.

    Lines are summed per (order, seller) before the seller lookup, and per
    (route, order) before the route totals, so distinct orders are counts.
    """
    d = delivered_orders(orders).select("order_id", "customer_id", (F.col("delay") > 0).alias("late"))
    lines = line_gross(items).groupBy("order_id", "seller_id").agg(
        F.sum("price").alias("p"), F.sum("freight_value").alias("f")
    )
    routed = (
        d.join(lines, "order_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
    )
    per_order = routed.groupBy("seller_state", "customer_state", "order_id").agg(
        F.max("late").alias("late"), F.sum("p").alias("p"), F.sum("f").alias("f")
    )
    per_route = per_order.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("late").alias("late_orders"),
        F.sum("p").alias("p"),
        F.sum("f").alias("f"),
    )
    return per_route.select(
        "seller_state",
        "customer_state",
        "orders",
        "late_orders",
        pct("late_orders", "orders", 2).alias("late_rate_pct"),
        pct("f", "p", 2).alias("freight_ratio_pct"),
    )


# Delay bands in days, inclusive: label, lowest and highest delay (None = open).
DELAY_BANDS = (
    ("<=-15", None, -15),
    ("-14..-8", -14, -8),
    ("-7..-1", -7, -1),
    ("0", 0, 0),
    ("1..3", 1, 3),
    ("4..7", 4, 7),
    ("8..14", 8, 14),
    ("15..30", 15, 30),
    (">30", 31, None),
)


def delay_band(delay) -> F.Column:
    expr = None
    for label, lo, hi in DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (delay >= lo)
        if hi is not None:
            cond = cond & (delay <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review count, mean score and low-score share per delay band."""
    d = delivered_orders(orders).select("order_id", delay_band(F.col("delay")).alias("delay_band"))
    joined = d.where(F.col("delay_band").isNotNull()).join(
        reviews.select("order_id", "review_id", "review_score"), "order_id"
    )
    low = F.count_if(F.col("review_score").isin(1, 2))
    return joined.groupBy("delay_band").agg(
        F.count(F.lit(1)).alias("reviews"),
        mean("review_score", 2).alias("avg_score"),
        pct(low, F.count("review_score"), 2).alias("low_score_pct"),
    )


def delay_review_correlation(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Pearson correlation of delivery delay and review score over scored reviews."""
    pairs = (
        delivered_orders(orders)
        .select("order_id", F.col("delay").cast("double").alias("x"))
        .join(reviews.select("order_id", "review_id", F.col("review_score").cast("double").alias("y")), "order_id")
        .where(F.col("y").isNotNull() & F.col("x").isNotNull())
    )
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("x", "y").alias("r"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mean_delay"),
        F.avg("y").alias("mean_score"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return stats.select(
        "pairs", F.when(defined, F.col("r")).alias("pearson_r"), "mean_delay", "mean_score"
    )


def approval_lag_by_month(orders: DataFrame) -> DataFrame:
    """Mean and largest hours from purchase to payment approval per purchase month."""
    valid = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        month_key("order_purchase_timestamp").alias("order_month"),
        seconds_between("order_purchase_timestamp", "order_approved_at").alias("lag_s"),
    )
    approved = F.col("lag_s").isNotNull()
    return valid.groupBy("order_month").agg(
        F.count_if(approved).alias("approved_orders"),
        div_round(F.sum("lag_s"), F.count("lag_s") * F.lit(3600), 2).alias("avg_approval_hours"),
        div_round(F.max("lag_s"), F.lit(3600), 2).alias("max_approval_hours"),
        F.count_if(~approved).alias("unapproved_orders"),
    )


def delivery_days_quantiles(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per purchase month.

    Uses Spark's bounded-memory quantile sketch: with ``accuracy`` a, each
    value's rank is within count / a of the exact rank.
    """
    d = delivered_orders(orders).select(
        "order_id",
        month_key("order_purchase_timestamp").alias("order_month"),
        fractional_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days"),
    )
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return d.groupBy("order_month").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "order_month", "orders", F.col("q")[0].alias("median_days"), F.col("q")[1].alias("p90_days")
    )


def seller_dispatch_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines per seller and the share handed to the carrier after the shipping limit."""
    shipped = orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    judged = shipped.join(items.select("order_id", "order_item_id", "seller_id", "shipping_limit_date"), "order_id").where(
        F.col("shipping_limit_date").isNotNull()
    )
    per_seller = judged.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias("late_lines"),
    )
    return per_seller.withColumn("late_dispatch_pct", pct("late_lines", "lines", 2))


# Timestamp order checks: name, the timestamp that should come later, and
# the one it should not precede.
ORDER_CHECKS = (
    ("approved_before_purchase", "order_approved_at", "order_purchase_timestamp"),
    ("carrier_before_purchase", "order_delivered_carrier_date", "order_purchase_timestamp"),
    ("delivery_before_carrier", "order_delivered_customer_date", "order_delivered_carrier_date"),
    ("delivery_before_purchase", "order_delivered_customer_date", "order_purchase_timestamp"),
)


def negative_duration_orders(orders: DataFrame) -> DataFrame:
    """Orders whose timestamps run backwards, one row per failed check, with the gap in hours."""
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                seconds_between(later, earlier).alias("gap_s"),
            )
            for name, later, earlier in ORDER_CHECKS
        ]
    )
    return (
        orders.select("order_id", "order_status", F.inline(checks))
        .where(F.col("gap_s") > 0)
        .select("order_id", "order_status", "check_name", (F.col("gap_s") / 3600).cast("bigint").alias("hours"))
    )


# Lifecycle steps of an order and the timestamp that records each.
LIFECYCLE_EVENTS = (
    ("purchased", "order_purchase_timestamp"),
    ("approved", "order_approved_at"),
    ("handed_to_carrier", "order_delivered_carrier_date"),
    ("delivered", "order_delivered_customer_date"),
    ("estimated_delivery", "order_estimated_delivery_date"),
)


def order_lifecycle_events(orders: DataFrame) -> DataFrame:
    """One row per order and lifecycle step with a valid time; equal times share a step."""
    events = F.array(
        *[F.struct(F.lit(e).alias("event"), F.col(c).alias("event_time")) for e, c in LIFECYCLE_EVENTS]
    )
    rows = orders.select("order_id", "order_status", F.inline(events)).where(F.col("event_time").isNotNull())
    # Rows sharing an order_id are copies, so after deduplication a window per
    # order holds at most five events.
    step = F.rank().over(Window.partitionBy("order_id").orderBy("event_time"))
    return rows.withColumn("step", step.cast("int")).orderBy("order_id", "event_time", "event")
