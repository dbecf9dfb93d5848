"""Matching orders with what their buyer did before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import seconds_between

#: What an order takes over from its visit.
VISIT = ("visited_at", "visit_id", "pages_viewed")


def last_visit_before_order(orders: DataFrame, customers: DataFrame, visits: DataFrame) -> DataFrame:
    """Each order with its buyer's latest visit strictly before the purchase, if there is one.

    Of visits at one moment, the one with the largest id counts.  Visits and
    purchases of a buyer are sorted by day, so a buyer with very many visits is
    spread over as many tasks as days.  An order without an earlier visit on its
    own day takes the last visit of an earlier one, found among one row per
    buyer and day.
    """
    placed = orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at")).join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "left"
    )
    placed = placed.select("order_id", "customer_unique_id", "at", F.col("at").cast("date").alias("day"))
    matched = F.col("customer_unique_id").isNotNull() & F.col("at").isNotNull()
    seen = visits.where("customer_unique_id IS NOT NULL AND visited_at IS NOT NULL").select(
        "customer_unique_id", F.col("visited_at").cast("date").alias("day"), F.struct(*VISIT).alias("visit")
    )

    # Purchases sort before the visits of their moment, which are not earlier.
    events = (
        placed.where(matched)
        .select("customer_unique_id", "day", "at", F.lit(0).alias("kind"), "order_id", F.lit(None).cast(seen.schema["visit"].dataType).alias("visit"))
        .unionByName(
            seen.select(
                "customer_unique_id", "day", F.col("visit.visited_at").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("string").alias("order_id"), "visit"
            )
        )
    )
    in_day = Window.partitionBy("customer_unique_id", "day").orderBy("at", "kind", "visit")
    same_day = (
        events.withColumn("found", F.last("visit", ignorenulls=True).over(in_day))
        .where("kind = 0")
        .select("order_id", "customer_unique_id", "at", "day", "found")
    )

    last_of_day = seen.groupBy("customer_unique_id", "day").agg(F.max("visit").alias("visit"))
    asked = same_day.where("found IS NULL").select("customer_unique_id", "day").distinct()
    days = last_of_day.unionByName(asked, allowMissingColumns=True).groupBy("customer_unique_id", "day").agg(F.max("visit").alias("visit"))
    before_day = Window.partitionBy("customer_unique_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("customer_unique_id", "day", F.last("visit", ignorenulls=True).over(before_day).alias("earlier")).where(
        "earlier IS NOT NULL"
    )
    found = same_day.join(earlier, ["customer_unique_id", "day"], "left").withColumn("found", F.coalesce("found", "earlier"))
    everyone = found.select("order_id", "customer_unique_id", "at", "found").unionByName(
        placed.where(~matched).select("order_id", "customer_unique_id", "at"), allowMissingColumns=True
    )
    return everyone.select(
        "order_id",
        "customer_unique_id",
        F.col("found.visit_id").alias("visit_id"),
        F.col("found.visited_at").alias("visited_at"),
        F.col("found.pages_viewed").alias("pages_viewed"),
        seconds_between("found.visited_at", "at").alias("seconds_before"),
    )
