"""How soon buyers return, allowing for those who could be watched only briefly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar_days
from orderlens.operators.kpis import DELIVERED


def watched_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``first_late, day, returned`` per buyer: days from the first delivery to the next order or the end of the data.

    The first order has the earliest purchase time (then the smallest id); a buyer
    returns with the first order purchased after its delivery.  Buyers whose first
    delivery comes after the last purchase date in the data can't be watched and drop out.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    known = orders.where(F.col("order_status").isin(*DELIVERED) & bought.isNotNull() & delivered.isNotNull()).join(
        customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id"), "customer_id"
    )
    late = F.coalesce(calendar_days("order_estimated_delivery_date", delivered) > 0, F.lit(False))
    first = F.min(F.struct(bought.alias("bought"), "order_id", delivered.alias("delivered"), late.alias("late")))
    firsts = known.groupBy("customer_unique_id").agg(first.alias("first"))
    # Every order meets the one first order of its buyer, so no buyer's orders are gathered.
    following = (
        known.join(firsts, "customer_unique_id")
        .groupBy("customer_unique_id")
        .agg(F.first("first").alias("first"), F.min(F.when(bought > F.col("first.delivered"), bought)).alias("again"))
    )
    last = known.agg(F.max(bought).cast("date")).scalar()
    day = calendar_days(F.col("first.delivered"), F.coalesce(F.col("again").cast("date"), last))
    return (
        following.select(F.col("first.late").alias("first_late"), day.alias("day"), F.col("again").isNotNull().alias("returned"))
        .where("day >= 0")
    )


def time_to_second_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Kaplan-Meier curves of buyers who haven't ordered again, by whether their first delivery was late.

    One row per group and day on which someone returned.  ``at_risk`` are the
    buyers still watched then, ``share_waiting`` the estimated share that has not
    returned after that day.  Windows see one row per group and day.
    """
    days = watched_buyers(orders, customers).groupBy("first_late", "day").agg(
        F.count(F.lit(1)).alias("left"), F.count_if("returned").alias("returned")
    )
    from_day = Window.partitionBy("first_late").orderBy(F.desc("day"))
    until_day = Window.partitionBy("first_late").orderBy("day")
    return (
        days.withColumn("at_risk", F.sum("left").over(from_day))
        .where("returned > 0")
        .select(
            "first_late",
            F.col("day").cast("int").alias("day"),
            "at_risk",
            "returned",
            F.product(1 - F.col("returned") / F.col("at_risk")).over(until_day).alias("share_waiting"),
        )
    )
