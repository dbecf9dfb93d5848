"""Months in which a series moved to a lastingly different level."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import money, round_to
from orderlens.operators.kpis import DELIVERED_OR_SHIPPED

#: Weight of one more run of months against the spread it removes.
PENALTY = 3.0


def segments(values: Sequence[int], penalty: float = PENALTY) -> list[int]:
    """Where each run of the best cut of ``values`` starts.

    The best cut has the least sum of squared differences from each run's mean,
    plus ``penalty`` times the noise times ln(n) per run, where the noise is half the
    mean squared difference of neighbours.  Of equal cuts, the one with the fewest
    runs and then the earliest starts is taken.  Found by dynamic programming over the
    number of runs; spreads are compared exactly, as whole multiples of 1/lcm(1..n).
    """
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) if n > 1 else 0.0
    per_run = penalty * noise * math.log(n)
    scale = math.lcm(*range(1, n + 1))
    sums, squares = [0], [0]
    for v in values:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)

    def spread(start: int, end: int) -> int:
        return scale * (squares[end] - squares[start]) - scale // (end - start) * (sums[end] - sums[start]) ** 2

    # least[i] is the least spread of the months from i on in the given number of runs, follow[i] where its second run starts.
    least, follows = [spread(i, n) for i in range(n)], []
    best, runs = least[0] / scale + per_run, 1
    for count in range(2, n + 1):
        if count * per_run >= best:
            break
        options = [min((spread(i, j) + least[j], j) for j in range(i + 1, n - count + 2)) for i in range(n - count + 1)]
        least, follow = [o[0] for o in options], [o[1] for o in options]
        follows.append(follow)
        if least[0] / scale + count * per_run < best:
            best, runs = least[0] / scale + count * per_run, count
    starts = [0]
    for follow in reversed(follows[: runs - 1]):
        starts.append(follow[starts[-1]])
    return starts


def _runs(series: pd.DataFrame) -> pd.DataFrame:
    """The runs of one category's months; months without a row had no revenue."""
    length = int(series["length"].iloc[0])
    cents = [0] * length
    for place, value in zip(series["place"].tolist(), series["cents"].tolist()):
        cents[place] = int(value)
    starts = segments(cents)
    ends = [*starts[1:], length]
    return pd.DataFrame(
        {
            "product_category": series["product_category"].iloc[0],
            "start": starts,
            "months": [e - s for s, e in zip(starts, ends)],
            "cents": [sum(cents[s:e]) for s, e in zip(starts, ends)],
        }
    )


def revenue_change_points(
    orders: DataFrame, items: DataFrame, products: DataFrame, from_month: str = "2017-02", statuses: Sequence[str] = DELIVERED_OR_SHIPPED
) -> DataFrame:
    """Runs of months with a steady revenue level, per product category, from ``from_month`` to the last month with sales.

    Revenue is summed per category and month first, so that one small series per
    category is left to cut.
    """
    bought = F.col("order_purchase_timestamp")
    first = F.to_date(F.lit(f"{from_month}-01"))
    place = (F.year(bought) - F.year(first)) * 12 + F.month(bought) - F.month(first)
    sold = orders.where(F.col("order_status").isin(*statuses) & bought.isNotNull()).select("order_id", place.alias("place"))
    revenue = (
        sold.where("place >= 0")
        .join(items.select("order_id", "product_id", money("price").alias("price")), "order_id")
        .groupBy("product_id", "place")
        .agg(F.sum("price").alias("price"))
        .join(products.where("product_category_name IS NOT NULL").select("product_id", F.col("product_category_name").alias("product_category")), "product_id")
        .groupBy("product_category", "place")
        .agg((F.coalesce(F.sum("price"), F.lit(0)) * 100).cast("bigint").alias("cents"))
    )
    length = revenue.agg(F.max("place") + 1).scalar()
    runs = revenue.withColumn("length", length).groupBy("product_category").applyInPandas(
        _runs, "product_category string, start int, months int, cents bigint"
    )

    def month(place: F.Column) -> F.Column:
        return F.date_format(F.add_months(first, place), "yyyy-MM")

    mean = F.col("cents").cast("decimal(38,18)") / F.col("months") / 100
    return runs.select(
        "product_category",
        month(F.col("start")).alias("from_month"),
        month(F.col("start") + F.col("months") - 1).alias("to_month"),
        "months",
        round_to(mean, 2).alias("mean_revenue"),
    )
