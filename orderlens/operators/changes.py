"""Orders and order lines as successive extracts saw them.

A change table holds the columns of its base table and ``extracted_at``, the
time of the extract that saw the row that way.  Rows come in any order and may
repeat; those whose ``extracted_at`` is no valid timestamp are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import calendar_days, money, month_key, parse_timestamp, pct

#: Columns compared to the cent.
MONEY_COLUMNS = ("price", "freight_value")


def latest_rows(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The row of each ``key`` with the latest valid ``extracted_at``, all columns unchanged.

    One aggregation that keeps a single row per key in every task, so a key
    with very many rows is no burden.  Rows of one key and time should be copies;
    if they are not, the greatest in column order is taken.
    """
    rest = [c for c in changes.columns if c not in key]
    newest = F.max(F.struct(parse_timestamp("extracted_at").alias("_at"), *rest)).alias("_row")
    rows = changes.where(parse_timestamp("extracted_at").isNotNull()).groupBy(*key).agg(newest)
    return rows.select(*key, "_row.*").select(*changes.columns)


def order_status_history(changes: DataFrame) -> DataFrame:
    """The periods during which each order had one status.

    Successive extracts of an order with equal status form a period, valid from
    its first extract until the next period begins; the last one is current.
    All windows run over one sort per order and look one row back or ahead.
    """
    seen = (
        changes.select("order_id", "order_status", parse_timestamp("extracted_at").alias("at"), *_others(changes))
        .where(F.col("at").isNotNull())
        .distinct()
    )
    by_time = Window.partitionBy("order_id").orderBy("at", "order_status")
    numbered = seen.select(
        "order_id",
        "order_status",
        "at",
        F.row_number().over(by_time).alias("number"),
        F.lag("order_status").over(by_time).alias("before"),
        F.count(F.lit(1)).over(Window.partitionBy("order_id")).alias("total"),
    )
    starts = numbered.where((F.col("number") == 1) | ~F.col("order_status").eqNullSafe(F.col("before")))
    return starts.select(
        "order_id",
        "order_status",
        F.col("at").alias("valid_from"),
        F.lead("at").over(by_time).alias("valid_to"),
        F.lead("at").over(by_time).isNull().alias("is_current"),
        (F.coalesce(F.lead("number").over(by_time), F.col("total") + 1) - F.col("number")).cast("bigint").alias("extracts"),
    )


def _others(changes: DataFrame) -> list[str]:
    """The columns that tell apart extracts of one order and time, so that only exact copies are dropped."""
    return [c for c in changes.columns if c not in ("order_id", "order_status", "extracted_at")]


def differences(loaded: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key, column_name, loaded_value, newer_value`` for every value in which the latest extract differs.

    Text is compared as stored and money to the cent.  A key that isn't loaded
    gives one row without column and values.
    """
    values = [c for c in loaded.columns if c not in key]

    def shown(side: str, column: str) -> F.Column:
        value = F.col(f"{side}.{column}")
        return money(value).cast("string") if column in MONEY_COLUMNS else value.cast("string")

    pairs = latest_rows(changes, key).alias("newer").join(
        loaded.distinct().withColumn("known", F.lit(True)).alias("loaded"), list(key), "left"
    )
    each = [
        F.struct(F.lit(c).alias("column_name"), shown("loaded", c).alias("loaded_value"), shown("newer", c).alias("newer_value"))
        for c in values
    ]
    unknown = F.array(F.struct(*(F.lit(None).cast("string").alias(n) for n in ("column_name", "loaded_value", "newer_value"))))
    differing = F.filter(F.array(*each), lambda v: ~v["loaded_value"].eqNullSafe(v["newer_value"]))
    return pairs.select(*key, F.inline(F.when(F.col("known"), differing).otherwise(unknown)))


def late_rate_restatements(changes: DataFrame) -> DataFrame:
    """Each purchase month's late-delivery share as reports on the first of every month would have shown it.

    A state of an order holds from the first report after its extract to the last one
    before the next state.  Each state adds its order to the reports from there on
    and takes the previous state away, so the running sums per purchase month give
    every report without listing an order once per report.
    """
    at = parse_timestamp("extracted_at")
    report = F.add_months(F.trunc(at.cast("date"), "month"), 1)
    # A report sees the extracts taken before its day, so one of the first of a month waits for the next report.
    states = changes.select(
        "order_id",
        report.alias("report_date"),
        F.struct(
            at.alias("at"),
            "order_status",
            month_key(parse_timestamp("order_purchase_timestamp")).alias("month"),
            parse_timestamp("order_delivered_customer_date").alias("delivered_at"),
            parse_timestamp("order_estimated_delivery_date").alias("estimated"),
        ).alias("state"),
    ).where("report_date IS NOT NULL")
    newest = states.groupBy("order_id", "report_date").agg(F.max("state").alias("state"))
    arrived = (F.col("state.order_status") == "delivered") & F.col("state.delivered_at").isNotNull()
    late = arrived & (calendar_days("state.estimated", "state.delivered_at") > 0)
    shown = newest.select(
        "order_id",
        "report_date",
        F.struct(
            F.col("state.month").alias("order_month"),
            F.coalesce(arrived, F.lit(False)).cast("int").alias("delivered"),
            F.coalesce(late, F.lit(False)).cast("int").alias("late"),
        ).alias("now"),
    ).withColumn("before", F.lag("now").over(Window.partitionBy("order_id").orderBy("report_date")))
    signed = [F.struct(F.lit(1).alias("sign"), F.col("now").alias("s")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("s"))]
    steps = (
        shown.select("report_date", F.inline(F.array(*signed)))
        .where("s.order_month IS NOT NULL")
        .groupBy("report_date", F.col("s.order_month").alias("order_month"))
        .agg(*(F.sum(F.col("sign") * v).alias(n) for n, v in (("orders", F.lit(1)), ("delivered", F.col("s.delivered")), ("late", F.col("s.late")))))
    )
    # One row per report and month from here on.
    ends = states.agg(F.min("report_date").alias("first"), F.max("report_date").alias("last"))
    reports = ends.where("first IS NOT NULL").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("report_date"))
    grid = steps.groupBy("order_month").agg(F.min("report_date").alias("since")).join(
        F.broadcast(reports), F.col("report_date") >= F.col("since")
    )
    so_far = Window.partitionBy("order_month").orderBy("report_date")
    figures = ("orders", "delivered", "late")
    return (
        grid.join(steps, ["report_date", "order_month"], "left")
        .select("report_date", "order_month", *(F.sum(F.coalesce(n, F.lit(0))).over(so_far).alias(n) for n in figures))
        .where("orders > 0")
        .withColumn("late_pct", pct("late", "delivered"))
    )
