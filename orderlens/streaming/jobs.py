"""Structured Streaming jobs over extract files arriving in a folder.

Each ``run_*`` function starts one streaming query with an ``availableNow``
trigger: it processes every file that has arrived since the last run and
stops.  Progress (which files were read, and any deduplication or
aggregation state) lives in the query's checkpoint folder, so calling the
function again, after new files or after a crash, resumes exactly where the
previous run committed: no file is read twice and no row is lost or doubled.
Appending sinks are Spark's file sink, whose commit log makes each batch
visible once, or batches listed when complete (:mod:`orderlens.streaming.batches`).

Rows may arrive late by any amount, so no watermark drops them.  Tables of
distinct rows or keys need no state: each batch is compared with the rows
stored before it.  Where the latest row of a key counts, batches hold one row per
key and are merged when read.  Only the hourly counts keep deduplication state, which
grows with the number of distinct keys and is kept on disk by the RocksDB state store.  Rows arrive in the order of their files' times and names, and then of
their place in the file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.functions import calendar_days, mean, parse_timestamp
from orderlens.operators.changes import latest_rows
from orderlens.streaming.batches import commit_batch, merge_batches, read_batches, read_newest

# The state store that keeps deduplication keys on local disk, not in memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Files of ``source`` as a stream, oldest first, read with a fixed schema."""
    return (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .load(source)
    )


def _run(writer, checkpoint: str) -> None:
    """Take in all files there are.  A new stream keeps its state on disk; an old one keeps the store it began with."""
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB_PROVIDER)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _append_files(df: DataFrame, target: str, checkpoint: str) -> None:
    _run(df.writeStream.format("parquet").outputMode("append").option("path", target), checkpoint)


def _each_batch(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    _run(df.writeStream.outputMode(mode).foreachBatch(write), checkpoint)


#: When a row arrived, for comparison with other rows.
ARRIVAL = "_arrival"


def with_arrival(stream: DataFrame) -> DataFrame:
    """Rows of a Parquet file stream with their place in the order of arrival."""
    place = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    return stream.select("*", place.alias(ARRIVAL))


def _append_first_rows(arriving: DataFrame, key: list[str], target: str, checkpoint: str) -> None:
    """Add the first arriving row of every ``key`` that ``target`` does not hold yet."""

    def write(batch: DataFrame, batch_id: int) -> None:
        columns = [c for c in batch.columns if c != ARRIVAL]
        first = batch.groupBy(*key).agg(F.min(F.struct(ARRIVAL, *columns)).alias("first")).select("first.*").select(columns)
        if batch_id:
            first = first.join(read_batches(batch.sparkSession, target, batch_id).select(key), key, "left_anti")
        commit_batch(first, target, batch_id)

    _each_batch(arriving, write, checkpoint)


#: Whether the target already holds a row's key.
STORED = "_stored"


def _append_new_keys(arriving: DataFrame, key: list[str], target: str, checkpoint: str) -> None:
    """Add one arriving row of every ``key`` that ``target`` does not hold yet.  Nulls equal each other."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(STORED, F.lit(False))
        if batch_id:
            stored = read_batches(batch.sparkSession, target, batch_id).select(*key, F.lit(True).alias(STORED))
            rows = rows.unionByName(stored, allowMissingColumns=True)
        others = [F.first(c).alias(c) for c in batch.columns if c not in key]
        found = rows.groupBy(*key).agg(F.bool_or(STORED).alias(STORED), *others)
        commit_batch(found.where(~F.col(STORED)).select(batch.columns), target, batch_id)

    _each_batch(arriving, write, checkpoint)


# ---------------------------------------------------------------- distinct rows


def run_distinct_rows(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str, key: list[str] | None = None
) -> None:
    """Append each distinct row (or first row per ``key``) of the arriving files to ``target``."""
    rows = file_stream(spark, source, schema)
    _append_new_keys(rows, key or rows.columns, target, checkpoint)


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """The distinct rows stored so far (unfinished batches are ignored)."""
    return read_batches(spark, target)


# ------------------------------------------------------------ monthly revenue


def run_monthly_revenue_inputs(
    spark: SparkSession,
    orders_source: str,
    lines_source: str,
    orders_schema: StructType,
    lines_schema: StructType,
    target: str,
    checkpoint: str,
) -> None:
    """Keep distinct order rows and distinct line rows from the two streams.

    Lines may arrive long before or after their order, so the revenue
    report is computed from these two tables (see :func:`monthly_revenue_view`)
    rather than by a stream-stream join whose state would hold every row.
    """
    run_distinct_rows(spark, orders_source, orders_schema, f"{target}/orders", f"{checkpoint}/orders")
    run_distinct_rows(spark, lines_source, lines_schema, f"{target}/lines", f"{checkpoint}/lines")


def monthly_revenue_view(spark: SparkSession, target: str) -> DataFrame:
    """The monthly revenue report over the rows the two streams have committed."""
    from orderlens.operators.kpis import monthly_revenue

    orders = read_table(spark, f"{target}/orders").withColumn(
        "order_purchase_timestamp", parse_timestamp("order_purchase_timestamp")
    )
    lines = read_table(spark, f"{target}/lines")
    return monthly_revenue(
        orders.select("order_id", "order_status", "order_purchase_timestamp").distinct(),
        lines.select("order_id", "order_item_id", "price", "freight_value").distinct(),
    )


# --------------------------------------------------------- late delivery alerts


def late_rows(orders: DataFrame) -> DataFrame:
    """Order rows that show a late delivery, shaped as alerts."""
    delivered = parse_timestamp("order_delivered_customer_date")
    estimated = parse_timestamp("order_estimated_delivery_date").cast("date")
    delay = calendar_days(estimated, delivered)
    return orders.where((F.col("order_status") == "delivered") & delivered.isNotNull() & (delay > 0)).select(
        "order_id",
        "customer_id",
        estimated.alias("estimated_date"),
        delivered.alias("delivered_at"),
        delay.cast("int").alias("delay_days"),
        *([ARRIVAL] if ARRIVAL in orders.columns else []),
    )


def run_late_delivery_alerts(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str
) -> None:
    """Append one alert per late order, the first time any of its rows shows it late."""
    _append_first_rows(late_rows(with_arrival(file_stream(spark, source, schema))), ["order_id"], target, checkpoint)


def late_delivery_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts so far."""
    return read_batches(spark, target)


# ------------------------------------------------------------- review streams


def run_review_table(
    spark: SparkSession, source: str, schema: StructType, target: str, quarantine: str, checkpoint: str
) -> None:
    """Distinct (review_id, order_id) rows into ``target``; rows without both keys into ``quarantine``."""
    reviews = file_stream(spark, source, schema)
    keyed = (
        F.col("review_id").isNotNull()
        & F.col("order_id").isNotNull()
        & (F.length("review_id") > 0)
        & (F.length("order_id") > 0)
    )
    _append_new_keys(reviews.where(keyed), ["review_id", "order_id"], target, f"{checkpoint}/reviews")
    _append_files(reviews.where(~keyed), quarantine, f"{checkpoint}/quarantine")


def run_review_scores_daily(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str
) -> None:
    """Keep the distinct reviews of the arriving files; the daily report reads them.

    A review is its first arriving row per (review_id, order_id).
    """
    _append_first_rows(with_arrival(file_stream(spark, source, schema)), ["review_id", "order_id"], target, checkpoint)


def review_scores_daily_view(spark: SparkSession, target: str) -> DataFrame:
    """Daily review count, scored count, mean score and low scores, by creation day."""
    reviews = read_batches(spark, target).withColumn("day", parse_timestamp("review_creation_date").cast("date"))
    score = F.col("review_score")
    return (
        reviews.where(F.col("day").isNotNull())
        .groupBy(F.col("day").alias("review_day"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(score).alias("scored_reviews"),
            mean(score, 2).alias("avg_score"),
            F.count_if(score.isin(1, 2)).alias("low_score_reviews"),
        )
        .orderBy("review_day")
    )


# ---------------------------------------------------------- hourly order counts


def run_hourly_order_counts(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str
) -> None:
    """Keep hourly counts of distinct orders, delivered and canceled, current.

    An order counts in an hour if any of its rows names that purchase hour, and
    as delivered or canceled there once any of them has that status.  These
    facts are told apart before they are counted, so repeated rows add nothing.
    Each batch stores the whole (small) table anew.
    """
    ts = parse_timestamp("order_purchase_timestamp")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    status = F.when(F.col("order_status").isin("delivered", "canceled"), F.col("order_status"))
    facts = (
        file_stream(spark, source, schema)
        .select("order_id", hour.alias("hour_start"), F.explode(F.array_compact(F.array(F.lit("ordered"), status))).alias("fact"))
        .where("hour_start IS NOT NULL")
        .dropDuplicates(["order_id", "hour_start", "fact"])
    )
    names = {"orders": "ordered", "delivered": "delivered", "canceled": "canceled"}
    counts = facts.groupBy("hour_start").agg(*(F.count_if(F.col("fact") == fact).alias(name) for name, fact in names.items()))
    _each_batch(counts, lambda batch, batch_id: commit_batch(batch, target, batch_id), checkpoint, "complete")


def hourly_order_counts(spark: SparkSession, target: str) -> DataFrame:
    """The counts after the newest batch."""
    return read_newest(spark, target)


# --------------------------------------------------------- current order states


def run_current_orders(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str) -> None:
    """Take in changed orders (order columns and ``extracted_at``) that arrive late, repeated and out of order.

    Each batch keeps the latest state of its orders.  An older state may come in a
    later batch; it never wins, as :func:`current_orders` compares extract times.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(latest_rows(batch, ["order_id"]), target, batch_id)

    _each_batch(file_stream(spark, source, schema), write, checkpoint)
    merge_batches(spark, target, lambda rows: latest_rows(rows, ["order_id"]))


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    """Every order seen so far, as its latest extract showed it."""
    return latest_rows(read_batches(spark, target), ["order_id"])


# --------------------------------------------------------------- overdue orders

CLOSED = ("delivered", "canceled", "unavailable")


def order_deadlines(changes: DataFrame) -> DataFrame:
    """Per order, what decides whether it is overdue: its latest extract's facts and its earliest closing one.

    The result of several parts of the changes can be merged by :func:`merged_deadlines`.
    """
    at = parse_timestamp("extracted_at")
    estimated = parse_timestamp("order_estimated_delivery_date").cast("date")
    closing = F.when(F.col("order_status").isin(*CLOSED), F.struct(at.alias("at"), F.col("order_status").alias("status")))
    rows = changes.where(at.isNotNull()).select(
        "order_id", F.struct(at.alias("at"), "customer_id", estimated.alias("estimated")).alias("latest"), closing.alias("closing")
    )
    return merged_deadlines(rows)


def merged_deadlines(parts: DataFrame) -> DataFrame:
    return parts.groupBy("order_id").agg(F.max("latest").alias("latest"), F.min("closing").alias("closing"))


def run_overdue_orders(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str) -> None:
    """Take in changed orders and keep, per batch, what decides whether they are overdue."""

    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(order_deadlines(batch), target, batch_id)

    _each_batch(file_stream(spark, source, schema), write, checkpoint)
    merge_batches(spark, target, merged_deadlines)


def overdue_orders(spark: SparkSession, target: str) -> DataFrame:
    """Orders that had not closed by the day after their estimated day, once an extract of that day or later came in.

    Open orders are listed too.  An order leaves the list if a late row shows that it had closed in time.
    """
    parts = read_batches(spark, target)
    seen_until = parts.agg(F.max("latest.at").cast("date")).scalar()
    due = F.date_add("latest.estimated", 1)
    closed_on = F.col("closing.at").cast("date")
    return merged_deadlines(parts).where((due <= seen_until) & (closed_on.isNull() | (closed_on > due))).select(
        "order_id",
        "latest.customer_id",
        F.col("latest.estimated").alias("estimated_date"),
        closed_on.alias("closed_on"),
        F.col("closing.status").alias("closing_status"),
        F.datediff(closed_on, due).alias("days_overdue"),
    )
