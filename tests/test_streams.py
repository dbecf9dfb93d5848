"""Streams fed with orders that change between files and within one batch.  All rows are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from orderlens.streaming import batches, jobs

COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]
BOUGHT = "2018-03-01 10:20:00"


def row(order: str, status: str, delivered: str | None = None, customer: str = "c") -> tuple:
    return (order, customer, status, BOUGHT, None, None, delivered, "2018-03-10 00:00:00")


@pytest.fixture
def feed(spark, tmp_path):
    """Adds files to a watched folder; ``folder(name)`` names the others a job needs."""
    schema = ", ".join(f"{c} string" for c in COLUMNS)

    class Feed:
        source = str(tmp_path / "in")
        files = 0

        def schema(self):
            return spark.createDataFrame([], schema).schema

        def add(self, *rows, extra=""):
            Feed.files += 1
            df = spark.createDataFrame(list(rows), schema + extra)
            df.coalesce(1).write.parquet(f"{self.source}/{Feed.files:03d}")
            return df.schema

        def folder(self, name):
            return str(tmp_path / name)

    return Feed()


def test_an_order_counts_as_delivered_once_it_is(spark, feed):
    def run():
        jobs.run_hourly_order_counts(spark, feed.source, feed.schema(), feed.folder("out"), feed.folder("ckpt"))
        return [tuple(r)[1:] for r in jobs.hourly_order_counts(spark, feed.folder("out")).collect()]

    feed.add(row("a", "shipped"), row("b", "shipped"), row("b", "delivered"), row("b", "delivered"))
    assert run() == [(2, 1, 0)]
    feed.add(row("a", "delivered"), row("c", "canceled"), row("a", "shipped"))
    assert run() == [(3, 2, 1)]


def test_the_first_late_row_makes_the_alert(spark, feed):
    def run():
        jobs.run_late_delivery_alerts(spark, feed.source, feed.schema(), feed.folder("out"), feed.folder("ckpt"))
        return {r.order_id: r.delay_days for r in jobs.late_delivery_alerts(spark, feed.folder("out")).collect()}

    # Two files taken in together: the earlier file's first late row counts.
    feed.add(row("a", "shipped"), row("a", "delivered", "2018-03-15 01:00:00"), row("a", "delivered", "2018-03-12 01:00:00"))
    feed.add(row("a", "delivered", "2018-03-11 01:00:00"), row("b", "delivered", "2018-03-09 01:00:00"))
    assert run() == {"a": 5}
    feed.add(row("a", "delivered", "2018-03-20 01:00:00"), row("b", "delivered", "2018-03-13 01:00:00"))
    assert run() == {"a": 5, "b": 3}
    assert run() == {"a": 5, "b": 3}


def test_current_orders_do_not_depend_on_files_or_restarts(spark, feed, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_AFTER", 3)
    draw = random.Random(2)
    states = [(*row(f"o{o}", f"state {n}"), f"2018-04-{n + 1:02d} 03:00:00") for o in range(20) for n in range(6)]
    rows = [*states, *draw.sample(states, 30), (*row("never", "x"), "2018-04-31 03:00:00")]
    draw.shuffle(rows)
    for part in range(5):
        schema = feed.add(*rows[part::5], extra=", extracted_at string")
        jobs.run_current_orders(spark, feed.source, schema, feed.folder("out"), feed.folder("ckpt"))
    found = jobs.current_orders(spark, feed.folder("out"))
    assert found.columns == [*COLUMNS, "extracted_at"]
    assert sorted(map(tuple, found.collect())) == sorted(s for s in states if s[2] == "state 5")
    assert len(batches.batch_folders(spark, feed.folder("out"))) < 5


def test_a_batch_stored_twice_counts_once(spark, tmp_path):
    target = str(tmp_path)
    for batch in (0, 1, 1, 2):
        batches.commit_batch(spark.createDataFrame([(batch,)], "n int"), target, batch)
    assert sorted(r.n for r in batches.read_batches(spark, target).collect()) == [0, 1, 2]
    assert [r.n for r in batches.read_batches(spark, target, 1).collect()] == [0]
    assert [r.n for r in batches.read_newest(spark, target).collect()] == [2]


def test_late_rows_withdraw_overdue_orders(spark, feed):
    def run(*rows):
        schema = feed.add(*rows, extra=", extracted_at string")
        jobs.run_overdue_orders(spark, feed.source, schema, feed.folder("out"), feed.folder("ckpt"))
        return {r.order_id: (r.closing_status, r.days_overdue) for r in jobs.overdue_orders(spark, feed.folder("out")).collect()}

    assert run((*row("a", "shipped"), "2018-03-09 03:00:00"), (*row("b", "shipped"), "2018-03-10 03:00:00")) == {}
    assert run((*row("b", "shipped"), "2018-03-11 03:00:00")) == {"a": (None, None), "b": (None, None)}
    assert run((*row("a", "delivered"), "2018-03-11 03:00:00"), (*row("b", "canceled"), "2018-03-14 03:00:00")) == {"b": ("canceled", 3)}


def test_repeated_rows_are_dropped_without_keeping_state(spark, feed):
    def run(name, key=None):
        jobs.run_distinct_rows(spark, feed.source, feed.schema(), feed.folder(name), feed.folder(f"{name}-ckpt"), key)
        return sorted((r.order_id or "", r.order_status) for r in jobs.read_table(spark, feed.folder(name)).collect())

    feed.add(row("a", "shipped"), row("a", "shipped"), row(None, "shipped"))
    assert run("rows") == [("", "shipped"), ("a", "shipped")]
    assert run("keys", ["order_id"]) == [("", "shipped"), ("a", "shipped")]
    feed.add(row("a", "shipped"), row("a", "delivered"), row(None, "shipped"), row("b", "shipped"), row("b", "shipped"))
    found = [("", "shipped"), ("a", "delivered"), ("a", "shipped"), ("b", "shipped")]
    assert run("rows") == found
    assert run("rows") == found
    assert run("keys", ["order_id"]) == [("", "shipped"), ("a", "shipped"), ("b", "shipped")]
    # A state store would be loaded and saved whole in every run.
    assert os.path.isdir(feed.folder("rows-ckpt") + "/offsets") and not os.path.exists(feed.folder("rows-ckpt") + "/state")


def test_a_review_of_an_order_is_kept_once(spark, tmp_path):
    source, target, quarantine, checkpoint = (str(tmp_path / name) for name in ("in", "out", "quarantine", "ckpt"))
    for n, rows in enumerate([[("r", "a", "good"), ("r", "b", "good"), (None, "a", "lost")], [("r", "a", "bad"), ("s", "a", "bad"), ("", "a", "lost")]]):
        df = spark.createDataFrame(rows, "review_id string, order_id string, review_comment_message string")
        df.coalesce(1).write.parquet(f"{source}/{n}")
        jobs.run_review_table(spark, source, df.schema, target, quarantine, checkpoint)
    assert sorted(map(tuple, jobs.read_table(spark, target).collect())) == [("r", "a", "good"), ("r", "b", "good"), ("s", "a", "bad")]
    assert spark.read.parquet(quarantine).count() == 2
    assert not os.path.exists(f"{checkpoint}/reviews/state")
