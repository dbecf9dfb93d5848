"""Refreshing stored monthly revenue from changed orders and lines.  All rows are made up for the tests."""

from __future__ import annotations

import glob
import os

import pytest

from orderlens.operators.kpis import monthly_revenue
from orderlens.sources import monthly
from orderlens.sources.tables import parse_timestamps

ORDER = "order_id string, order_status string, order_purchase_timestamp string"
LINE = "order_id string, order_item_id int, price double, freight_value double"
JANUARY, FEBRUARY, MARCH, MAY = (f"2018-0{m}-10 08:00:00" for m in (1, 2, 3, 5))


@pytest.fixture
def store(spark, tmp_path):
    orders = [("a", "delivered", JANUARY), ("b", "shipped", FEBRUARY), ("c", "delivered", MARCH), ("c", "delivered", MARCH), ("d", "delivered", "soon")]
    lines = [("a", 1, 10.0, 1.0), ("a", 2, 5.0, None), ("b", 1, 7.0, 2.0), ("c", 1, 3.0, 0.5), ("d", 1, 1.0, 1.0), ("later", 1, 9.0, 1.0)]
    monthly.create_sales_store(spark.createDataFrame(orders, ORDER), spark.createDataFrame(lines, LINE), str(tmp_path))
    return str(tmp_path)


def changed_orders(spark, *rows):
    return spark.createDataFrame(list(rows), ORDER + ", extracted_at string")


def changed_lines(spark, *rows):
    return spark.createDataFrame(list(rows), LINE + ", extracted_at string")


def figures(df) -> dict:
    return {r.sales_month: (r.total_orders_volume, float(r.pure_sales_revenue), r["changed"]) for r in df.collect()}


def files_of(root: str, month: str) -> set[str]:
    return {f for f in glob.glob(f"{root}/**/*.parquet", recursive=True) if f"folder={month}" in f}


def in_full(spark, root: str) -> list:
    """The report computed from all stored rows."""
    orders = parse_timestamps(monthly.stored_rows(spark, root, monthly.ORDERS))
    return sorted(map(str, monthly_revenue(orders, monthly.stored_rows(spark, root, monthly.LINES)).collect()))


def test_moves_orders_between_months_and_leaves_others_alone(spark, store):
    untouched = files_of(store, "2018-02")
    orders = changed_orders(
        spark,
        ("a", "delivered", MAY, "2018-06-02 03:00:00"),
        ("a", "canceled", MAY, "2018-06-01 03:00:00"),
        ("a", "canceled", MAY, "not a time"),
        ("later", "shipped", MARCH, "2018-06-01 03:00:00"),
    )
    lines = changed_lines(spark, ("c", 1, 4.0, 0.5, "2018-06-01 03:00:00"), ("c", 2, 2.0, 0.0, "2018-06-01 03:00:00"))
    found = figures(monthly.apply_changes(spark, store, orders, lines))
    assert found == {None: (1, 1.0, False), "2018-02": (1, 7.0, False), "2018-03": (2, 15.0, True), "2018-05": (1, 15.0, True)}
    assert files_of(store, "2018-02") == untouched and untouched
    assert sorted(map(str, monthly.stored_revenue(spark, store).collect())) == in_full(spark, store)

    again = figures(monthly.apply_changes(spark, store, orders, lines))
    assert again == {month: (*rest, False) for month, (*rest, _) in found.items()}


def test_a_stopped_refresh_changes_nothing_and_can_run_again(spark, store, monkeypatch):
    before = in_full(spark, store)
    orders = changed_orders(spark, ("b", "delivered", JANUARY, "2018-06-01 03:00:00"))
    none = changed_lines(spark)
    with monkeypatch.context() as broken:
        broken.setattr(monthly, "_publish", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            monthly.apply_changes(spark, store, orders, none)
    assert in_full(spark, store) == before
    assert figures(monthly.apply_changes(spark, store, orders, none))["2018-01"] == (2, 22.0, True)


def test_no_changes(spark, store):
    found = figures(monthly.apply_changes(spark, store, changed_orders(spark), changed_lines(spark)))
    assert len(found) == 4 and not any(changed for *_, changed in found.values())


def test_months_hold_their_own_folders(spark, store):
    months = {f.month for f in monthly.current_folders(spark, store) if f.table_name == monthly.LINES}
    assert months == {"2018-01", "2018-02", "2018-03", monthly.UNDATED, monthly.UNPLACED}
    assert all(os.path.isdir(f.path) for f in monthly.current_folders(spark, store))
