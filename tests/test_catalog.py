"""Publishing tables over whatever holds their name."""

from __future__ import annotations

import uuid

import pytest

from orderlens.sources import catalog
from orderlens.sources.layout import write_join_layout


@pytest.fixture
def database(spark):
    name = f"shop_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_replaces_a_plain_table(spark, database, tmp_path):
    spark.range(3).write.saveAsTable(f"{database}.sales")
    for rows in (5, 7):
        catalog.publish(spark.range(rows), "sales", str(tmp_path), database)
        assert spark.table(f"{database}.sales").count() == rows
    kept = [t.name for t in spark.catalog.listTables(database) if t.name.startswith("sales_v_")]
    assert 3 in {spark.table(f"{database}.{t}").count() for t in kept}


def test_a_failed_write_or_switch_leaves_a_plain_table_readable(spark, database, tmp_path, monkeypatch):
    spark.range(3).write.saveAsTable(f"{database}.sales")
    with pytest.raises(Exception):
        catalog.publish(spark.range(5).selectExpr("raise_error('broken row') AS id"), "sales", str(tmp_path), database)
    assert spark.table(f"{database}.sales").count() == 3
    with pytest.raises(Exception):
        catalog.show_version(spark, "sales", "no_such_version", database)
    assert spark.table(f"{database}.sales").count() == 3


def test_layout_replaces_a_plain_table(spark, database, tmp_path):
    spark.range(1).write.saveAsTable(f"{database}.sellers")
    sellers = spark.createDataFrame([("s", "SP"), ("s", "SP")], "seller_id string, seller_state string")
    report = write_join_layout({"sellers": sellers}, str(tmp_path), 2, {"sellers": "seller_id"}, database)
    assert [r.rows for r in report.collect()] == [1] and spark.table(f"{database}.sellers").columns == sellers.columns
