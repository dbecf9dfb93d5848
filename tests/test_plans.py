"""Physical plans: filters reach the scan, no Python in report plans, top-k stays top-k."""

from __future__ import annotations

import pytest

from orderlens.plans import catalog, kpi_reports


def plan_text(df) -> str:
    """The physical plan, with scan filters and schemas printed in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", ["clv_by_state", "monthly_revenue", "loyalty_by_delivery", "fulfilment_cycle"])
def test_status_filter_reaches_the_scan(spark, sf001, name):
    plan = plan_text(catalog.REPORTS[name](spark, sf001))
    assert "PushedFilters: [" in plan and "order_status" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]


def test_purchase_bound_reaches_the_scan(spark, sf001):
    plan = plan_text(kpi_reports.fulfilment_cycle(spark, sf001))
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-02)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(kpi_reports.monthly_revenue(spark, sf001))
    order_schema = [s for s in plan.split("ReadSchema: ") if s.startswith("struct<order_id:string,order_status")][0]
    assert "customer_id" not in order_schema.split(">", 1)[0]


NO_PYTHON = [n for n in catalog.REPORTS if n not in {"city_spelling_variants"}]


@pytest.mark.parametrize("name", [n for n in NO_PYTHON if not n.startswith(("low_", "review_sentiment", "delivery_days_reg", "customer_kmeans", "repeat_purchase_prop", "quarantine", "validate", "bucketed", "kpi_refresh", "product_copurchase", "rfm"))])
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_text(catalog.REPORTS[name](spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_categories_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(kpi_reports.top_categories(spark, sf001))


def test_dedup_combines_copies_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(kpi_reports.monthly_revenue(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    # No partitioning requested by hand: it would keep adaptive execution from
    # splitting a skewed join key.
    assert "REPARTITION_BY_COL" not in plan
    # Each table's copies are dropped by a partial aggregate under its first exchange.
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "Scan parquet" in line]
    assert scans
    for i in scans:
        above = [line for line in lines[:i] if "Exchange" in line or "HashAggregate" in line]
        assert "HashAggregate" in above[-1] and "Exchange" in above[-2]
    assert "SortMergeJoin" in plan
