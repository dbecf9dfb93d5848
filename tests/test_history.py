"""Status periods, visits, summaries, change points and the wide sales table against plain recomputations.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators import sketches
from orderlens.operators.approx import heavy_products
from orderlens.operators.changepoints import segments
from orderlens.operators.changes import latest_rows, order_status_history
from orderlens.operators.visits import last_visit_before_order
from orderlens.plans import history_reports, kpi_reports
from tests.compare import duckdb_rows


def test_returning_statuses_get_new_periods(spark):
    draw = random.Random(3)
    rows, expected = [], []
    for order in range(60):
        times = draw.sample(range(28), draw.randint(1, 12))
        states = sorted((t, draw.choice(["created", "approved", "shipped"])) for t in times)
        stamps = [(f"2018-05-{t + 1:02d} 03:00:00", s) for t, s in states]
        rows += [(str(order), s, at, "x") for at, s in stamps] * draw.randint(1, 2)
        periods = [list(g) for _, g in itertools.groupby(stamps, key=lambda x: x[1])]
        for period, following in zip(periods, [*periods[1:], None]):
            until = following[0][0] if following else None
            expected.append((str(order), period[0][1], period[0][0], until, following is None, len(period)))
    rows.append(("bad", "created", "2018-02-30 03:00:00", "x"))
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "order_id string, order_status string, extracted_at string, customer_id string")
    found = [(*r[:2], str(r[2]), str(r[3]) if r[3] else None, *r[4:]) for r in order_status_history(df).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_latest_rows_keep_text_as_it_is(spark):
    rows = [("a", "2018-01-01 00:00:00", " old"), ("a", "2018-01-02 00:00:00", None), ("a", "9", "bad time"), ("b", "", "bad time")]
    df = spark.createDataFrame(rows, "order_id string, extracted_at string, note string")
    assert [tuple(r) for r in latest_rows(df, ["order_id"]).collect()] == [("a", "2018-01-02 00:00:00", None)]


def test_visits_of_busy_buyers_and_ties(spark):
    draw = random.Random(4)
    buyers = ["busy"] * 6 + ["rare", "other"]
    visits = [(i, draw.choice(buyers), draw.randint(0, 40 * 24), i % 7 + 1) for i in range(700)]
    orders = [(f"o{i}", draw.choice([*buyers, "unknown", None]), draw.randint(0, 40 * 24)) for i in range(300)]

    def at(hours: str):
        return F.expr(f"timestamp_ntz'2018-01-01 00:00:00' + make_interval(0, 0, 0, 0, {hours})")

    placed = spark.createDataFrame(orders, "order_id string, customer_id string, h int").withColumn("order_purchase_timestamp", at("h"))
    people = spark.createDataFrame([(b, b) for b in {*buyers}], "customer_id string, customer_unique_id string")
    seen = spark.createDataFrame(visits, "visit_id bigint, customer_unique_id string, h int, pages_viewed int").withColumn("visited_at", at("h"))
    expected = {}
    for order, buyer, hour in orders:
        earlier = [(h, v, pages) for v, b, h, pages in visits if b == buyer and h < hour]
        h, visit, pages = max(earlier, default=(None, None, None))
        expected[order] = (visit, pages, (hour - h) * 3600 if earlier else None)
    found = last_visit_before_order(placed, people, seen).collect()
    assert {r.order_id: (r.visit_id, r.pages_viewed, r.seconds_before) for r in found} == expected and len(found) == len(orders)


@pytest.fixture(scope="module")
def many_lines(spark):
    """Lines of more products than a summary has counters; product ``p<n>`` for small n is frequent."""
    rare = F.concat(F.lit("r"), F.col("id") % 60_011)
    frequent = F.concat(F.lit("p"), F.floor(F.log2(F.col("id") % 1000 + 1)))
    return spark.range(400_000, numPartitions=8).select(
        F.when(F.col("id") % 4 == 0, frequent).otherwise(rare).alias("product_id"), (F.col("id") % 12).alias("month")
    )


def test_merged_product_summaries_stay_small_and_right(many_lines):
    exact = {r[0]: r[1] for r in many_lines.groupBy("product_id").count().collect()}
    stored = sketches.product_summaries(many_lines, "month").cache()
    assert stored.agg(F.max(F.length(F.col("summary.sketch")))).first()[0] < 1 << 20
    merged = {r.product_id: r.lines_estimate for r in sketches.frequent_products(stored, F.lit(0), "all").collect()}
    single = {r.product_id: r.lines_estimate for r in heavy_products(many_lines).collect()}
    for found in (merged, single):
        assert all(abs(n - exact[p]) <= 400 for p, n in found.items())
        assert {p for p, n in exact.items() if n >= 2400} <= set(found) <= {p for p, n in exact.items() if n >= 1600}


def test_yearly_products_from_stored_months(spark, sf001):
    _, rows = duckdb_rows(
        """SELECT year(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')), product_id, COUNT(*)
           FROM (SELECT DISTINCT * FROM order_items) JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id) GROUP BY ALL""",
        sf001,
    )
    totals = {}
    for year, _, n in rows:
        totals[year] = totals.get(year, 0) + n
    expected = {(y, p): n for y, p, n in rows if n >= 0.005 * totals[y]}
    assert {(r[0], r[1]): r[2] for r in history_reports.frequent_products_sketch(spark, sf001).collect()} == expected


def test_buyers_of_merged_days(spark):
    bought = spark.range(600_000, numPartitions=8).select(
        F.concat(F.lit("b"), F.col("id") % 400_000).alias("customer_unique_id"), F.floor(F.col("id") / 20_000).alias("day")
    )
    periods = sketches.buyers_by_period(sketches.buyer_summaries(bought), F.col("day") >= 15).collect()
    sides = {r.period: r.buyers for r in periods}
    df = spark.createDataFrame([(sides[False], sides[True])], "a binary, b binary")
    found = df.select(*sketches.buyers_in_common("a", "b")).first()
    # Days 0 to 14 hold buyers 0 to 299,999; the others 300,000 to 399,999 and 0 to 199,999.
    for estimate, exact in zip(found, (300_000, 300_000, 400_000, 200_000)):
        assert abs(estimate - exact) <= 0.02 * (exact if exact > 200_000 else 400_000)


def test_buyers_of_quarters(spark, sf001):
    _, rows = duckdb_rows(
        """SELECT strftime(t, '%Y-Q') || quarter(t), list(DISTINCT customer_unique_id) FROM (
             SELECT customer_unique_id, strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS t
             FROM (SELECT DISTINCT * FROM shop_orders) JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
             WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL) GROUP BY 1""",
        sf001,
    )
    buyers = {quarter: set(people) for quarter, people in rows}
    expected = {
        (a, b, len(buyers[a]), len(buyers[b]), len(buyers[a] | buyers[b]), len(buyers[a] & buyers[b]))
        for a, b in itertools.combinations(sorted(buyers), 2)
    }
    assert {tuple(r) for r in history_reports.buyers_any_period(spark, sf001).collect()} == expected


def best_cut(values: list[int]) -> list[int]:
    """Every way to cut the series, the cheapest first; ties go to fewer runs, then to earlier starts."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) if n > 1 else 0
    cuts = []
    for runs in range(1, n + 1):
        for inner in itertools.combinations(range(1, n), runs - 1):
            starts = [0, *inner]
            parts = [values[s:e] for s, e in zip(starts, [*inner, n])]
            spread = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts)
            cuts.append((round(spread + 3 * noise * math.log(n) * runs, 6), runs, starts))
    return min(cuts)[2]


def test_change_points_equal_exhaustive_search():
    draw = random.Random(6)
    for _ in range(150):
        values = [draw.choice([0, 5, 100]) + draw.randint(0, 3) for _ in range(draw.randint(1, 9))]
        assert segments(values) == best_cut(values), values


def test_change_points_find_jumps():
    draw = random.Random(8)
    values = [draw.randint(90, 110) + level for level in (0, 400, 150) for _ in range(20)]
    assert segments(values) == [0, 20, 40]
    assert segments([7] * 30) == [0] and segments([5]) == [0]


def test_runs_cover_every_month(spark, sf001):
    runs = history_reports.revenue_change_points(spark, sf001).collect()
    months = {}
    for r in runs:
        months[r.product_category] = months.get(r.product_category, 0) + r.months
    assert len(set(months.values())) == 1 and min(r.from_month for r in runs) == "2017-02"


def test_sales_table_is_read_by_month_and_adds_up(spark, sf001, tmp_path):
    history_reports.dashboard_order_lines(spark, sf001, str(tmp_path), "wide")
    table = spark.table("wide.order_lines")
    plan = table.where("purchase_month = '2018-03'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan
    files = table.where("purchase_month = '2018-03'").select(F.input_file_name()).distinct().collect()
    assert files and all("purchase_month=2018-03" in f[0] for f in files)
    sold = table.where("order_status IN ('delivered', 'shipped')").groupBy("purchase_month").agg(F.sum("price"))
    revenue = {r.sales_month: r.pure_sales_revenue for r in kpi_reports.monthly_revenue(spark, sf001).collect()}
    assert {r[0]: r[1] for r in sold.collect()} == revenue
