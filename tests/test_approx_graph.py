"""Approximate summaries against exact counts, and components against union-find."""

from __future__ import annotations

import bisect
from collections import defaultdict

from orderlens.plans import delivery_reports, graph_reports
from tests.compare import duckdb_rows


def exact(sql: str, folder: str) -> dict:
    _, rows = duckdb_rows(sql, folder)
    return {r[0]: r[1:] for r in rows}


def test_approx_buyers_within_two_percent(spark, sf001):
    got = {r.order_month: r for r in graph_reports.approx_buyers_by_month(spark, sf001).collect()}
    want = exact(
        """
        WITH o AS (SELECT DISTINCT * FROM shop_orders), c AS (SELECT DISTINCT * FROM customers),
             i AS (SELECT DISTINCT * FROM order_items)
        SELECT strftime(try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m'),
               COUNT(DISTINCT o.order_id), COUNT(DISTINCT c.customer_unique_id), COUNT(DISTINCT i.product_id)
        FROM o JOIN c ON o.customer_id = c.customer_id JOIN i ON o.order_id = i.order_id GROUP BY 1
        """,
        sf001,
    )
    assert set(got) == set(want)
    for month, (orders, buyers, products) in want.items():
        row = got[month]
        assert row.orders == orders
        assert abs(row.buyers_estimate - buyers) <= 0.02 * buyers
        assert abs(row.products_estimate - products) <= 0.02 * products


def test_heavy_products_thresholds(spark, sf001):
    got = {r.product_id: r.lines_estimate for r in graph_reports.approx_top_products(spark, sf001).collect()}
    counts = exact("SELECT product_id, COUNT(*) FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1", sf001)
    n = sum(c[0] for c in counts.values())
    for product, (c,) in counts.items():
        if c >= 0.01 * n:
            assert product in got
        if c < 0.0025 * n:
            assert product not in got
    for product, estimate in got.items():
        assert abs(estimate - counts[product][0]) <= 0.001 * n
    assert got


def _rank_ok(values: list[float], q: float, v: float) -> bool:
    values = sorted(values)
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    target, slack = q * len(values), 0.01 * len(values) + 1
    return v in values and lo - slack <= target <= hi + slack


def test_price_quantile_ranks(spark, sf001):
    got = graph_reports.approx_price_quantiles_by_category(spark, sf001).collect()
    _, rows = duckdb_rows(
        """SELECT p.product_category_name, i.price FROM (SELECT DISTINCT * FROM order_items) i
           JOIN products p ON i.product_id = p.product_id WHERE i.price IS NOT NULL""",
        sf001,
    )
    groups = defaultdict(list)
    for cat, price in rows:
        groups[cat].append(price)
    assert len(got) == len(groups)
    for r in got:
        values = groups[r.product_category_name]
        assert r.lines == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert _rank_ok(values, q, v)


def test_delivery_days_quantile_ranks(spark, sf001):
    got = delivery_reports.delivery_days_quantiles(spark, sf001).collect()
    _, rows = duckdb_rows(
        """WITH o AS (SELECT DISTINCT * FROM shop_orders)
           SELECT strftime(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m'),
                  date_diff('second', try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'),
                            try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')) / 86400.0
           FROM o WHERE order_status = 'delivered'
             AND regexp_full_match(order_delivered_customer_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
             AND try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL""",
        sf001,
    )
    groups = defaultdict(list)
    for month, days in rows:
        groups[month].append(days)
    assert {r.order_month for r in got} == set(groups)
    for r in got:
        values = groups[r.order_month]
        assert r.orders == len(values)
        close = min(values, key=lambda x: abs(x - r.median_days))
        assert abs(close - r.median_days) < 1e-9 and _rank_ok(values, 0.5, close)
        close = min(values, key=lambda x: abs(x - r.p90_days))
        assert abs(close - r.p90_days) < 1e-9 and _rank_ok(values, 0.9, close)


def test_components_match_union_find(spark, sf001):
    got = {r.product_id: r for r in graph_reports.product_copurchase_components(spark, sf001).collect()}
    _, rows = duckdb_rows("SELECT DISTINCT order_id, product_id FROM order_items", sf001)
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = defaultdict(list)
    for order, product in rows:
        by_order[order].append(product)
        find(product)
    for products in by_order.values():
        for p in products[1:]:
            a, b = find(products[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for p in parent:
        members[find(p)].add(p)
    orders = defaultdict(set)
    for order, product in rows:
        orders[find(product)].add(order)
    assert set(got) == set(parent)
    for p, r in got.items():
        root = find(p)
        assert r.component_id == min(members[root])
        assert r.component_size == len(members[root])
        assert r.component_orders == len(orders[root])


def _walk_fixed_point(rows, d=0.85):
    """Ranks and neighbour counts by brute force: every pair listed, the linear system solved directly."""
    import numpy as np

    by_order = defaultdict(set)
    for order, product in rows:
        by_order[order].add(product)
    products = sorted({p for _, p in rows})
    index = {p: i for i, p in enumerate(products)}
    n = len(products)
    weight = np.zeros((n, n))
    for members in by_order.values():
        for a in members:
            for b in members:
                if a != b:
                    weight[index[a], index[b]] += 1
    totals = weight.sum(axis=1)
    step = np.zeros((n, n))
    for q in range(n):
        step[q] = weight[q] / totals[q] if totals[q] > 0 else 1.0 / n
    rank = np.linalg.solve(np.eye(n) - d * step.T, np.full(n, (1 - d) / n))
    rank = rank / rank.sum()
    degree = (weight > 0).sum(axis=1)
    return {p: (rank[index[p]], int(degree[index[p]])) for p in products}


def _assert_ranks(got, want):
    assert set(got) == set(want)
    for p, (rank, degree) in want.items():
        assert got[p].degree == degree, p
        assert abs(got[p].rank - rank) <= max(1e-3 * rank, 1e-9), p


def test_rank_matches_linear_solve(spark, sf001):
    got = {r.product_id: r for r in graph_reports.product_copurchase_rank(spark, sf001).collect()}
    _, rows = duckdb_rows("SELECT DISTINCT order_id, product_id FROM order_items", sf001)
    _assert_ranks(got, _walk_fixed_point(rows))


def test_rank_with_large_and_split_orders(spark):
    from orderlens.operators import graph

    # Made-up order lines: repeated lines, a lone product, two orders above the
    # listing limit that share products, and one order cut into several parts.
    lines = [
        ("o1", "a"), ("o1", "b"), ("o1", "b"),
        ("o2", "b"), ("o2", "c"),
        ("o3", "z"),
        ("big1", "c"), ("big1", "d"), ("big1", "e"), ("big1", "f"),
        ("big2", "e"), ("big2", "f"), ("big2", "g"), ("big2", "h"), ("big2", "a"),
        ("o4", "g"), ("o4", "h"), ("o4", "i"),
        ("o5", "d"), ("o5", "x"), ("o5", "e"),
        ("huge", "p1"), ("huge", "p2"), ("huge", "p3"), ("huge", "p4"),
        ("huge", "p5"), ("huge", "p6"), ("huge", "p7"), ("huge", "i"),
    ]
    items = spark.createDataFrame(lines, "order_id string, product_id string")
    got = {
        r.product_id: r
        for r in graph.product_rank(items, listed_order_limit=3, part_rows=3).collect()
    }
    _assert_ranks(got, _walk_fixed_point(lines))


def test_pair_support_with_large_orders(spark):
    from itertools import combinations

    from orderlens.operators import graph

    # Made-up order lines: repeated lines, a null product, an order of one
    # product, pairs met only in small orders, only in large orders, and in both.
    lines = [
        ("o1", "a"), ("o1", "b"), ("o1", "b"), ("o1", None),
        ("o2", "a"), ("o2", "b"), ("o2", "c"),
        ("o3", "z"),
        ("o4", None),
        ("big1", "c"), ("big1", "d"), ("big1", "e"), ("big1", "f"), ("big1", "a"),
        ("big2", "c"), ("big2", "d"), ("big2", "e"), ("big2", "g"), ("big2", "h"),
        ("big3", "d"), ("big3", "e"), ("big3", "f"), ("big3", "g"), ("big3", "x"),
        ("o5", "g"), ("o5", "h"),
        ("o6", "a"), ("o6", "f"),
    ]
    items = spark.createDataFrame(lines, "order_id string, product_id string")
    got = [tuple(r) for r in graph.pair_support(items, listed_order_limit=3).collect()]

    orders = defaultdict(set)
    for order, product in lines:
        orders[order]
        if product is not None:
            orders[order].add(product)
    with_product = defaultdict(int)
    support = defaultdict(int)
    for members in orders.values():
        for p in members:
            with_product[p] += 1
        for a, b in combinations(sorted(members), 2):
            support[(a, b)] += 1
    n = len(orders)
    want = sorted(
        (
            (a, b, s, s / with_product[a], s * n / (with_product[a] * with_product[b]))
            for (a, b), s in support.items()
            if s >= 2
        ),
        key=lambda r: (-r[2], r[0], r[1]),
    )
    assert [r[:3] for r in got] == [r[:3] for r in want]
    for g, w in zip(got, want):
        assert abs(g[3] - w[3]) < 1e-12 and abs(g[4] - w[4]) < 1e-12


def test_walk_steps_shuffle_order_rows_once(spark):
    """Once by order, then the sums per product."""
    from orderlens.operators import graph

    rows = [("o1", 0, "a", False), ("o1", 0, "b", False), ("o2", 0, "b", False), ("o2", 0, "c", False)]
    edges = spark.createDataFrame(rows, "order_id string, _part int, product_id string, _split boolean")
    edges = edges.repartition("order_id", "_part").checkpoint()
    values = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 4.0)], "product_id string, _x double")
    sums = graph._link_sums(edges, values, 3, 0)
    assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert {r["product_id"]: r["_ax"] for r in sums.collect()} == {"a": 2.0, "b": 5.0, "c": 2.0}
