"""Positions from bucketed prefix counts equal brute-force counts."""

from __future__ import annotations

from orderlens.operators.ranking import value_positions


def test_positions_match_brute_force(spark):
    # Made-up values with ties, a null and more distinct values than buckets.
    values = [v % 37 for v in range(500)] + [5, 5, 5, None]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.v: (r.below, r.equal, r.total) for r in value_positions(df, "v", buckets=4).collect()}
    present = [v for v in values if v is not None]
    for v in set(present):
        assert got[v] == (sum(x < v for x in present), present.count(v), len(present))
    assert None not in got
