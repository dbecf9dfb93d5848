"""The per-column profile of every table against per-column DuckDB counts."""

from __future__ import annotations

import duckdb
import pytest

from orderlens.plans import quality_reports
from orderlens.sources.tables import TABLE_KEYS

TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_matches_column_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.table_name, r.column_name): r for r in quality_reports.profile_all_extracts(spark, folder).collect()}
    con = duckdb.connect()
    for table in TABLE_KEYS:
        con.execute(f"CREATE OR REPLACE VIEW x AS SELECT DISTINCT * FROM read_parquet('{folder}/{table}.parquet')")
        rows = con.execute("SELECT COUNT(*) FROM x").fetchone()[0]
        for i, (name, kind) in enumerate(con.execute("SELECT column_name, column_type FROM (DESCRIBE x)").fetchall()):
            c = f'"{name}"'
            if kind == "VARCHAR":
                present = f"{c} IS NOT NULL AND {c} NOT IN {TOKENS}"
            elif kind in ("DOUBLE", "FLOAT"):
                present = f"{c} IS NOT NULL AND NOT isnan({c})"
            else:
                present = f"{c} IS NOT NULL"
            n, d = con.execute(
                f"SELECT COUNT(*) FILTER (WHERE {present}), COUNT(DISTINCT CASE WHEN {present} THEN {c} END) FROM x"
            ).fetchone()
            r = got[(table, name)]
            assert (r.position, r.row_count, r.non_null_count, r.distinct_count) == (i + 1, rows, n, d)
    assert len(got) == sum(len(spark.read.parquet(f"{folder}/{t}.parquet").columns) for t in TABLE_KEYS)
