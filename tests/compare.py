"""Run a reference DuckDB statement over a table folder and compare results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "shop_orders", "customers", "order_items", "order_payments",
    "order_reviews", "products", "sellers", "category_translation",
)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str, ordered: bool = False) -> int:
    """Assert a Spark DataFrame equals the reference statement's result.

    Returns the row count.  Columns must match by name and order; rows are
    compared as multisets unless ``ordered``.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(x) for x in r) for r in s_rows]
    d = [tuple(_norm(x) for x in r) for r in d_rows]
    if not ordered:
        s, d = sorted(s, key=_key), sorted(d, key=_key)
    if s != d:
        missing = [r for r in d if r not in s][:5]
        extra = [r for r in s if r not in d][:5]
        raise AssertionError(f"{len(s)} vs {len(d)} rows; only in reference: {missing}; only in spark: {extra}")
    return len(s)
