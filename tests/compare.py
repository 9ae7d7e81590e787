"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

STAR_TABLES = ("dim_date", "dim_supplier", "dim_product", "dim_store", "fact_sales", "fact_inventory", "fact_delivery", "events")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STAR_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, Decimal):
        return ("n", float(v), v)
    if isinstance(v, (int, float)):
        return ("n", float(v), None)
    if v is None:
        return ("0",)
    return ("s", v)


def _sort_key(row):
    out = []
    for v in row:
        if v[0] == "0":
            out.append((0, 0))
        elif v[0] == "n":
            out.append((1, 0 if math.isnan(v[1]) else v[1]))
        else:
            out.append((2, str(v[1])))
    return out


def _same(a, b, rel=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        if a[2] is not None and b[2] is not None:
            return a[2] == b[2]
        if math.isnan(a[1]) or math.isnan(b[1]):
            return math.isnan(a[1]) and math.isnan(b[1])
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a[1:] == b[1:]


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} expected"
    if not ordered:
        got.sort(key=_sort_key)
        exp.sort(key=_sort_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert all(_same(x, y) for x, y in zip(g, e)), f"row {i}: {g} != {e}"
