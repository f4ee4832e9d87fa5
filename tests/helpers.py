"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("tracking", "tracking_resends", "publishers", "job_posts", "campaign_rollup", "etl_runs")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return ("f", v)
    if v is None:
        return ("null",)
    return ("v", v)


def _sort_key(row):
    return tuple(
        (0, "") if x == ("null",) else (1, round(x[1], 6) if x[0] == "f" else str(x))
        for x in row
    )


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] == "f" and b[0] == "f":
        if math.isnan(a[1]) and math.isnan(b[1]):
            return True
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "f" and b[0] == "v" or a[0] == "v" and b[0] == "f":
        return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, key_len=None):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            assert _close(x, y), f"{ra} != {re_}"


def assert_matches_sql(df, base_dir, sql):
    con = duck(base_dir)
    assert_same_rows(spark_rows(df), duck_rows(con, sql))
