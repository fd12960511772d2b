"""Compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("trip_records", "trip_lines", "trip_files", "taxi_zones")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(records, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in records), key=_key)


def assert_same(spark_df, con, sql: str, places: int = 6, rel: float = 1e-9):
    """Same multiset of rows, floats equal to ``rel`` relative tolerance."""
    got = [tuple(r) for r in spark_df.collect()]
    want = con.sql(sql).fetchall()
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g, w = rows_of(got, 12), rows_of(want, 12)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -places), (a, b)
            else:
                assert x == y, (a, b)
