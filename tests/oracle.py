"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("telemetry", "telemetry_lines", "actual_exports", "forecast_models")
REL_TOL = 1e-7
ABS_TOL = 1e-6


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _plain(v):
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    """Floats coarsened to 6 significant digits so rows that agree within tolerance sort alike."""
    def coarse(v):
        if isinstance(v, float):
            return ("f", "nan" if math.isnan(v) else float(f"{v:.6g}"))
        if isinstance(v, tuple):
            return ("t", tuple(coarse(x) for x in v))
        return (type(v).__name__, v)
    return repr(tuple(coarse(v) for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def rows_of_spark(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(root, sql):
    rows = duck(root).execute(sql).fetchall()
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=_sort_key)


def assert_same(df, root, sql):
    got = rows_of_spark(df)
    want = rows_of_sql(root, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
