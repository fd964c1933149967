"""Compare a Spark DataFrame with the rows of a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (np.floating, float)):
        f = float(v)
        return "nan" if math.isnan(f) else f
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    try:
        if v != v:  # pandas NA / NaT
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    got = rel.columns
    assert [c.lower() for c in got] == [c.lower() for c in cols], f"columns {got} != {cols}"
    return [tuple(_norm(x) for x in row) for row in rel.fetchall()]


def assert_same_rows(df, con, sql, tol=1e-9, keys=None):
    cols, left = rows_of_spark(df)
    right = rows_of_duck(con, sql, cols)
    assert len(left) == len(right), f"row count spark={len(left)} sql={len(right)}"
    if keys:
        idx = [cols.index(k) for k in keys]
        def key(r):
            return _sort_key([r[i] for i in idx])

    else:
        key = _sort_key
    left.sort(key=key)
    right.sort(key=key)
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b, tol)]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} sql={bad[0][1]}"
