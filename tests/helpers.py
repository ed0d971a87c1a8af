"""Comparison helpers: run reference SQL in DuckDB and compare with Spark."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["ratings", "movies", "viewers", "genres", "landing_lines"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def duckdb_records(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "Inf" if v > 0 else "-Inf"
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(r: tuple) -> tuple:
    return tuple((x is None, isinstance(x, str), x if x is not None else 0) for x in r)


def _rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in rec) for rec in records), key=_sort_key)


def _num(x):
    if isinstance(x, bool):
        return x
    if isinstance(x, (int, float)):
        return float(x)
    return x


def assert_same_rows(spark_df, sql: str, tables_dir: str, tol: float = 1e-6) -> int:
    """Assert that the Spark result and the SQL result hold the same rows.

    Rows are compared as multisets after rounding doubles to 6 places;
    returns the number of rows.
    """
    con_rows = duckdb_records(sql, tables_dir)
    cols, want_recs = con_rows
    assert list(spark_df.columns) == cols, (list(spark_df.columns), cols)
    a = _rows([tuple(_num(x) for x in r) for r in spark_df.collect()])
    b = _rows([tuple(_num(x) for x in r) for r in want_recs])
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (ra, rb)
            else:
                assert x == y or (x is None and y is None), (ra, rb)
    return len(a)
