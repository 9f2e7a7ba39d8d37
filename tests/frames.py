"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("salary", "employee", "department", "payment_feed", "department_assignment")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return _cell(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def _sort_key(c):
    if isinstance(c, float):
        return (False, f"{c:.6g}")
    return (c is None, str(c))


def _rows(records: list[tuple]) -> list[tuple]:
    out = [tuple(_cell(c) for c in r) for r in records]
    return sorted(out, key=lambda r: tuple(_sort_key(c) for c in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, _rows([tuple(r) for r in df.collect()])


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), _rows(rel.fetchall())


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    cols, got = spark_rows(df)
    want_cols, want = duck_rows(con, sql)
    assert cols == want_cols, f"columns {cols} != {want_cols}"
    assert len(got) == len(want), f"{len(got)} rows != {len(want)}"
    for a, b in zip(got, want):
        assert _close(a, b), f"first difference: {a} != {b}"
