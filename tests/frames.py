"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from conftest import TABLES


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck_connection(data_dir)
    try:
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "isoformat"):
        return str(pd.Timestamp(value)) if not isinstance(value, str) else value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return out


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, tuple):
            key.append((1, repr(v)))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (
            isinstance(a, tuple)
            and isinstance(b, tuple)
            and len(a) == len(b)
            and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
        )
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, doubles compared with a tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(_rows(got), key=_sort_key)
    b = sorted(_rows(expected), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for j, (va, vb) in enumerate(zip(ra, rb)):
            assert _close(va, vb, rel, abs_tol), f"row {i} column {got.columns[j]}: {va!r} != {vb!r}\n{ra}\n{rb}"
