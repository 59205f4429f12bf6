"""Comparison helpers for tests."""

from __future__ import annotations

import math
import os

import duckdb

LANDED_TABLES = ("order_lines", "product_catalog", "order_extract", "product_extract")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables as views under their names."""
    con = duckdb.connect()
    for t in LANDED_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    return sorted(map(repr, got)) == sorted(map(repr, expected))
