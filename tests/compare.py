"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = ["raw_customers", "raw_products", "raw_orders", "raw_order_lines", "api_responses"]


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False,
         limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB statement (empty when equal)."""
    problems = []
    names, expected = sql_rows(con, sql)
    if list(df.columns) != names:
        problems.append(f"columns differ: spark={df.columns} duckdb={names}")
        return problems
    got = rows_of(df)
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    if len(got) != len(expected):
        problems.append(f"row counts differ: spark={len(got)} duckdb={len(expected)}")
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    for g, e in mismatches[:limit]:
        problems.append(f"spark={g}\n duckdb={e}")
    if len(got) != len(expected) and not mismatches:
        extra = got[len(expected):] or expected[len(got):]
        problems.extend(str(r) for r in extra[:limit])
    return problems
