"""Helpers shared by the tests: a DuckDB connection over the raw tables and
order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ["txn_rows", "rep_roster", "file_manifest", "country_regions"]


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the raw tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def normalize(value):
    """A comparable, hashable form of one result value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, int):
        return ("num", Decimal(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("float", round(value, 9))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def normalized_rows(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(spark_result, duck_result, limit: int = 5) -> str:
    """Empty when both row multisets are equal; otherwise a short description."""
    a, b = normalized_rows(spark_result), normalized_rows(duck_result)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
