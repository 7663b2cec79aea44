"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["quote_history", "quote_files", "landed_responses", "range_responses", "currency_names", "orders"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if value is None:
        return ("null",)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (float, Decimal)):
        value = float(value)
        if math.isnan(value):
            return ("nan",)
        if value == 0:
            return ("f", 0.0)
        return ("f", float(f"{value:.{digits}g}"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, int):
        return ("i", value)
    if isinstance(value, dict):
        return ("m", tuple(sorted((k, _norm(v, digits)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("a", tuple(_norm(v, digits) for v in value))
    return ("s", str(value))


def rows_of(rows, digits=10):
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def spark_rows(df, digits=10):
    return rows_of([tuple(r) for r in df.collect()], digits)


def sql_rows(tables_dir: str, sql: str, digits=10):
    con = duck(tables_dir)
    try:
        return rows_of(con.execute(sql).fetchall(), digits)
    finally:
        con.close()


def assert_same(df, tables_dir, sql, digits=10):
    got = spark_rows(df, digits)
    want = sql_rows(tables_dir, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
