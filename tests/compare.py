"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["messages", "raw_lines", "readings", "events"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(sorted(value)) if value and isinstance(value[0], tuple) else tuple(value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.unix_micros(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return [tuple(_norm(v) for v in row) for row in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def same_rows(got: list[tuple], expected: list[tuple], float_cols: set[int] | None = None) -> bool:
    """Equal as multisets, floats within a relative 1e-9."""
    if len(got) != len(expected):
        return False
    float_cols = float_cols or {
        i for i, v in enumerate(expected[0] if expected else ()) if isinstance(v, float)
    }

    def key(row):
        return _key(tuple(v for i, v in enumerate(row) if i not in float_cols))

    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        if not all(_close(a, b) for a, b in zip(g, e)):
            return False
    return True
