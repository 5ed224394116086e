"""Comparison of Spark results with DuckDB results, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["quote_payloads", "quote_log", "vendor_bars", "bar_frames", "stored_bars",
          "fetch_requests", "archive_bars"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False, limit: int = 5):
    """Empty list when the results agree; else a few differing row pairs."""
    if len(spark_rows) != len(duck_rows):
        return [("row count", len(spark_rows), len(duck_rows))]
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = duck_rows if ordered else sorted(duck_rows, key=_key)
    out = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            out.append((x, y))
            if len(out) >= limit:
                break
    return out
