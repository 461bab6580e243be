"""Comparing a Spark result with a DuckDB oracle query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

SOURCE_TABLES = ("order_items", "products", "shop_users", "shop_orders", "web_events", "inventory_items")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def difference(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both give the same columns and the same multiset of rows."""
    cols_s, got = rows_of_spark(spark_df)
    cols_d, want = rows_of_sql(con, sql)
    if list(cols_s) != list(cols_d):
        return f"columns differ: {cols_s} vs {cols_d}"
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"{sum((got - want).values())} unexpected e.g. {extra}; {sum((want - got).values())} missing e.g. {missing}")
