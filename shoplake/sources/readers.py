"""Source readers.

Each source is one Parquet dataset named ``<name>.parquet`` under a location folder.
Declared sources are projected to their declared columns and types, so extra
stored columns are ignored and a missing one fails early, before anything is
written. Undeclared sources (click-stream, inventory) pass through as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import SOURCE_COLUMNS, UNDECLARED_SOURCES

# Short source names accepted beside the stored names.
SOURCE_ALIASES = {"orders": "shop_orders", "users": "shop_users", "events": "web_events"}


class MissingColumnsError(ValueError):
    """A declared source column is not stored."""


def source_path(location: str, name: str) -> str:
    name = SOURCE_ALIASES.get(name, name)
    return f"{location.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, name: str, location: str) -> DataFrame:
    """A source exactly as stored."""
    return spark.read.parquet(source_path(location, name))


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Scan a named source: declared columns in declared order and types."""
    name = SOURCE_ALIASES.get(name, name)
    raw = read_raw(spark, name, location)
    if name in UNDECLARED_SOURCES:
        return raw
    if name not in SOURCE_COLUMNS:
        raise ValueError(f"unknown source {name!r}")
    declared = SOURCE_COLUMNS[name]
    stored = set(raw.columns)
    missing = [c for c, _ in declared if c not in stored]
    if missing:
        raise MissingColumnsError(f"source {name} lacks declared columns {missing}")
    types = dict(raw.dtypes)
    return raw.select(
        [F.col(c) if types[c] == t else F.col(c).cast(t).alias(c) for c, t in declared]
    )


def read_sources_validated(spark: SparkSession, location: str, fail_on_missing: bool = False) -> DataFrame:
    """One row per (source, column) declared or stored: present, missing or extra.

    Column lists come from the Parquet footers; the row count of each source is a
    metadata-only count. With ``fail_on_missing`` a missing declared column raises.
    """
    rows = []
    for name, declared in SOURCE_COLUMNS.items():
        raw = read_raw(spark, name, location)
        stored = raw.columns
        declared_names = [c for c, _ in declared]
        n = raw.count()
        for c in declared_names:
            rows.append((name, c, "present" if c in stored else "missing", n))
        for c in stored:
            if c not in declared_names:
                rows.append((name, c, "extra", n))
    result = spark.createDataFrame(rows, "source string, column_name string, status string, rows bigint")
    if fail_on_missing:
        missing = [(s, c) for s, c, st, _ in rows if st == "missing"]
        if missing:
            raise MissingColumnsError(f"declared columns missing: {missing}")
    return result


# Oracle SQL (DuckDB) for the pass-through sources.
READ_EVENTS_SOURCE_SQL = "SELECT * FROM web_events"
READ_INVENTORY_ITEMS_SOURCE_SQL = "SELECT * FROM inventory_items"
WRITE_TABLE_REPLACE_SQL = "SELECT * FROM products"


def _declared_values() -> str:
    rows = [f"('{src}', '{col}', {i})" for src, cols in SOURCE_COLUMNS.items() for i, (col, _) in enumerate(cols)]
    return ", ".join(rows)


READ_SOURCES_VALIDATED_SQL = f"""
WITH declared(source, column_name, pos) AS (VALUES {_declared_values()}),
stored AS (
  SELECT 'shop_orders' AS source, column_name FROM (DESCRIBE shop_orders)
  UNION ALL SELECT 'shop_users', column_name FROM (DESCRIBE shop_users)
  UNION ALL SELECT 'order_items', column_name FROM (DESCRIBE order_items)
  UNION ALL SELECT 'products', column_name FROM (DESCRIBE products)),
counts AS (
  SELECT 'shop_orders' AS source, count(*) AS n FROM shop_orders
  UNION ALL SELECT 'shop_users', count(*) FROM shop_users
  UNION ALL SELECT 'order_items', count(*) FROM order_items
  UNION ALL SELECT 'products', count(*) FROM products)
SELECT coalesce(d.source, s.source) AS source, coalesce(d.column_name, s.column_name) AS column_name,
       CASE WHEN d.column_name IS NULL THEN 'extra' WHEN s.column_name IS NULL THEN 'missing' ELSE 'present' END
         AS status,
       c.n AS rows
FROM declared d FULL OUTER JOIN stored s ON d.source = s.source AND d.column_name = s.column_name
JOIN counts c ON c.source = coalesce(d.source, s.source)
"""
