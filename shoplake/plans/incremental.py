"""Incremental daily revenue: merge newly arrived items by recomputing touched days.

Only the days a batch of new items touches are recomputed, from every item of
those days (stored and new); all other stored days are kept as they are. The
result is swapped in as a new version of the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplake.functions import utc_date
from shoplake.operators import bronze, gold, silver
from shoplake.sources.tables import Warehouse
from shoplake.streaming.daily_revenue import between_days, merge_days, on_days


def touched_days(batch_items: DataFrame) -> list:
    """Distinct UTC days (NULL included) of a batch of raw items; at most one per calendar day."""
    return [r[0] for r in batch_items.select(utc_date("created_at")).distinct().collect()]


def merge_daily_revenue(wh: Warehouse, namespace: str, all_items: DataFrame, batch_items: DataFrame,
                        products: DataFrame, table: str = "daily_revenue") -> DataFrame:
    """Upsert the days ``batch_items`` touch into the stored daily table; return it.

    ``all_items`` holds every item (stored and new). The range of touched days is a
    plain filter on ``created_at``, which reaches the scan and skips files outside it.
    """
    days = touched_days(batch_items)
    current = wh.read(table, namespace) if wh.exists(table, namespace) else None
    if not days:
        return current
    items = on_days(all_items.where(between_days(days)).withColumn("_day", utc_date("created_at")), "_day", days).drop("_day")
    recomputed = gold.daily_revenue(
        silver.stg_order_items(bronze.bronze_order_items(items), bronze.bronze_products(products))
    )
    wh.write(merge_days(current, recomputed, days), table, namespace,
             description="Daily revenue, merged incrementally by touched day.")
    return wh.read(table, namespace)


def store_daily_revenue(wh: Warehouse, namespace: str, items: DataFrame, products: DataFrame,
                        table: str = "daily_revenue") -> DataFrame:
    """Replace the stored daily table with daily revenue over ``items``."""
    daily = gold.daily_revenue(
        silver.stg_order_items(bronze.bronze_order_items(items), bronze.bronze_products(products))
    )
    wh.write(daily, table, namespace)
    return wh.read(table, namespace)


__all__ = ["merge_daily_revenue", "store_daily_revenue", "touched_days"]
