"""Distinct customers over sliding windows of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import sqltext as q
from shoplake.operators.sales import valid_sales

WINDOW_DAYS = (7, 30)


def rolling_active_customers(order_items: DataFrame) -> DataFrame:
    """Distinct buyers per day, and in the 7 and 30 days ending with it.

    A buyer active on a day counts in the windows that end on that day or soon after, up to their
    next active day, where counting starts anew. So each active day adds one buyer at its start and
    takes one away at its end, and the running sum over the calendar is the number of buyers. No row
    is copied for each day of a window.
    """
    sales = valid_sales(order_items).where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    active = sales.select("user_id", F.col("order_date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    ends = [F.least(F.date_add("day", n), following).alias(f"end_{n}") for n in WINDOW_DAYS]
    active = active.select("day", *ends)
    changes = active.groupBy("day").agg(F.count(F.lit(1)).alias("active_1d"))
    for n in WINDOW_DAYS:
        left = active.groupBy(F.col(f"end_{n}").alias("day")).agg(F.count(F.lit(1)).alias(f"left_{n}"))
        changes = changes.join(left, "day", "full")
    # One row for each day of the calendar at most.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = [(F.sum(F.coalesce("active_1d", F.lit(0)) - F.coalesce(f"left_{n}", F.lit(0))).over(so_far)).alias(f"active_{n}d") for n in WINDOW_DAYS]
    return changes.select(F.col("day").alias("order_date"), "active_1d", *present).where("active_1d IS NOT NULL")


# SQL (DuckDB) over the raw sources.
ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, {q.day('created_at')} AS day
           FROM (SELECT * REPLACE ({q.norm('status')} AS status) FROM order_items)
           WHERE id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL AND {q.VALID}),
d AS (SELECT DISTINCT day FROM a)
SELECT d.day AS order_date, count(DISTINCT user_id) FILTER (a.day = d.day) AS active_1d,
       count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS active_7d, count(DISTINCT user_id) AS active_30d
FROM d JOIN a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""
