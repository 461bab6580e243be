"""Order-header analytics over the cleaned order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import rounded_ratio
from shoplake.functions import sqltext as q
from shoplake.operators.silver import STG_ORDERS_SQL


def order_status_counts(stg_orders: DataFrame) -> DataFrame:
    """Orders, ordering users and completed orders per month and normalised status."""
    return stg_orders.groupBy("order_month", "status").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct(F.when(F.col("is_completed"), F.col("order_id"))).alias("completed"),
    )


def _micros(later, earlier):
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def fulfillment_lead_times(stg_orders: DataFrame) -> DataFrame:
    """Mean hours from order to shipment and from shipment to delivery, per order month.

    Exact repeats of a header are counted once. Means are exact over
    microseconds and rounded half away from zero to two decimals.
    """
    rows = stg_orders.distinct()
    shipped = F.col("shipped_at").isNotNull()
    delivered = shipped & F.col("delivered_at").isNotNull()
    agg = rows.groupBy("order_month").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.when(shipped, F.lit(1))).alias("shipped"),
        F.sum(F.when(shipped, _micros("shipped_at", "created_at"))).alias("_ship_us"),
        F.count(F.when(delivered, F.lit(1))).alias("delivered"),
        F.sum(F.when(delivered, _micros("delivered_at", "shipped_at"))).alias("_deliver_us"),
    )
    # hundredths of an hour = round(100 * micros / (3.6e9 * n))
    hour = 3_600_000_000
    return agg.select(
        "order_month", "orders", "shipped",
        rounded_ratio(F.col("_ship_us"), F.col("shipped") * hour, 100).alias("hours_to_ship"),
        "delivered",
        rounded_ratio(F.col("_deliver_us"), F.col("delivered") * hour, 100).alias("hours_to_deliver"),
    )


def order_item_count_mismatch(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose declared item count differs from the item rows received.

    Item rows are counted per order first (partial aggregation), then joined to
    the distinct (order, declared count) pairs of the headers.
    """
    heads = orders.where(F.col("order_id").isNotNull()).select("order_id", "num_of_item").distinct()
    counts = order_items.where(F.col("id").isNotNull() & F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows")
    )
    joined = heads.join(counts, "order_id", "left").select(
        "order_id", "num_of_item", F.coalesce(F.col("item_rows"), F.lit(0)).cast("bigint").alias("item_rows")
    )
    return joined.where(F.col("num_of_item").isNull() | (F.col("num_of_item") != F.col("item_rows")))


# Oracle SQL (DuckDB) over the raw sources.
ORDER_STATUS_COUNTS_SQL = f"""
WITH so AS ({STG_ORDERS_SQL})
SELECT order_month, status, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users,
       count(DISTINCT order_id) FILTER (WHERE is_completed) AS completed
FROM so GROUP BY order_month, status
"""

FULFILLMENT_LEAD_TIMES_SQL = f"""
WITH so AS (SELECT DISTINCT * FROM ({STG_ORDERS_SQL})),
x AS (SELECT *, epoch_us(shipped_at) - epoch_us(created_at) AS ship_us,
             epoch_us(delivered_at) - epoch_us(shipped_at) AS deliver_us
      FROM so)
SELECT order_month, count(DISTINCT order_id) AS orders,
       count(*) FILTER (WHERE shipped_at IS NOT NULL) AS shipped,
       {q.ratio('sum(ship_us) FILTER (WHERE shipped_at IS NOT NULL)',
                '3600000000 * count(*) FILTER (WHERE shipped_at IS NOT NULL)', 100)} AS hours_to_ship,
       count(*) FILTER (WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL) AS delivered,
       {q.ratio('sum(deliver_us) FILTER (WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL)',
                '3600000000 * count(*) FILTER (WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL)', 100)}
         AS hours_to_deliver
FROM x GROUP BY order_month
"""

ORDER_ITEM_COUNT_MISMATCH_SQL = """
WITH h AS (SELECT DISTINCT order_id, num_of_item FROM shop_orders WHERE order_id IS NOT NULL),
c AS (SELECT order_id, count(*) AS n FROM order_items WHERE id IS NOT NULL GROUP BY order_id)
SELECT h.order_id, h.num_of_item, CAST(coalesce(c.n, 0) AS BIGINT) AS item_rows
FROM h LEFT JOIN c ON h.order_id = c.order_id
WHERE h.num_of_item IS NULL OR h.num_of_item <> coalesce(c.n, 0)
"""
