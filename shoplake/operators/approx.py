"""Approximate aggregates for dashboards over the whole history.

Distinct counts use HyperLogLog++ sketches merged across partitions; quantiles use
Greenwald-Khanna summaries; heavy hitters use a frequent-items sketch followed
by an exact count of the few candidates it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches (16,384 registers).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_customers(sales: DataFrame) -> DataFrame:
    """Per day: exact item count and sketched distinct customers and orders."""
    return sales.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("approx_customers"),
        F.approx_count_distinct("order_id", DISTINCT_RSD).alias("approx_orders"),
    )


def approx_product_unique_buyers(sales: DataFrame) -> DataFrame:
    """Per product id: exact item count and sketched distinct buyers."""
    return sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("approx_buyers"),
    )


def approx_sale_price_quantiles(sales: DataFrame) -> DataFrame:
    """Per month: price count and approximate 50th, 90th and 99th percentiles."""
    prices = sales.where(F.col("sale_price").isNotNull())
    q = F.percentile_approx("sale_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = prices.groupBy("order_month").agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
    return agg.select(
        "order_month", "items",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_heavy_hitter_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of valid units.

    A frequent-items sketch with support ``share / 2`` keeps at most
    ``2 / share`` candidates, a superset of every product above half the share.
    Those candidates are then counted exactly (a filter on a bounded list), and
    the ones reaching three quarters of the share are returned with their counts.
    """
    units = sales.where(F.col("product_id").isNotNull()).select("product_id")
    n = units.count()
    if n == 0:
        return units.sparkSession.createDataFrame([], "product_id bigint, approx_items bigint")
    support = share / 2
    candidates = units.stat.freqItems(["product_id"], support).first()[0]
    candidates = [c for c in candidates if c is not None]
    if not candidates:
        return units.sparkSession.createDataFrame([], "product_id bigint, approx_items bigint")
    counted = units.where(F.col("product_id").isin(candidates)).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("approx_items")
    )
    return counted.where(F.col("approx_items") >= F.lit(0.75 * share * n))
