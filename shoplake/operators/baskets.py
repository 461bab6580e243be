"""Market-basket analysis: products bought together.

Baskets are the distinct products of each order's valid items. Frequent sets are
found level by level (a-priori): a pair can only be frequent if both products are,
and a triple only if all three of its pairs are, so candidates are pruned before
any pairs are formed. Pair generation is a self-join on the order id; adaptive
skew handling splits an unusually large order across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import sqltext as q
from shoplake.session import cut_lineage


def baskets(valid_sales: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs of valid items with both ids."""
    return valid_sales.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id"
    ).distinct()


def _frequent_singles(basket: DataFrame, min_orders: int) -> DataFrame:
    """Products in at least ``min_orders`` baskets; stored, so that Spark can split a best-seller's baskets in joins."""
    return cut_lineage(basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders
    ))


def _pairs(basket: DataFrame) -> DataFrame:
    a = basket.select("order_id", F.col("product_id").alias("product_a"))
    b = basket.select("order_id", F.col("product_id").alias("product_b"))
    return a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))


def frequent_pairs(basket: DataFrame, min_orders: int) -> DataFrame:
    """(product_a, product_b, orders) for pairs in at least ``min_orders`` baskets."""
    keep = _frequent_singles(basket, min_orders).select("product_id")
    pruned = basket.join(keep, "product_id", "left_semi")
    return _pairs(pruned).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders")
    ).where(F.col("orders") >= min_orders)


def products_bought_together(valid_sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered product pairs (a < b) together in at least ``min_orders`` orders."""
    return frequent_pairs(baskets(valid_sales), min_orders)


def frequent_product_sets(valid_sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Sets of one to three products contained in at least ``min_orders`` baskets."""
    basket = baskets(valid_sales)
    singles = _frequent_singles(basket, min_orders)
    pruned = basket.join(singles.select("product_id"), "product_id", "left_semi")
    pair_rows = _pairs(pruned)
    pairs = cut_lineage(pair_rows.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders
    ))
    # triples (a, b, c): extend each frequent basket pair (a, b) by a product c > b of the
    # same basket, keeping it only when (a, c) and (b, c) are frequent pairs as well
    freq_keys = pairs.select("product_a", "product_b")
    basket_pairs = pair_rows.join(freq_keys, ["product_a", "product_b"], "left_semi")
    ext = basket_pairs.alias("x").join(
        basket_pairs.alias("y"),
        (F.col("x.order_id") == F.col("y.order_id")) & (F.col("x.product_b") == F.col("y.product_a")),
    ).select(
        F.col("x.order_id").alias("order_id"), F.col("x.product_a").alias("a"),
        F.col("x.product_b").alias("b"), F.col("y.product_b").alias("c"),
    )
    ac = freq_keys.select(F.col("product_a").alias("a"), F.col("product_b").alias("c"))
    triples = ext.join(ac, ["a", "c"], "left_semi").groupBy("a", "b", "c").agg(
        F.count(F.lit(1)).alias("orders")
    ).where(F.col("orders") >= min_orders)
    return (
        singles.select(F.array("product_id").alias("products"), F.lit(1).alias("size"), "orders")
        .unionByName(pairs.select(F.array("product_a", "product_b").alias("products"), F.lit(2).alias("size"), "orders"))
        .unionByName(triples.select(F.array("a", "b", "c").alias("products"), F.lit(3).alias("size"), "orders"))
    )


# Oracle SQL (DuckDB): plain self-joins over all basket pairs and triples.
_BASKETS = f"""b AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE id IS NOT NULL AND {q.norm('status')} IS NOT NULL AND {q.norm('status')} NOT IN ('cancelled', 'returned')
    AND order_id IS NOT NULL AND product_id IS NOT NULL)"""
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKETS}
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""
FREQUENT_PRODUCT_SETS_SQL = f"""
WITH {_BASKETS}
SELECT [product_id] AS products, 1 AS size, count(*) AS orders FROM b GROUP BY product_id HAVING count(*) >= 5
UNION ALL
SELECT [x.product_id, y.product_id], 2, count(*) FROM b x JOIN b y ON x.order_id = y.order_id
  AND x.product_id < y.product_id GROUP BY x.product_id, y.product_id HAVING count(*) >= 5
UNION ALL
SELECT [x.product_id, y.product_id, z.product_id], 3, count(*) FROM b x
  JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  JOIN b z ON y.order_id = z.order_id AND y.product_id < z.product_id
  GROUP BY x.product_id, y.product_id, z.product_id HAVING count(*) >= 5
"""
