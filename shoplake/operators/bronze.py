"""Bronze: ingest projections. Nothing is filtered, cast, trimmed or de-duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Oracle SQL (DuckDB) over the raw sources, one per bronze table.
BRONZE_ORDERS_SQL = """
SELECT order_id, user_id, status, gender, created_at, returned_at, shipped_at, delivered_at, num_of_item
FROM shop_orders
"""
BRONZE_USERS_SQL = """
SELECT id AS user_id, first_name, last_name, email, age, gender, state, street_address, postal_code,
       city, country, latitude, longitude, traffic_source, created_at
FROM shop_users
"""
BRONZE_ORDER_ITEMS_SQL = """
SELECT id AS order_item_id, order_id, user_id, product_id, inventory_item_id, status, created_at,
       shipped_at, delivered_at, returned_at, sale_price
FROM order_items
"""
BRONZE_PRODUCTS_SQL = """
SELECT id AS product_id, cost, category, name AS product_name, brand, retail_price, department, sku,
       distribution_center_id
FROM products
"""


def bronze_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id", "user_id", "status", "gender", "created_at", "returned_at",
        "shipped_at", "delivered_at", "num_of_item",
    )


def bronze_users(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("user_id"), "first_name", "last_name", "email", "age", "gender", "state",
        "street_address", "postal_code", "city", "country", "latitude", "longitude",
        "traffic_source", "created_at",
    )


def bronze_order_items(order_items: DataFrame) -> DataFrame:
    return order_items.select(
        F.col("id").alias("order_item_id"), "order_id", "user_id", "product_id", "inventory_item_id",
        "status", "created_at", "shipped_at", "delivered_at", "returned_at", "sale_price",
    )


def bronze_products(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("product_id"), "cost", "category", F.col("name").alias("product_name"),
        "brand", "retail_price", "department", "sku", "distribution_center_id",
    )
