"""Silver: cleaning and enrichment of the bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import month_start, norm, trim_ws, utc_date
from shoplake.functions import sqltext as q

# Statuses that count an order as completed, compared with the lower-cased raw text.
COMPLETED_STATUSES = ("complete", "shipped")
# Item statuses that do not count as a sale.
EXCLUDED_STATUSES = ("cancelled", "returned")


def stg_orders(bronze_orders: DataFrame) -> DataFrame:
    """Orders with both keys, normalised text, calendar columns and a completion flag.

    ``is_completed`` lower-cases the raw status without trimming it, so a padded
    ``" Shipped "`` gives status ``shipped`` but flag false.
    """
    return (
        bronze_orders.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull())
        .select(
            "order_id", "user_id",
            norm("status").alias("status"),
            norm("gender").alias("gender"),
            "created_at", "returned_at", "shipped_at", "delivered_at", "num_of_item",
            utc_date("created_at").alias("order_date"),
            month_start(utc_date("created_at")).alias("order_month"),
            F.year("created_at").cast("bigint").alias("order_year"),
            F.coalesce(F.lower("status").isin(*COMPLETED_STATUSES), F.lit(False)).alias("is_completed"),
        )
    )


def stg_users(bronze_users: DataFrame) -> DataFrame:
    """Users with an id; text trimmed (and normalised where case carries no meaning)."""
    return (
        bronze_users.where(F.col("user_id").isNotNull())
        .select(
            "user_id",
            trim_ws("first_name").alias("first_name"),
            trim_ws("last_name").alias("last_name"),
            norm("email").alias("email"),
            "age",
            norm("gender").alias("gender"),
            trim_ws("state").alias("state"),
            trim_ws("city").alias("city"),
            trim_ws("country").alias("country"),
            norm("traffic_source").alias("traffic_source"),
            "latitude", "longitude", "created_at",
            utc_date("created_at").alias("registration_date"),
            month_start(utc_date("created_at")).alias("registration_month"),
            F.year("created_at").cast("bigint").alias("registration_year"),
        )
    )


def stg_order_items(bronze_order_items: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """Items with an id, each joined to every catalogue row of its product.

    The lookup is a left join on ``product_id``; the planner broadcasts the
    catalogue when its measured size is small and otherwise sort-merges, with
    adaptive skew handling splitting a best-selling product's partition.
    Prices are rounded to cents; margin subtracts before rounding and counts a
    missing cost as zero.
    """
    items = bronze_order_items.where(F.col("order_item_id").isNotNull())
    products = bronze_products.select(
        "product_id", "cost", "category", "product_name", "brand", "retail_price", "department"
    )
    joined = items.join(products, "product_id", "left")
    return joined.select(
        "order_item_id", "order_id", "user_id", "product_id",
        norm("status").alias("status"),
        F.round("sale_price", 2).alias("sale_price"),
        F.round("cost", 2).alias("product_cost"),
        F.round(F.col("sale_price") - F.coalesce(F.col("cost"), F.lit(0.0)), 2).alias("gross_margin"),
        F.col("category").alias("product_category"),
        "product_name",
        F.col("brand").alias("product_brand"),
        F.round("retail_price", 2).alias("retail_price"),
        "department",
        "created_at",
        utc_date("created_at").alias("order_date"),
        month_start(utc_date("created_at")).alias("order_month"),
    )


def valid_items(stg_items: DataFrame) -> DataFrame:
    """Items that count as sales: a known status other than cancelled or returned."""
    status = F.col("status")
    return stg_items.where(status.isNotNull() & ~status.isin(*EXCLUDED_STATUSES))


# Oracle SQL (DuckDB) over the raw sources.
STG_ORDERS_SQL = f"""
SELECT order_id, user_id, {q.norm('status')} AS status, {q.norm('gender')} AS gender, created_at, returned_at,
       shipped_at, delivered_at, num_of_item, {q.day('created_at')} AS order_date,
       {q.month('created_at')} AS order_month, CAST(year({q.ts('created_at')}) AS BIGINT) AS order_year,
       coalesce(lower(status) IN ('complete', 'shipped'), false) AS is_completed
FROM shop_orders WHERE order_id IS NOT NULL AND user_id IS NOT NULL
"""
STG_USERS_SQL = f"""
SELECT id AS user_id, {q.trim('first_name')} AS first_name, {q.trim('last_name')} AS last_name,
       {q.norm('email')} AS email, age, {q.norm('gender')} AS gender, {q.trim('state')} AS state,
       {q.trim('city')} AS city, {q.trim('country')} AS country, {q.norm('traffic_source')} AS traffic_source,
       latitude, longitude, created_at, {q.day('created_at')} AS registration_date,
       {q.month('created_at')} AS registration_month,
       CAST(year({q.ts('created_at')}) AS BIGINT) AS registration_year
FROM shop_users WHERE id IS NOT NULL
"""
STG_ORDER_ITEMS_SQL = f"""
SELECT i.id AS order_item_id, i.order_id, i.user_id, i.product_id, {q.norm('i.status')} AS status,
       {q.r2('i.sale_price')} AS sale_price, {q.r2('p.cost')} AS product_cost,
       {q.r2('i.sale_price - coalesce(p.cost, 0)')} AS gross_margin, p.category AS product_category,
       p.name AS product_name, p.brand AS product_brand, {q.r2('p.retail_price')} AS retail_price,
       p.department, i.created_at, {q.day('i.created_at')} AS order_date, {q.month('i.created_at')} AS order_month
FROM order_items i LEFT JOIN products p ON i.product_id = p.id
WHERE i.id IS NOT NULL
"""
