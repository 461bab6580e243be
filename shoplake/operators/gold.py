"""Gold: business aggregates over valid order items.

Money is summed as whole cents and converted back at the end, so totals are exact
and independent of partitioning; ratios are exact and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import cents, from_cents, rounded_ratio
from shoplake.functions import sqltext as q
from shoplake.operators.silver import STG_ORDER_ITEMS_SQL, STG_USERS_SQL, valid_items

# Lifetime-spend thresholds of the value segments, highest first.
SEGMENTS = (("VIP", 1000), ("High Value", 500), ("Mid Value", 100))
LOW_SEGMENT = "Low Value"
NO_PURCHASE = "No Purchase"


def _money_measures(price="sale_price", margin="gross_margin"):
    return [
        F.sum(cents(price)).alias("_rev"),
        F.sum(cents(margin)).alias("_mar"),
        F.count(price).alias("_np"),
    ]


def daily_revenue(stg_items: DataFrame) -> DataFrame:
    """Orders, customers, revenue, margin and average price per UTC day."""
    agg = valid_items(stg_items).groupBy("order_date").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("user_id").alias("unique_customers"),
        *_money_measures(),
    )
    return agg.select(
        "order_date", "total_orders", "unique_customers",
        from_cents("_rev").alias("total_revenue"),
        from_cents("_mar").alias("total_gross_margin"),
        rounded_ratio("_rev", "_np").alias("avg_sale_price"),
        rounded_ratio("_mar", "_rev", 10000).alias("gross_margin_pct"),
    )


PRODUCT_KEYS = ("product_id", "product_name", "product_brand", "product_category", "department")


def product_performance(stg_items: DataFrame) -> DataFrame:
    """Units, orders, buyers, revenue and margin per product (five grouping keys)."""
    agg = valid_items(stg_items).groupBy(*PRODUCT_KEYS).agg(
        F.count(F.lit(1)).alias("total_items_sold"),
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("user_id").alias("unique_buyers"),
        *_money_measures(),
        F.sum(cents("retail_price")).alias("_retail"),
        F.count("retail_price").alias("_nretail"),
    )
    return agg.select(
        *PRODUCT_KEYS, "total_items_sold", "total_orders", "unique_buyers",
        from_cents("_rev").alias("total_revenue"),
        from_cents("_mar").alias("total_gross_margin"),
        rounded_ratio("_rev", "_np").alias("avg_sale_price"),
        rounded_ratio("_retail", "_nretail").alias("avg_retail_price"),
        rounded_ratio("_mar", "_rev", 10000).alias("gross_margin_pct"),
    )


def segment_of(spent_cents) -> F.Column:
    """Value segment from lifetime spend in cents; NULL, zero and negative spend buy nothing."""
    s = F.col(spent_cents) if isinstance(spent_cents, str) else spent_cents
    expr = None
    for label, threshold in SEGMENTS:
        cond = s >= threshold * 100
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(s > 0, LOW_SEGMENT).otherwise(NO_PURCHASE)


def customer_summary(stg_users: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Every registered user with lifetime measures over their valid items.

    Items are aggregated per user before the join, so the join moves one row per
    buyer. Users without valid items keep NULL measures and the No Purchase segment.
    """
    stats = (
        valid_items(stg_items).where(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(
            F.countDistinct("order_id").alias("total_orders"),
            F.sum(cents("sale_price")).alias("_spent"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    users = stg_users.select(
        "user_id", "email", "age", "gender", "country", "city", "traffic_source", "registration_date"
    )
    joined = users.join(stats, "user_id", "left")
    return joined.select(
        "user_id", "email", "age", "gender", "country", "city", "traffic_source", "registration_date",
        "total_orders",
        from_cents("_spent").alias("total_spent"),
        rounded_ratio("_spent", "total_orders").alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").cast("bigint").alias("customer_lifespan_days"),
        segment_of("_spent").alias("customer_segment"),
    )


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def user_cohorts(stg_items: DataFrame) -> DataFrame:
    """Activity by first-purchase month (cohort) and activity month.

    Items are first reduced to one row per (user, month) with partial aggregation,
    so a heavy buyer is spread before any shuffle on the user alone; the cohort is
    then the minimum month per user, a window over those few rows per user.
    """
    monthly = (
        valid_items(stg_items).where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.col("order_month").alias("activity_month"))
        .agg(
            F.sum(cents("sale_price")).alias("_rev"),
            F.countDistinct("order_id").alias("_orders"),
        )
    )
    with_cohort = monthly.withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("user_id")))
    agg = with_cohort.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("_rev").alias("_rev"),
        F.sum("_orders").alias("cohort_orders"),
    )
    return agg.select(
        "cohort_month", "activity_month",
        (_month_index("activity_month") - _month_index("cohort_month")).cast("bigint").alias("months_since_first_order"),
        "active_users",
        from_cents("_rev").alias("cohort_revenue"),
        F.col("cohort_orders").cast("bigint").alias("cohort_orders"),
    )


# Oracle SQL (DuckDB) over the raw sources, in the plain form: one pass per
# measure, joins where the Spark plan uses windows.
_STG = f"stg AS ({STG_ORDER_ITEMS_SQL})"
_VALID = f"v AS (SELECT * FROM stg WHERE {q.VALID})"

DAILY_REVENUE_BODY = f"""
SELECT order_date, count(DISTINCT order_id) AS total_orders, count(DISTINCT user_id) AS unique_customers,
       {q.from_cents('sum(' + q.cents('sale_price') + ')')} AS total_revenue,
       {q.from_cents('sum(' + q.cents('gross_margin') + ')')} AS total_gross_margin,
       {q.ratio('sum(' + q.cents('sale_price') + ')', 'count(sale_price)')} AS avg_sale_price,
       {q.ratio('sum(' + q.cents('gross_margin') + ')', 'sum(' + q.cents('sale_price') + ')', 10000)} AS gross_margin_pct
FROM v GROUP BY order_date
"""
DAILY_REVENUE_SQL = f"WITH {_STG}, {_VALID} {DAILY_REVENUE_BODY}"

PRODUCT_PERFORMANCE_BODY = f"""
SELECT product_id, product_name, product_brand, product_category, department,
       count(*) AS total_items_sold, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT user_id) AS unique_buyers,
       {q.from_cents('sum(' + q.cents('sale_price') + ')')} AS total_revenue,
       {q.from_cents('sum(' + q.cents('gross_margin') + ')')} AS total_gross_margin,
       {q.ratio('sum(' + q.cents('sale_price') + ')', 'count(sale_price)')} AS avg_sale_price,
       {q.ratio('sum(' + q.cents('retail_price') + ')', 'count(retail_price)')} AS avg_retail_price,
       {q.ratio('sum(' + q.cents('gross_margin') + ')', 'sum(' + q.cents('sale_price') + ')', 10000)} AS gross_margin_pct
FROM v GROUP BY product_id, product_name, product_brand, product_category, department
"""
PRODUCT_PERFORMANCE_SQL = f"WITH {_STG}, {_VALID} {PRODUCT_PERFORMANCE_BODY}"

CUSTOMER_SUMMARY_SQL = f"""
WITH {_STG}, {_VALID},
stats AS (
  SELECT user_id, count(DISTINCT order_id) AS total_orders, sum({q.cents('sale_price')}) AS spent,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM v GROUP BY user_id),
u AS ({STG_USERS_SQL})
SELECT u.user_id, u.email, u.age, u.gender, u.country, u.city, u.traffic_source, u.registration_date,
       s.total_orders, {q.from_cents('s.spent')} AS total_spent,
       {q.ratio('s.spent', 's.total_orders')} AS avg_order_value,
       s.first_order_date, s.last_order_date,
       CAST(date_diff('day', s.first_order_date, s.last_order_date) AS BIGINT) AS customer_lifespan_days,
       CASE WHEN s.spent >= 100000 THEN 'VIP' WHEN s.spent >= 50000 THEN 'High Value'
            WHEN s.spent >= 10000 THEN 'Mid Value' WHEN s.spent > 0 THEN 'Low Value'
            ELSE 'No Purchase' END AS customer_segment
FROM u LEFT JOIN stats s ON u.user_id = s.user_id
"""

USER_COHORTS_SQL = f"""
WITH {_STG}, {_VALID},
buyer_months AS (
  SELECT user_id, order_month, sum({q.cents('sale_price')}) AS spent, count(DISTINCT order_id) AS n_orders,
         min(order_month) OVER (PARTITION BY user_id) AS cohort_month
  FROM v WHERE user_id IS NOT NULL GROUP BY user_id, order_month)
SELECT cohort_month, order_month AS activity_month,
       CAST(date_diff('month', cohort_month, order_month) AS BIGINT) AS months_since_first_order,
       count(*) AS active_users, {q.from_cents('sum(spent)')} AS cohort_revenue,
       CAST(sum(n_orders) AS BIGINT) AS cohort_orders
FROM buyer_months GROUP BY cohort_month, order_month
"""
