"""Reporting: roll-ups of the gold tables for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import cents, from_cents, month_start, rounded_ratio
from shoplake.functions import sqltext as q
from shoplake.operators.gold import DAILY_REVENUE_BODY, PRODUCT_KEYS, PRODUCT_PERFORMANCE_BODY
from shoplake.operators.silver import STG_ORDER_ITEMS_SQL
from shoplake.operators.ranking import rows_before_lookup
from shoplake.session import cut_lineage


def rpt_executive_summary(daily: DataFrame) -> DataFrame:
    """Monthly roll-up of daily revenue with growth over the previous month row.

    Monthly orders and customers are sums of the daily distinct counts. Growth
    compares with the preceding row in month order (NULL month first), which is
    not always the previous calendar month. The growth window runs over one row
    per month, a table that grows by twelve rows a year.
    """
    monthly = daily.groupBy(month_start("order_date").alias("order_month")).agg(
        F.sum("total_orders").alias("monthly_orders"),
        F.sum("unique_customers").alias("monthly_active_customers"),
        F.sum(cents("total_revenue")).alias("_rev"),
        F.sum(cents("total_gross_margin")).alias("_mar"),
    )
    prev = F.lag("_rev").over(Window.orderBy(F.col("order_month").asc_nulls_first()))
    return monthly.select(
        "order_month",
        F.col("monthly_orders").cast("bigint").alias("monthly_orders"),
        F.col("monthly_active_customers").cast("bigint").alias("monthly_active_customers"),
        from_cents("_rev").alias("monthly_revenue"),
        from_cents("_mar").alias("monthly_gross_margin"),
        rounded_ratio("_rev", "monthly_orders").alias("avg_order_value"),
        rounded_ratio("_mar", "_rev", 10000).alias("gross_margin_pct"),
        rounded_ratio(F.col("_rev") - prev, prev, 10000).alias("mom_revenue_growth_pct"),
    )


def rpt_top_products(performance: DataFrame, n: int = 50) -> DataFrame:
    """Products with revenue rank <= n, with revenue and margin ranks over all products.

    Ranks skip after ties (1, 1, 3) and put NULLs last. The revenue cut is a
    rank filter, which Spark plans as a per-partition top-n before the single
    final task; the margin rank counts all products with a greater margin using
    the bucketed exact rank, so no task sees the whole catalogue.
    """
    # one row per product: computed once, then read by both the cut and the margin ranks
    performance = cut_lineage(performance)
    top = performance.withColumn(
        "revenue_rank",
        F.rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last())).cast("bigint"),
    ).where(F.col("revenue_rank") <= n)
    margins = rows_before_lookup(performance, "total_gross_margin", descending=True,
                                 nulls_first=False, out="_before")
    ranked = top.join(margins, top["total_gross_margin"].eqNullSafe(margins["total_gross_margin"]), "left") \
        .drop(margins["total_gross_margin"])
    return ranked.select(
        *PRODUCT_KEYS, "total_items_sold", "total_orders", "unique_buyers", "total_revenue",
        "total_gross_margin", "avg_sale_price", "gross_margin_pct", "revenue_rank",
        (F.col("_before") + 1).cast("bigint").alias("margin_rank"),
    )


_DAILY = f"daily AS ({DAILY_REVENUE_BODY})"
_PERF = f"pp AS ({PRODUCT_PERFORMANCE_BODY})"
_BASE = f"stg AS ({STG_ORDER_ITEMS_SQL}), v AS (SELECT * FROM stg WHERE {q.VALID})"

RPT_EXECUTIVE_SUMMARY_SQL = f"""
WITH {_BASE}, {_DAILY},
m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(sum(total_orders) AS BIGINT) AS monthly_orders,
         CAST(sum(unique_customers) AS BIGINT) AS monthly_active_customers,
         sum({q.cents('total_revenue')}) AS rev, sum({q.cents('total_gross_margin')}) AS mar
  FROM daily GROUP BY 1)
SELECT order_month, monthly_orders, monthly_active_customers, {q.from_cents('rev')} AS monthly_revenue,
       {q.from_cents('mar')} AS monthly_gross_margin, {q.ratio('rev', 'monthly_orders')} AS avg_order_value,
       {q.ratio('mar', 'rev', 10000)} AS gross_margin_pct,
       {q.ratio('rev - lag(rev) OVER (ORDER BY order_month NULLS FIRST)', 'lag(rev) OVER (ORDER BY order_month NULLS FIRST)', 10000)} AS mom_revenue_growth_pct
FROM m
"""

RPT_TOP_PRODUCTS_SQL = f"""
WITH {_BASE}, {_PERF},
r AS (
  SELECT *, rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank,
         rank() OVER (ORDER BY total_gross_margin DESC NULLS LAST) AS margin_rank
  FROM pp)
SELECT product_id, product_name, product_brand, product_category, department, total_items_sold, total_orders,
       unique_buyers, total_revenue, total_gross_margin, avg_sale_price, gross_margin_pct,
       CAST(revenue_rank AS BIGINT) AS revenue_rank, CAST(margin_rank AS BIGINT) AS margin_rank
FROM r WHERE revenue_rank <= 50
"""
