"""Sales analytics over raw order items.

A *valid sale* is an order item with an id whose status, trimmed and lower-cased,
is known and neither cancelled nor returned. Prices are rounded to cents once and
summed as whole cents; days and months are UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import cents, from_cents, month_start, norm, rounded_ratio, trim_ws, utc_date
from shoplake.functions import sqltext as q
from shoplake.operators.gold import CUSTOMER_SUMMARY_SQL, DAILY_REVENUE_BODY, PRODUCT_PERFORMANCE_BODY, USER_COHORTS_SQL
from shoplake.operators.ranking import rows_before_lookup
from shoplake.operators.silver import EXCLUDED_STATUSES, STG_ORDER_ITEMS_SQL, valid_items
from shoplake.session import cut_lineage


def item_facts(order_items: DataFrame) -> DataFrame:
    """Items with an id: normalised status, price in cents and UTC calendar columns."""
    status = norm("status")
    return order_items.where(F.col("id").isNotNull()).select(
        "id", "order_id", "user_id", "product_id", status.alias("status"),
        cents("sale_price").alias("price_cents"), "sale_price", "created_at",
        utc_date("created_at").alias("order_date"),
        month_start(utc_date("created_at")).alias("order_month"),
    )


def valid_sales(order_items: DataFrame) -> DataFrame:
    """Item facts of valid sales only."""
    facts = item_facts(order_items)
    return facts.where(F.col("status").isNotNull() & ~F.col("status").isin(*EXCLUDED_STATUSES))


def with_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each item joined to every catalogue row of its product (none: NULL attributes).

    Adds the item's margin in cents: price minus cost (missing cost as 0), rounded.
    """
    cat = products.select(
        F.col("id").alias("product_id"), "cost", F.col("category").alias("product_category"),
        F.col("name").alias("product_name"), F.col("brand").alias("product_brand"),
        "department", "distribution_center_id",
    )
    joined = items.join(cat, "product_id", "left")
    return joined.withColumn(
        "margin_cents", cents(F.col("sale_price") - F.coalesce(F.col("cost"), F.lit(0.0)))
    )


def monthly_category_revenue(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, margin and units by month, department and product category."""
    agg = with_products(valid_sales(order_items), products).groupBy(
        "order_month", "department", "product_category"
    ).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price_cents").alias("_rev"),
        F.sum("margin_cents").alias("_mar"),
    )
    return agg.select(
        "order_month", "department", "product_category", "items",
        from_cents("_rev").alias("revenue"), from_cents("_mar").alias("gross_margin"),
        rounded_ratio("_mar", "_rev", 10000).alias("gross_margin_pct"),
    )


def top_products_per_category(performance: DataFrame, n: int = 5) -> DataFrame:
    """The n best products by revenue within each category, ties kept.

    A rank filter over a per-category window: Spark keeps only the top rows of
    each category per partition before shuffling, so a large category is cut
    down map-side and never lands whole in one task.
    """
    w = Window.partitionBy("product_category").orderBy(F.col("total_revenue").desc_nulls_last())
    ranked = performance.withColumn("category_rank", F.rank().over(w).cast("bigint"))
    return ranked.where(F.col("category_rank") <= n).select(
        "product_category", "product_id", "product_name", "total_revenue", "category_rank"
    )


def brand_revenue_ranking(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units, buyers and revenue per brand, ranked by revenue (ties share, NULLs last)."""
    agg = cut_lineage(with_products(valid_sales(order_items), products).groupBy("product_brand").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("user_id").alias("buyers"),
        F.sum("price_cents").alias("_rev"),
    ))
    ranks = rows_before_lookup(agg, "_rev", descending=True, nulls_first=False, out="_before")
    ranked = agg.join(ranks, agg["_rev"].eqNullSafe(ranks["_rev"]), "left").drop(ranks["_rev"])
    return ranked.select(
        "product_brand", "items", "buyers", from_cents("_rev").alias("revenue"),
        (F.col("_before") + 1).cast("bigint").alias("brand_rank"),
    )


def return_rate_by_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Share of sold units returned, per department and category (any known status)."""
    items = item_facts(order_items).where(F.col("status").isNotNull())
    agg = with_products(items, products).groupBy("department", "product_category").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("status") == "returned", F.lit(1))).alias("returned"),
    )
    return agg.select(
        "department", "product_category", "items", "returned",
        rounded_ratio("returned", "items", 10000).alias("return_pct"),
    )


def _per_user_order(sales: DataFrame, *extra) -> DataFrame:
    """Sales reduced to one row per (user, order, extra keys) with revenue in cents.

    Partial aggregation before any join keeps a heavy buyer's items from reaching
    a single task.
    """
    return sales.groupBy("user_id", "order_id", *extra).agg(F.sum("price_cents").alias("_rev"))


def _known_users(users: DataFrame, *cols) -> DataFrame:
    return users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id"), *cols)


def revenue_by_traffic_source(order_items: DataFrame, users: DataFrame) -> DataFrame:
    """Buyers, orders and revenue by the acquisition channel of the buying user.

    Items join every user row with their id (a repeated user row counts twice);
    items without a known user form the NULL channel.
    """
    per = _per_user_order(valid_sales(order_items))
    u = _known_users(users, norm("traffic_source").alias("traffic_source"))
    joined = per.join(u, "user_id", "left")
    agg = joined.groupBy("traffic_source").agg(
        F.countDistinct("user_id").alias("buyers"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("_rev").alias("_rev"),
    )
    return agg.select("traffic_source", "buyers", "orders", from_cents("_rev").alias("revenue"))


def revenue_by_country(order_items: DataFrame, users: DataFrame) -> DataFrame:
    """Buyers, orders and revenue per order year and country of the buying user."""
    sales = valid_sales(order_items).withColumn("order_year", F.year("created_at").cast("bigint"))
    per = _per_user_order(sales, "order_year")
    u = _known_users(users, trim_ws("country").alias("country"))
    agg = per.join(u, "user_id", "left").groupBy("order_year", "country").agg(
        F.countDistinct("user_id").alias("buyers"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("_rev").alias("_rev"),
    )
    return agg.select("order_year", "country", "buyers", "orders", from_cents("_rev").alias("revenue"))


def new_vs_returning_daily(order_items: DataFrame) -> DataFrame:
    """Each day's buyers split into first-time and returning, with their revenue."""
    sales = valid_sales(order_items).where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    per_day = sales.groupBy("user_id", "order_date").agg(F.sum("price_cents").alias("_rev"))
    first = per_day.withColumn("_first", F.min("order_date").over(Window.partitionBy("user_id")))
    is_new = F.col("order_date") == F.col("_first")
    agg = first.groupBy("order_date").agg(
        F.count(F.when(is_new, F.lit(1))).alias("new_buyers"),
        F.count(F.when(~is_new, F.lit(1))).alias("returning_buyers"),
        F.sum(F.when(is_new, F.col("_rev"))).alias("_new"),
        F.sum(F.when(~is_new, F.col("_rev"))).alias("_ret"),
    )
    return agg.select(
        "order_date", "new_buyers", "returning_buyers",
        from_cents("_new").alias("new_revenue"), from_cents("_ret").alias("returning_revenue"),
    )


def basket_size_distribution(order_items: DataFrame) -> DataFrame:
    """How many orders hold one, two, three or more valid units, with their revenue."""
    baskets = valid_sales(order_items).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("basket_size"), F.sum("price_cents").alias("_rev")
    )
    agg = baskets.groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"), F.sum("_rev").alias("_rev"))
    return agg.select(
        "basket_size", "orders", from_cents("_rev").alias("revenue"),
        rounded_ratio("_rev", "orders").alias("avg_order_value"),
    )


def _buyers(order_items: DataFrame) -> DataFrame:
    """One row per buyer (valid sales with a user): first month, latest day, orders, spend."""
    sales = valid_sales(order_items).where(F.col("user_id").isNotNull())
    return sales.groupBy("user_id").agg(
        F.min("order_month").alias("cohort_month"),
        F.max("order_date").alias("last_date"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("price_cents").alias("_spent"),
    )


def repeat_purchase_rate_by_cohort(order_items: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort's buyers with two or more valid orders."""
    agg = _buyers(order_items).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("orders") >= 2, F.lit(1))).alias("repeat_buyers"),
    )
    return agg.select(
        "cohort_month", "buyers", "repeat_buyers",
        rounded_ratio("repeat_buyers", "buyers", 10000).alias("repeat_pct"),
    )


RFM_AS_OF_DAY = _dt.date(2026, 1, 1)


def customer_rfm_scores(order_items: DataFrame, as_of: _dt.date = RFM_AS_OF_DAY) -> DataFrame:
    """Recency, frequency and monetary scores of 1 to 5 for every buyer.

    Each score is ``1 + floor(5 * k / n)`` with k the buyers strictly worse on that
    measure (longer ago; fewer orders; less spend; NULL worst). So each measure has
    at most four values from which a score rises; they are looked up once, and every
    buyer is compared with them.
    """
    buyers = cut_lineage(_buyers(order_items).select(
        "user_id",
        F.datediff(F.lit(as_of), F.col("last_date")).cast("bigint").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("_spent"),
    ))
    total = buyers.count()
    better = [-F.col("recency_days"), F.col("frequency"), F.col("_spent")]  # each grows with the score
    measured = buyers.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("measure"), m.cast("bigint").alias("value")) for k, m in enumerate(better)
    ])).alias("_v"))
    # one order over all measures: before measure k lie the k * total rows of those ahead of it
    before = rows_before_lookup(measured, "_v", descending=False, nulls_first=True, out="_before")
    cuts = before.agg(*[
        F.min(F.when((F.col("_v.measure") == k) & ((F.col("_before") - k * total) * 5 >= step * total), F.col("_v.value")))
        for k in range(3) for step in range(1, 5)
    ]).first()

    def score(k):
        risen = [F.when(better[k] >= cut, 1).otherwise(0) for cut in cuts[4 * k:4 * k + 4] if cut is not None]
        return sum(risen, F.lit(1)).cast("int")

    return buyers.select(
        "user_id", "recency_days", "frequency", from_cents("_spent").alias("monetary"),
        score(0).alias("r_score"), score(1).alias("f_score"), score(2).alias("m_score"),
    )


def registration_to_first_purchase(users: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per registration month: users, buyers and mean whole days to first purchase."""
    reg = users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id")).agg(
        F.min("created_at").alias("_reg")
    ).where(F.col("_reg").isNotNull())
    first = valid_sales(order_items).where(
        F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    ).groupBy("user_id").agg(F.min("created_at").alias("_first"))
    joined = reg.join(first, "user_id", "left").select(
        month_start(utc_date("_reg")).alias("registration_month"),
        F.col("_first").isNotNull().alias("_bought"),
        F.datediff(utc_date("_first"), utc_date("_reg")).alias("_days"),
    )
    agg = joined.groupBy("registration_month").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("_bought"), F.lit(1))).alias("buyers"),
        F.sum("_days").alias("_days"),
    )
    return agg.select(
        "registration_month", "users", "buyers",
        rounded_ratio("_days", "buyers", 100).alias("avg_days_to_first_purchase"),
    )


def revenue_reconciliation(daily: DataFrame, monthly: DataFrame, performance: DataFrame,
                           stg_items: DataFrame) -> DataFrame:
    """Daily, monthly and product revenue totals beside the valid-item total, to the cent."""
    def total(df, col):
        return df.agg(F.coalesce(F.sum(cents(col)), F.lit(0)).alias("_c"))

    parts = [
        total(daily, "total_revenue").select(F.lit("daily").alias("measure"), "_c"),
        total(monthly, "monthly_revenue").select(F.lit("monthly").alias("measure"), "_c"),
        total(performance, "total_revenue").select(F.lit("product").alias("measure"), "_c"),
        total(valid_items(stg_items), "sale_price").select(F.lit("items").alias("measure"), "_c"),
    ]
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    items_total = F.max(F.when(F.col("measure") == "items", F.col("_c"))).over(Window.partitionBy(F.lit(0)))
    return allp.select(
        "measure", from_cents("_c").alias("total"), (F.col("_c") == items_total).alias("matches")
    )


def customer_segment_counts(summary: DataFrame) -> DataFrame:
    """Customers and total spend per value segment, with each segment's share of rows."""
    agg = summary.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum(cents("total_spent")), F.lit(0)).alias("_spent"),
    )
    all_rows = F.sum("customers").over(Window.partitionBy(F.lit(0)))
    return agg.select(
        "customer_segment", "customers", from_cents("_spent").alias("total_spent"),
        rounded_ratio("customers", all_rows, 10000).alias("share_pct"),
    )


def cohort_retention_rates(cohorts: DataFrame) -> DataFrame:
    """Share of each cohort's first-month buyers active in each later month."""
    rows = cohorts.where(F.col("cohort_month").isNotNull() & F.col("activity_month").isNotNull())
    size = rows.where(F.col("months_since_first_order") == 0).select(
        "cohort_month", F.col("active_users").alias("cohort_size")
    )
    joined = rows.join(size, "cohort_month", "left")
    return joined.select(
        "cohort_month", "months_since_first_order", "active_users", "cohort_size",
        rounded_ratio("active_users", "cohort_size", 10000).alias("retention_pct"),
    )


# Oracle SQL (DuckDB) over the raw sources.
_FACTS = f"""facts AS (
  SELECT id, order_id, user_id, product_id, {q.norm('status')} AS status, sale_price,
         {q.cents('sale_price')} AS price_cents, created_at, {q.day('created_at')} AS order_date,
         {q.month('created_at')} AS order_month
  FROM order_items WHERE id IS NOT NULL),
sales AS (SELECT * FROM facts WHERE {q.VALID})"""
_WITH_PRODUCTS = f"""sp AS (
  SELECT s.*, p.category AS product_category, p.name AS product_name, p.brand AS product_brand, p.department,
         {q.cents('s.sale_price - coalesce(p.cost, 0)')} AS margin_cents
  FROM sales s LEFT JOIN products p ON s.product_id = p.id)"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH {_FACTS}, {_WITH_PRODUCTS}
SELECT order_month, department, product_category, count(*) AS items,
       {q.from_cents('sum(price_cents)')} AS revenue, {q.from_cents('sum(margin_cents)')} AS gross_margin,
       {q.ratio('sum(margin_cents)', 'sum(price_cents)', 10000)} AS gross_margin_pct
FROM sp GROUP BY order_month, department, product_category
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH stg AS ({STG_ORDER_ITEMS_SQL}), v AS (SELECT * FROM stg WHERE {q.VALID}), pp AS ({PRODUCT_PERFORMANCE_BODY}),
r AS (SELECT *, (SELECT count(*) FROM pp b WHERE b.product_category IS NOT DISTINCT FROM a.product_category
                 AND (a.total_revenue IS NULL AND b.total_revenue IS NOT NULL OR b.total_revenue > a.total_revenue)) + 1
                AS category_rank FROM pp a)
SELECT product_category, product_id, product_name, total_revenue, CAST(category_rank AS BIGINT) AS category_rank
FROM r WHERE category_rank <= 5
"""

BRAND_REVENUE_RANKING_SQL = f"""
WITH {_FACTS}, {_WITH_PRODUCTS},
b AS (SELECT product_brand, count(*) AS items, count(DISTINCT user_id) AS buyers, sum(price_cents) AS rev
      FROM sp GROUP BY product_brand)
SELECT product_brand, items, buyers, {q.from_cents('rev')} AS revenue,
       CAST(rank() OVER (ORDER BY rev DESC NULLS LAST) AS BIGINT) AS brand_rank
FROM b
"""

RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH {_FACTS}
SELECT p.department, p.category AS product_category, count(*) AS items,
       count(*) FILTER (WHERE f.status = 'returned') AS returned,
       {q.ratio("count(*) FILTER (WHERE f.status = 'returned')", 'count(*)', 10000)} AS return_pct
FROM facts f LEFT JOIN products p ON f.product_id = p.id
WHERE f.status IS NOT NULL
GROUP BY p.department, p.category
"""

REVENUE_BY_TRAFFIC_SOURCE_SQL = f"""
WITH {_FACTS}, u AS (SELECT id, {q.norm('traffic_source')} AS traffic_source FROM shop_users WHERE id IS NOT NULL)
SELECT u.traffic_source, count(DISTINCT s.user_id) AS buyers, count(DISTINCT s.order_id) AS orders,
       {q.from_cents('sum(s.price_cents)')} AS revenue
FROM sales s LEFT JOIN u ON s.user_id = u.id
GROUP BY u.traffic_source
"""

REVENUE_BY_COUNTRY_SQL = f"""
WITH {_FACTS}, u AS (SELECT id, {q.trim('country')} AS country FROM shop_users WHERE id IS NOT NULL)
SELECT CAST(year({q.ts('s.created_at')}) AS BIGINT) AS order_year, u.country,
       count(DISTINCT s.user_id) AS buyers, count(DISTINCT s.order_id) AS orders,
       {q.from_cents('sum(s.price_cents)')} AS revenue
FROM sales s LEFT JOIN u ON s.user_id = u.id
GROUP BY 1, 2
"""

NEW_VS_RETURNING_DAILY_SQL = f"""
WITH {_FACTS},
t AS (SELECT * FROM sales WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT user_id, min(order_date) AS first_day FROM t GROUP BY user_id)
SELECT t.order_date,
       count(DISTINCT t.user_id) FILTER (WHERE t.order_date = f.first_day) AS new_buyers,
       count(DISTINCT t.user_id) FILTER (WHERE t.order_date <> f.first_day) AS returning_buyers,
       {q.from_cents('sum(t.price_cents) FILTER (WHERE t.order_date = f.first_day)')} AS new_revenue,
       {q.from_cents('sum(t.price_cents) FILTER (WHERE t.order_date <> f.first_day)')} AS returning_revenue
FROM t JOIN f ON t.user_id = f.user_id
GROUP BY t.order_date
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_FACTS},
b AS (SELECT order_id, count(*) AS basket_size, sum(price_cents) AS rev FROM sales
      WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT basket_size, count(*) AS orders, {q.from_cents('sum(rev)')} AS revenue,
       {q.ratio('sum(rev)', 'count(*)')} AS avg_order_value
FROM b GROUP BY basket_size
"""

REPEAT_PURCHASE_RATE_BY_COHORT_SQL = f"""
WITH {_FACTS},
u AS (SELECT user_id, min(order_month) AS cohort_month, count(DISTINCT order_id) AS orders
      FROM sales WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT cohort_month, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       {q.ratio('count(*) FILTER (WHERE orders >= 2)', 'count(*)', 10000)} AS repeat_pct
FROM u GROUP BY cohort_month
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {_FACTS},
u AS (SELECT user_id, CAST(date_diff('day', max(order_date), DATE '2026-01-01') AS BIGINT) AS recency_days,
             count(DISTINCT order_id) AS frequency, sum(price_cents) AS spent
      FROM sales WHERE user_id IS NOT NULL GROUP BY user_id),
n AS (SELECT count(*) AS n FROM u)
SELECT a.user_id, a.recency_days, a.frequency, {q.from_cents('a.spent')} AS monetary,
  CAST(1 + floor(5 * (SELECT count(*) FROM u b WHERE (b.recency_days IS NULL AND a.recency_days IS NOT NULL)
                      OR b.recency_days > a.recency_days) / n.n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM u b WHERE b.frequency < a.frequency) / n.n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM u b WHERE (b.spent IS NULL AND a.spent IS NOT NULL)
                      OR b.spent < a.spent) / n.n) AS INTEGER) AS m_score
FROM u a, n
"""

REGISTRATION_TO_FIRST_PURCHASE_SQL = f"""
WITH {_FACTS},
r AS (SELECT id AS user_id, min(created_at) AS reg FROM shop_users WHERE id IS NOT NULL GROUP BY id
      HAVING min(created_at) IS NOT NULL),
f AS (SELECT user_id, min(created_at) AS first FROM sales WHERE user_id IS NOT NULL AND created_at IS NOT NULL
      GROUP BY user_id)
SELECT {q.month('r.reg')} AS registration_month, count(*) AS users, count(f.first) AS buyers,
       {q.ratio("sum(date_diff('day', " + q.day('r.reg') + ", " + q.day('f.first') + "))", 'count(f.first)', 100)}
         AS avg_days_to_first_purchase
FROM r LEFT JOIN f ON r.user_id = f.user_id
GROUP BY 1
"""

CUSTOMER_SEGMENT_COUNTS_SQL = f"""
WITH cs AS ({CUSTOMER_SUMMARY_SQL})
SELECT customer_segment, count(*) AS customers,
       {q.from_cents('coalesce(sum(' + q.cents('total_spent') + '), 0)')} AS total_spent,
       {q.ratio('count(*)', '(SELECT count(*) FROM cs)', 10000)} AS share_pct
FROM cs GROUP BY customer_segment
"""

COHORT_RETENTION_RATES_SQL = f"""
WITH uc AS ({USER_COHORTS_SQL}),
rows AS (SELECT * FROM uc WHERE cohort_month IS NOT NULL AND activity_month IS NOT NULL),
size AS (SELECT cohort_month, active_users AS cohort_size FROM rows WHERE months_since_first_order = 0)
SELECT r.cohort_month, r.months_since_first_order, r.active_users, s.cohort_size,
       {q.ratio('r.active_users', 's.cohort_size', 10000)} AS retention_pct
FROM rows r LEFT JOIN size s ON r.cohort_month = s.cohort_month
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH stg AS ({STG_ORDER_ITEMS_SQL}), v AS (SELECT * FROM stg WHERE {q.VALID}),
daily AS ({DAILY_REVENUE_BODY}), pp AS ({PRODUCT_PERFORMANCE_BODY}),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
             {q.from_cents('sum(' + q.cents('total_revenue') + ')')} AS monthly_revenue
      FROM daily GROUP BY 1),
t AS (
  SELECT 'daily' AS measure, coalesce(sum({q.cents('total_revenue')}), 0) AS c FROM daily
  UNION ALL SELECT 'monthly', coalesce(sum({q.cents('monthly_revenue')}), 0) FROM m
  UNION ALL SELECT 'product', coalesce(sum({q.cents('total_revenue')}), 0) FROM pp
  UNION ALL SELECT 'items', coalesce(sum({q.cents('sale_price')}), 0) FROM v)
SELECT measure, {q.from_cents('c')} AS total, c = (SELECT c FROM t WHERE measure = 'items') AS matches FROM t
"""
