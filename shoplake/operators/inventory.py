"""Inventory analytics: stock on hand, sell-through and sale/stock consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import cents, from_cents, month_start, norm, rounded_ratio, utc_date
from shoplake.functions import sqltext as q
from shoplake.session import cut_lineage


def inventory_on_hand_by_product(inventory: DataFrame) -> DataFrame:
    """Units stocked, sold and on hand per product, with mean days from stocking to sale.

    Days are fractional: the exact mean of (sold - stocked) in microseconds,
    converted to days and rounded half away from zero to two decimals.
    """
    sold = F.col("sold_at").isNotNull()
    micros = F.unix_micros("sold_at") - F.unix_micros("created_at")
    agg = inventory.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("stocked"),
        F.count(F.when(sold, F.lit(1))).alias("sold"),
        F.count(F.when(~sold, F.lit(1))).alias("on_hand"),
        F.sum(F.when(sold, micros)).alias("_us"),
    )
    return agg.select(
        "product_id", "stocked", "sold", "on_hand",
        rounded_ratio(F.col("_us"), F.col("sold") * 86_400_000_000, 100).alias("avg_days_to_sell"),
    )


def inventory_sell_through_by_category(inventory: DataFrame) -> DataFrame:
    """Stock received and sold per stocking month, category and distribution centre."""
    agg = inventory.groupBy(
        month_start(utc_date("created_at")).alias("stock_month"), "product_category",
        "product_distribution_center_id",
    ).agg(
        F.count(F.lit(1)).alias("stocked"),
        F.count(F.when(F.col("sold_at").isNotNull(), F.lit(1))).alias("sold"),
        F.sum(cents("cost")).alias("_cost"),
    )
    return agg.select(
        "stock_month", "product_category", "product_distribution_center_id", "stocked", "sold",
        rounded_ratio("sold", "stocked", 10000).alias("sell_through_pct"),
        from_cents("_cost").alias("stock_cost"),
    )


def inventory_sale_mismatch(order_items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sold items whose inventory unit is missing, of another product, or not marked sold.

    Items with a known status other than cancelled are checked, repeats kept.
    Inventory ids are unique, so the lookup join adds no rows.
    """
    status = norm("status")
    items = order_items.where(F.col("id").isNotNull() & status.isNotNull() & (status != "cancelled")).select(
        "id", "inventory_item_id", "product_id"
    )
    units = inventory.select(
        F.col("id").alias("inventory_item_id"), F.col("product_id").alias("_unit_product"),
        F.col("sold_at").alias("_sold"), F.lit(True).alias("_found"),
    )
    joined = items.join(units, "inventory_item_id", "left")
    problems = F.array_compact(F.array(
        F.when(F.col("_found").isNull(), F.lit("missing_unit")),
        F.when(F.col("_found") & F.col("product_id").isNotNull()
               & (F.col("_unit_product") != F.col("product_id")), F.lit("other_product")),
        F.when(F.col("_found") & F.col("_sold").isNull(), F.lit("not_sold")),
    ))
    return joined.select("id", "inventory_item_id", F.explode(problems).alias("problem"))


WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def inventory_aging(inventory: DataFrame) -> DataFrame:
    """Units on hand by full weeks since stocking, category and distribution centre.

    Age is counted up to the latest stocking or sale in the table.
    """
    latest = inventory.agg(F.max(F.greatest(F.unix_micros("created_at"), F.unix_micros("sold_at")))).first()[0] or 0
    weeks = F.floor((F.lit(latest) - F.unix_micros("created_at")) / WEEK_MICROS).cast("bigint").alias("weeks_in_stock")
    return inventory.where(F.col("sold_at").isNull()).groupBy("product_category", "product_distribution_center_id", weeks).agg(
        F.count(F.lit(1)).alias("units"))


def product_stockout_periods(inventory: DataFrame) -> DataFrame:
    """Periods in which none of a product's units was on hand, though one was earlier.

    Arrivals and departures are netted per moment, so a unit that arrives just as the last one
    leaves prevents a period, and then summed up over time. Sums run within months and go on from
    the totals of earlier months, so a product with very many units is spread over several tasks.
    """
    units = inventory.where(F.col("sold_at").isNull() | (F.col("sold_at") > F.col("created_at")))
    moves = units.select("product_id", F.explode(F.array(
        F.struct(F.col("created_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("sold_at").alias("at"), F.lit(-1).alias("change")),
    )).alias("move")).select("product_id", "move.*").where("at IS NOT NULL")
    net = moves.groupBy("product_id", "at").agg(F.sum("change").alias("change")).where("change != 0")
    net = cut_lineage(net.withColumn("month", month_start("at")))
    months = net.groupBy("product_id", "month").agg(F.sum("change").alias("_total"), F.min("at").alias("_first"))
    by_month = Window.partitionBy("product_id").orderBy("month")
    months = months.select(
        "product_id", "month", (F.sum("_total").over(by_month) - F.col("_total")).alias("_before"), F.lead("_first").over(by_month).alias("_next"))
    in_month = Window.partitionBy("product_id", "month").orderBy("at")
    moments = net.select("product_id", "month", "at", F.sum("change").over(in_month).alias("_so_far"), F.lead("at").over(in_month).alias("_following"))
    return moments.join(months, ["product_id", "month"]).where(F.col("_before") + F.col("_so_far") == 0).select(
        "product_id", F.col("at").alias("out_from"), F.coalesce("_following", "_next").alias("back_at"))


# Oracle SQL (DuckDB) over the raw sources.
INVENTORY_ON_HAND_BY_PRODUCT_SQL = f"""
SELECT product_id, count(*) AS stocked, count(sold_at) AS sold, count(*) - count(sold_at) AS on_hand,
       {q.ratio('sum(epoch_us(sold_at) - epoch_us(created_at))', '86400000000 * count(sold_at)', 100)}
         AS avg_days_to_sell
FROM inventory_items GROUP BY product_id
"""

INVENTORY_SELL_THROUGH_BY_CATEGORY_SQL = f"""
SELECT {q.month('created_at')} AS stock_month, product_category, product_distribution_center_id,
       count(*) AS stocked, count(sold_at) AS sold, {q.ratio('count(sold_at)', 'count(*)', 10000)} AS sell_through_pct,
       {q.from_cents('sum(' + q.cents('cost') + ')')} AS stock_cost
FROM inventory_items GROUP BY 1, 2, 3
"""

INVENTORY_SALE_MISMATCH_SQL = f"""
WITH i AS (SELECT id, inventory_item_id, product_id FROM order_items
           WHERE id IS NOT NULL AND {q.norm('status')} IS NOT NULL AND {q.norm('status')} <> 'cancelled'),
j AS (SELECT i.*, u.id AS unit_id, u.product_id AS unit_product, u.sold_at
      FROM i LEFT JOIN inventory_items u ON i.inventory_item_id = u.id)
SELECT id, inventory_item_id, 'missing_unit' AS problem FROM j WHERE unit_id IS NULL
UNION ALL
SELECT id, inventory_item_id, 'other_product' FROM j
  WHERE unit_id IS NOT NULL AND product_id IS NOT NULL AND unit_product <> product_id
UNION ALL
SELECT id, inventory_item_id, 'not_sold' FROM j WHERE unit_id IS NOT NULL AND sold_at IS NULL
"""

INVENTORY_AGING_SQL = """
SELECT product_category, product_distribution_center_id,
       CAST(floor((epoch_us((SELECT greatest(max(created_at), max(sold_at)) FROM inventory_items)) - epoch_us(created_at))
                  / 604800000000) AS BIGINT) AS weeks_in_stock, count(*) AS units
FROM inventory_items WHERE sold_at IS NULL GROUP BY 1, 2, 3
"""

PRODUCT_STOCKOUT_PERIODS_SQL = """
WITH u AS (SELECT * FROM inventory_items WHERE sold_at IS NULL OR sold_at > created_at),
m AS (SELECT product_id, created_at AS moment, 1 AS change FROM u
      UNION ALL SELECT product_id, sold_at, -1 FROM u WHERE sold_at IS NOT NULL),
n AS (SELECT product_id, moment, sum(change) AS change FROM m GROUP BY 1, 2 HAVING sum(change) <> 0),
r AS (SELECT product_id, moment AS out_from, sum(change) OVER w AS on_hand, lead(moment) OVER w AS back_at
      FROM n WINDOW w AS (PARTITION BY product_id ORDER BY moment))
SELECT product_id, out_from, back_at FROM r WHERE on_hand = 0
"""
