"""Moves of buyers between value segments from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import sqltext as q
from shoplake.operators.gold import LOW_SEGMENT, NO_PURCHASE, SEGMENTS, segment_of
from shoplake.operators.sales import valid_sales
from shoplake.session import cut_lineage


def customer_segment_moves(order_items: DataFrame) -> DataFrame:
    """Customers by month, segment at the end of the month before, and segment at its own end.

    Segments follow all that a customer has spent so far. Only months in which a customer buys can
    move them, so only those are looked at; who stays follows from the sizes of the segments, which
    are running sums over the calendar. No customer is repeated for months without a purchase.
    """
    sales = valid_sales(order_items).where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    monthly = sales.groupBy("user_id", "order_month").agg(F.sum(F.coalesce("price_cents", F.lit(0))).alias("spent"))
    months = Window.partitionBy("user_id").orderBy("order_month")
    total = F.sum("spent").over(months.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = monthly.select("order_month", total.alias("after"), (total - F.col("spent")).alias("before"), (F.row_number().over(months) == 1).alias("is_new"))
    # A row for each month and pair of segments at most.
    moves = cut_lineage(steps.groupBy("order_month", segment_of("before").alias("from_segment"), segment_of("after").alias("to_segment"))
                        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("is_new").alias("new")))
    span = moves.agg(F.min("order_month").alias("first"), F.max("order_month").alias("last"), F.sum("new").alias("everyone")).where("first IS NOT NULL")
    names = F.array(*map(F.lit, [name for name, _ in SEGMENTS] + [LOW_SEGMENT, NO_PURCHASE]))
    calendar = span.select("everyone", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("order_month")).select("*", F.explode(names).alias("segment"))
    moved = moves.where("from_segment <> to_segment").select("order_month", "from_segment", "to_segment", "customers")
    left = moved.groupBy("order_month", F.col("from_segment").alias("segment")).agg(F.sum("customers").alias("gone"))
    joined = moved.groupBy("order_month", F.col("to_segment").alias("segment")).agg(F.sum("customers").alias("come"))
    flows = calendar.join(left, ["order_month", "segment"], "left").join(joined, ["order_month", "segment"], "left").na.fill(0, ["gone", "come"])
    earlier = Window.partitionBy("segment").orderBy("order_month").rowsBetween(Window.unboundedPreceding, -1)
    start = F.when(F.col("segment") == NO_PURCHASE, F.col("everyone")).otherwise(0)
    size = start + F.coalesce(F.sum(F.col("come") - F.col("gone")).over(earlier), F.lit(0))
    stayed = flows.select("order_month", F.col("segment").alias("from_segment"), F.col("segment").alias("to_segment"), (size - F.col("gone")).alias("customers"))
    return moved.unionByName(stayed.where("customers > 0"))


# SQL (DuckDB) over the raw sources: every customer in every month.
CUSTOMER_SEGMENT_MOVES_SQL = f"""
WITH s AS (SELECT user_id, {q.month('created_at')} AS m, coalesce({q.cents('sale_price')}, 0) AS c
           FROM (SELECT * REPLACE ({q.norm('status')} AS status) FROM order_items)
           WHERE id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL AND {q.VALID}),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM s),
spend AS (SELECT months.m, u.user_id, coalesce(sum(s.c) FILTER (WHERE s.m <= months.m), 0) AS now,
                 coalesce(sum(s.c) FILTER (WHERE s.m < months.m), 0) AS before
          FROM months CROSS JOIN (SELECT DISTINCT user_id FROM s) u JOIN s ON s.user_id = u.user_id GROUP BY 1, 2),
named AS (SELECT m, {{before}} AS a, {{now}} AS b FROM spend)
SELECT m AS order_month, a AS from_segment, b AS to_segment, count(*) AS customers FROM named GROUP BY 1, 2, 3
""".format(**{c: f"CASE WHEN {c} >= 100000 THEN 'VIP' WHEN {c} >= 50000 THEN 'High Value' WHEN {c} >= 10000 THEN 'Mid Value' "
              f"WHEN {c} > 0 THEN 'Low Value' ELSE 'No Purchase' END" for c in ("before", "now")})
