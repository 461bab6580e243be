"""Which visit led to a sale: credit each item to the buyer's last event before buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import from_cents
from shoplake.functions import sqltext as q
from shoplake.operators.events import EVENT_TIME_SQL, with_event_time
from shoplake.operators.sales import valid_sales


def last_touches(items: DataFrame, events: DataFrame) -> DataFrame:
    """Valid items with `touch`, the last event of their buyer no later than `created_at`.

    `touch` is a struct of the event's time, id and traffic source; NULL if there is none. Sales and
    events are put in one order for each buyer and day, and the last event is carried forward. A
    day opens with the last event of earlier days, which comes from one row a day, so even a buyer
    with a large share of all events is spread over as many tasks as there are days.
    """
    sales = valid_sales(items).select(
        "order_id", "price_cents", "user_id", F.col("created_at").cast("timestamp_ntz").alias("at"), F.col("order_date").alias("day"))
    has_buyer = F.col("user_id").isNotNull() & F.col("at").isNotNull()
    dated = sales.where(has_buyer)
    touch = F.struct(F.col("event_time").alias("at"), "id", "traffic_source").alias("touch")
    touches = with_event_time(events).where("user_id IS NOT NULL AND event_time IS NOT NULL")
    touches = touches.select("user_id", F.to_date("event_time").alias("day"), touch)

    sale_days = dated.select("user_id", "day").distinct()
    last_of_day = touches.groupBy("user_id", "day").agg(F.max("touch").alias("touch"))
    by_day = sale_days.withColumn("sale", F.lit(True)).unionByName(last_of_day, allowMissingColumns=True)
    before = Window.partitionBy("user_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    opening = by_day.withColumn("touch", F.max("touch").over(before)).where("sale").select("user_id", "day", "touch")

    # Only events on days with a sale of the same buyer matter from here on.
    steps = opening.unionByName(touches.join(sale_days, ["user_id", "day"], "left_semi"))
    steps = steps.withColumn("at", F.col("touch.at")).unionByName(dated.withColumn("sale", F.lit(True)), allowMissingColumns=True)
    # The greatest touch so far is the latest one and, among equal times, the one with the greatest id.
    so_far = Window.partitionBy("user_id", "day").orderBy("at")
    found = steps.withColumn("touch", F.max("touch").over(so_far)).where("sale").drop("sale")
    return found.unionByName(sales.where(~has_buyer), allowMissingColumns=True)


def revenue_by_last_touch(items: DataFrame, events: DataFrame) -> DataFrame:
    """Items, orders and revenue by the traffic source of each sale's last touch.

    Sales without a touch, or whose touch has no source, share the NULL row.
    """
    return last_touches(items, events).groupBy(F.col("touch.traffic_source").alias("traffic_source")).agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"), from_cents(F.sum("price_cents")).alias("revenue"))


# SQL (DuckDB) over the raw sources.
REVENUE_BY_LAST_TOUCH_SQL = f"""
WITH touches AS (SELECT DISTINCT user_id, id, traffic_source, event_time
                 FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM web_events)
                 WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
sales AS (SELECT row_number() OVER () AS n, order_id, user_id, {q.ts('created_at')} AS moment, {q.cents('sale_price')} AS cents
          FROM (SELECT * REPLACE ({q.norm('status')} AS status) FROM order_items) WHERE id IS NOT NULL AND {q.VALID}),
found AS (SELECT n, arg_max(struct_pack(source := traffic_source), struct_pack(t := event_time, i := id)) AS touch
          FROM sales JOIN touches ON sales.user_id = touches.user_id AND event_time <= moment GROUP BY n)
SELECT touch.source AS traffic_source, count(*) AS items, count(DISTINCT order_id) AS orders,
       {q.from_cents('sum(cents)')} AS revenue
FROM sales LEFT JOIN found USING (n) GROUP BY 1
"""
