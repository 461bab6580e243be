"""Carts that signed-in visitors leave without buying, found as event files arrive.

A first stream takes the events that count (see ``hourly_events``) and appends them to a folder. A
second one groups them by session. Spark keeps each session's state and hands over only the sessions
that a batch changed, so a batch costs what it brings, however long the stream has run. Both steps
may repeat events or sessions after a failure: neither a maximum nor a set changes by that.

Which carts are abandoned is then read from the sessions' newest states and the purchases, so a
purchase that arrives late withdraws a cart. Session states are kept for good; on a large stream let
Spark hold them on disk (``spark.sql.streaming.stateStore.providerClass``, the RocksDB provider).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.events import EVENT_TIME_SQL, VIEW_URI
from shoplake.sources.tables import HadoopFS, Warehouse, resolve_namespace
from shoplake.streaming.common import run_file_stream
from shoplake.streaming.hourly_events import EVENT_SCHEMA, accept_in_order, greatest_time_before

COUNTED = ("session_id", "user_id", "sequence_number", "event_type", "uri")
COUNTED_SCHEMA = "id bigint, event_time timestamp_ntz, session_id string, user_id bigint, sequence_number bigint, event_type string, uri string"
SESSION_SCHEMA = ("session_id string, cart struct<sequence_number: bigint, id: bigint, event_time: timestamp_ntz, user_id: bigint>, "
                  "last_purchase bigint, products array<bigint>, batch bigint")


def session_states(events: DataFrame) -> DataFrame:
    """For each session its last cart event, the place of its last purchase, and the products viewed."""
    kind = F.col("event_type")
    viewed = F.regexp_extract("uri", r"^/product/([0-9]+)", 1).try_cast("bigint")
    return events.groupBy("session_id").agg(
        F.max(F.when(kind == "cart", F.struct("sequence_number", "id", "event_time", "user_id"))).alias("cart"),
        F.max(F.when(kind == "purchase", F.col("sequence_number"))).alias("last_purchase"),
        F.collect_set(F.when((kind == "product") & F.col("uri").rlike(VIEW_URI), viewed)).alias("products"),
    )


def abandoned_carts(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Carts of signed-in visitors that neither their session nor any purchase within 24 hours followed.

    Carts whose 24 hours aren't over yet are left out. Of a visitor's purchases only the first and
    last of each day matter: one at or after the cart on its own day, or one early enough on the next.
    So a visitor with very many of both doesn't meet all of them in one join.
    """
    now = events.agg(F.max("event_time").alias("now"))
    carts = sessions.where("cart.user_id IS NOT NULL AND coalesce(last_purchase <= cart.sequence_number, true)").select(
        "session_id", "cart.user_id", F.col("cart.event_time").alias("cart_time"), F.sort_array("products").alias("products"))
    until = F.col("cart_time") + F.expr("INTERVAL 24 HOURS")
    carts = carts.join(F.broadcast(now), until <= F.col("now")).withColumn("day", F.to_date("cart_time"))
    bought = events.where("event_type = 'purchase' AND user_id IS NOT NULL").groupBy("user_id", F.to_date("event_time").alias("day")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    same_day = bought.select("user_id", "day", "last")
    next_day = bought.select("user_id", F.date_sub("day", 1).alias("day"), "first")
    left = carts.join(same_day, ["user_id", "day"], "left").join(next_day, ["user_id", "day"], "left")
    return left.where(F.coalesce(F.col("last") < F.col("cart_time"), F.lit(True)) & F.coalesce(F.col("first") > until, F.lit(True))).select(
        "session_id", "user_id", "cart_time", "products")


def stream_abandoned_carts(spark: SparkSession, events_path: str, root: str, checkpoint: str, target: str = "prod",
                           max_files_per_trigger: int | None = None, table: str = "abandoned_carts") -> DataFrame:
    """Run both streams over the files now present, store the carts abandoned by now, and return them."""
    base = checkpoint.rstrip("/")
    files = HadoopFS(spark, base)
    counted, states = f"{base}-counted", f"{base}-sessions"

    def count(batch: DataFrame, batch_id: int) -> None:
        carried = greatest_time_before(files, f"{base}-greatest-time", batch, batch_id)
        events = accept_in_order(batch, carried, columns=COUNTED)
        events.select("id", "event_time", *COUNTED).write.mode("append").parquet(counted)

    def keep(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(states)

    for folder in (counted, states):  # an empty first file, so that a stream without events has a result
        if not files.exists(folder):
            spark.createDataFrame([], COUNTED_SCHEMA if folder == counted else SESSION_SCHEMA).write.mode("append").parquet(folder)
    run_file_stream(spark, events_path, EVENT_SCHEMA, count, checkpoint, max_files_per_trigger)
    stream = session_states(spark.readStream.schema(COUNTED_SCHEMA).parquet(counted)).writeStream.outputMode("update")
    stream.foreachBatch(keep).option("checkpointLocation", f"{base}-sessions-checkpoint").trigger(availableNow=True).start().awaitTermination()
    state = F.struct("batch", "cart", "last_purchase", "products")
    newest = spark.read.schema(SESSION_SCHEMA).parquet(states).where("cart IS NOT NULL").groupBy("session_id").agg(F.max(state).alias("s")).select("session_id", "s.*")
    wh, ns = Warehouse(spark, root, target), resolve_namespace("gold", target)
    wh.write(abandoned_carts(newest, spark.read.schema(COUNTED_SCHEMA).parquet(counted)), table, ns, description="Carts that signed-in visitors left without buying within 24 hours.")
    return wh.read(table, ns)


# SQL (DuckDB): the final list over the whole event table in id order.
ABANDONED_CARTS_SQL = rf"""
WITH d AS (SELECT DISTINCT * FROM web_events),
t AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM d),
m AS (SELECT *, max(event_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM t),
a AS (SELECT * FROM m WHERE event_time IS NOT NULL AND (prev IS NULL OR event_time >= prev - INTERVAL 7 DAY)),
c AS (SELECT * FROM a WHERE event_type = 'cart' QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY sequence_number DESC, id DESC) = 1)
SELECT session_id, user_id, event_time AS cart_time,
       coalesce((SELECT list(DISTINCT CAST(regexp_extract(uri, '^/product/([0-9]+)', 1) AS BIGINT) ORDER BY CAST(regexp_extract(uri, '^/product/([0-9]+)', 1) AS BIGINT))
                 FROM a WHERE a.session_id = c.session_id AND event_type = 'product' AND regexp_matches(uri, '^/product/[0-9]+\z')), []) AS products
FROM c WHERE user_id IS NOT NULL AND event_time + INTERVAL 24 HOUR <= (SELECT max(event_time) FROM a)
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.session_id = c.session_id AND event_type = 'purchase' AND a.sequence_number > c.sequence_number)
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.user_id = c.user_id AND event_type = 'purchase' AND a.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR)
"""
