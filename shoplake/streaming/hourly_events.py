"""Hourly click-stream counts kept current as event files arrive in id order.

An event is dropped when its time is NULL or more than the allowed lateness
(7 days) earlier than the greatest time among events of smaller id. Within a
micro-batch that running maximum is computed over id order; each batch leaves the
greatest time so far to the next one. Accepted events are staged by month; the hours of
the days a batch touches are recounted from the staged events of those days alone,
with re-delivered copies (same id) counted once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.datetimes import parse_datetime
from shoplake.operators.events import EVENT_TIME_SQL, deduplicate_events
from shoplake.operators.ranking import after_running_max
from shoplake.sources.tables import HadoopFS, Warehouse, resolve_namespace
from shoplake.streaming.common import DatedStage, run_file_stream
from shoplake.streaming.daily_revenue import on_days

EVENT_SCHEMA = (
    "id bigint, user_id bigint, sequence_number bigint, session_id string, created_at string, "
    "ip_address string, city string, state string, postal_code string, browser string, "
    "traffic_source string, uri string, event_type string"
)
ALLOWED_LATENESS = _dt.timedelta(days=7)


def hourly_counts(accepted: DataFrame) -> DataFrame:
    """Per hour of event time: distinct events, sessions and purchase events."""
    return accepted.groupBy("window_start").agg(
        F.countDistinct("id").alias("events"),
        F.countDistinct("session_id").alias("sessions"),
        F.countDistinct(F.when(F.col("event_type") == "purchase", F.col("id"))).alias("purchases"),
    ).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "events", "sessions", "purchases",
    )


def greatest_time_before(files: HadoopFS, folder: str, batch: DataFrame, batch_id: int) -> _dt.datetime | None:
    """Greatest event time of all earlier batches; leaves that of this one in ``folder`` for the next."""
    before = files.read_text(f"{folder}/{batch_id - 1}") if batch_id else ""
    carried = _dt.datetime.fromisoformat(before) if before else None
    if not files.exists(f"{folder}/{batch_id}"):  # else this batch is replayed
        own = batch.agg(F.max(parse_datetime("created_at"))).first()[0]
        known = [t for t in (carried, own) if t is not None]
        files.publish_text(f"{folder}/{batch_id}", max(known).isoformat() if known else "")
    return carried


def accept_in_order(events: DataFrame, carried_max, lateness: _dt.timedelta = ALLOWED_LATENESS,
                    columns: tuple[str, ...] = ("session_id", "event_type")) -> DataFrame:
    """Events with a time, not later than ``lateness`` behind the running maximum.

    ``carried_max`` is the greatest event time before these events (or None). ``columns``
    are kept beside the id, the event time and its hour and month.
    """
    timed = deduplicate_events(events).withColumn("event_time", parse_datetime("created_at"))
    ordered = after_running_max(timed.select("id", "event_time", *columns),
                                "id", "event_time", "_before")
    before = F.col("_before")
    if carried_max is not None:
        before = F.greatest(before, F.lit(carried_max).cast("timestamp_ntz"))
    keep = F.col("event_time").isNotNull() & (
        before.isNull() | (F.col("event_time") >= before - F.lit(lateness))
    )
    return ordered.where(keep).select(
        "id", "event_time", *columns,
        F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"),
        F.trunc("event_time", "month").alias("event_month"),
    )


def stream_hourly_event_counts(spark: SparkSession, events_path: str, root: str, checkpoint: str,
                               target: str = "prod", max_files_per_trigger: int | None = None,
                               table: str = "hourly_event_counts") -> DataFrame:
    """Run the stream over the files now present; return the stored hourly table."""
    wh = Warehouse(spark, root, target)
    ns = resolve_namespace("gold", target)
    base = checkpoint.rstrip("/")
    stage = DatedStage(spark, f"{base}-accepted", "event_month")
    files = HadoopFS(spark, base)
    greatest = f"{base}-greatest-time"  # one small file for each batch

    def process(batch: DataFrame, batch_id: int) -> None:
        carried = greatest_time_before(files, greatest, batch, batch_id)
        accepted = accept_in_order(batch, carried).persist()
        try:
            days = [r[0] for r in accepted.select(F.to_date("event_time")).distinct().collect()]
            months = stage.write(accepted, batch_id)
        finally:
            accepted.unpersist()
        if not months:
            return
        staged = stage.read(months).where(F.col("event_time") >= F.lit(min(days)))
        recomputed = hourly_counts(on_days(staged.withColumn("event_date", F.to_date("event_time")), "event_date", days))
        current = wh.read(table, ns) if wh.exists(table, ns) else None
        if current is not None:
            keep = on_days(current.withColumn("_d", F.to_date("window_start")), "_d", days, keep=False).drop("_d")
            merged = keep.unionByName(recomputed)
        else:
            merged = recomputed
        wh.write(merged, table, ns, description="Hourly click-stream counts kept current from the event stream.")

    run_file_stream(spark, events_path, EVENT_SCHEMA, process, checkpoint, max_files_per_trigger)
    return wh.read(table, ns)


# Oracle SQL (DuckDB): the final hourly table over the whole event table in id order.
HOURLY_EVENT_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT id, created_at, session_id, event_type FROM web_events),
t AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM d),
m AS (SELECT *, max(event_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM t),
a AS (SELECT * FROM m WHERE event_time IS NOT NULL AND (prev IS NULL OR event_time >= prev - INTERVAL 7 DAY))
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT id) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT id) FILTER (WHERE event_type = 'purchase') AS purchases
FROM a GROUP BY 1, 2
"""
