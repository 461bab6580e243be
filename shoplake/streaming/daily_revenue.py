"""Daily revenue kept current from a stream of order item files.

Each micro-batch is staged by UTC month. The days it touches are then recomputed from
every staged item of those days and swapped into the stored table. Only folders of their
months are opened, and a filter on the time skips files of other days. Replaying a batch stages the same rows as a new attempt, of
which one is read, and recomputes the same days, so nothing is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import month_start, utc_date
from shoplake.operators import bronze, gold, silver
from shoplake.schemas import SOURCE_COLUMNS
from shoplake.sources.tables import Warehouse, resolve_namespace
from shoplake.streaming.common import DatedStage, run_file_stream

ITEM_SCHEMA = ", ".join(f"{c} {t}" for c, t in SOURCE_COLUMNS["order_items"])


def _day_table(spark: SparkSession, column: str, days: list) -> DataFrame:
    return spark.createDataFrame([(d,) for d in days], f"{column} date")


def on_days(df: DataFrame, column: str, days: list, keep: bool = True) -> DataFrame:
    """Rows whose ``column`` is (``keep``) or is not one of ``days``; a NULL in ``days`` means the NULL day.

    A semi (or anti) join with a broadcast table of the days: one row per calendar
    day touched, so its size is bounded by the calendar, not by the data.
    """
    table = _day_table(df.sparkSession, "_day", days)
    cond = df[column].eqNullSafe(table["_day"])
    return df.join(F.broadcast(table), cond, "left_semi" if keep else "left_anti")


def between_days(days: list) -> Column:
    """Whether ``created_at`` lies between the first and the last of ``days``; NULL counts if it is one of them."""
    created, known = F.col("created_at"), [d for d in days if d is not None]
    midnight = lambda day: F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
    within = (created >= midnight(min(known))) & (created < midnight(max(known) + dt.timedelta(1))) if known else F.lit(False)
    return within | created.isNull() if None in days else within


def merge_days(stored: DataFrame | None, recomputed: DataFrame, days: list) -> DataFrame:
    """Stored rows of untouched days, plus the recomputed rows of touched days."""
    if stored is None:
        return recomputed
    return on_days(stored, "order_date", days, keep=False).unionByName(recomputed)


def stream_daily_revenue(spark: SparkSession, items_path: str, products: DataFrame, root: str,
                         checkpoint: str, target: str = "prod", max_files_per_trigger: int | None = None,
                         table: str = "daily_revenue_live") -> DataFrame:
    """Run the stream over the files now present; return the stored daily table."""
    wh = Warehouse(spark, root, target)
    ns = resolve_namespace("gold", target)
    # staging belongs to this stream's progress: a new checkpoint starts a new staging area
    stage = DatedStage(spark, f"{checkpoint.rstrip('/')}-staged-items", "order_month")
    catalogue = bronze.bronze_products(products)

    def process(batch: DataFrame, batch_id: int) -> None:
        months = stage.write(batch.withColumn("order_month", month_start(utc_date("created_at"))), batch_id)
        if not months:
            return
        days = [r[0] for r in batch.select(utc_date("created_at")).distinct().collect()]
        items = stage.read(months).where(between_days(days)).withColumn("order_date", utc_date("created_at"))
        items = on_days(items, "order_date", days).select(*[c for c, _ in SOURCE_COLUMNS["order_items"]])
        recomputed = gold.daily_revenue(silver.stg_order_items(bronze.bronze_order_items(items), catalogue))
        current = wh.read(table, ns) if wh.exists(table, ns) else None
        wh.write(merge_days(current, recomputed, days), table, ns,
                 description="Daily revenue kept current from the order item stream.")

    run_file_stream(spark, items_path, ITEM_SCHEMA, process, checkpoint, max_files_per_trigger)
    return wh.read(table, ns)
