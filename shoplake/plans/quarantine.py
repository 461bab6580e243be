"""Refreshes that set bad source rows aside, so that every layer is published.

A row is set aside if the declared checks would fail because of it: its id is missing or stands for
different rows, or a value is missing or unknown that later layers need. Set-aside rows are stored
as ``quarantine_<source>`` with all their reasons; the others are the sources of the layers.

New arrivals are merged without the earlier exports: only rows that share an id with an arrival are
judged anew, and only the days, products and customers that they touch are recomputed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import norm, utc_date
from shoplake.operators.silver import stg_order_items, stg_orders
from shoplake.operators.quality import SILVER_STATUSES
from shoplake.plans import refresh
from shoplake.plans.layers import SOURCES, SPECS, TABLES, LayerFrames
from shoplake.schemas import SOURCE_COLUMNS
from shoplake.session import cut_lineage
from shoplake.sources.tables import Warehouse, resolve_namespace

#: Sources whose new rows can be merged, with their id.
ARRIVING = {"shop_orders": "order_id", "order_items": "id"}
CHANGE_SCHEMA = "layer string, table_name string, row_count bigint, rows_added bigint, rows_removed bigint"


def _id_of(source: str) -> str:
    return ARRIVING.get(source, "id")


def _flaws(source: str) -> dict[str, Column]:
    """Reasons to set a row aside that can be told from the row alone."""
    needed = {"shop_orders": ("order_id", "user_id"), "order_items": ("id", "sale_price", "created_at", "product_id")}.get(source, ("id",))
    flaws = {f"null_{column}": F.col(column).isNull() for column in needed}
    if source == "shop_orders":
        status = norm("status")
        flaws["unknown_status"] = status.isNull() | ~status.isin(*SILVER_STATUSES)
    return flaws


def judge_rows(source: str, rows: DataFrame) -> DataFrame:
    """Distinct rows with ``reasons``, the array of reasons to set each one aside; empty if it's sound.

    All rows whose id stands for different rows have the reason ``shared_id``. Shared ids are stored
    before they are joined back, so that Spark can split an id with very many rows.
    """
    key = _id_of(source)
    rows = cut_lineage(rows.distinct())
    shared = cut_lineage(rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_shared")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_shared"))
    joined = rows.where(F.col(key).isNotNull()).join(shared, F.col(key) == F.col("_shared"), "left")
    joined = joined.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
    reasons = [F.when(flaw, F.lit(reason)) for reason, flaw in _flaws(source).items()]
    reasons.append(F.when(F.col("_shared").isNotNull(), F.lit("shared_id")))
    return joined.withColumn("reasons", F.array_compact(F.array(*reasons))).drop("_shared")


def sound(judged: DataFrame) -> DataFrame:
    return judged.where(F.size("reasons") == 0).drop("reasons")


def set_aside(judged: DataFrame) -> DataFrame:
    return judged.where(F.size("reasons") > 0)


def refresh_with_quarantine(spark: SparkSession, sources: dict[str, DataFrame], root: str, target: str = "prod") -> list[tuple]:
    """Store the quarantine tables, then refresh all layers from the sound rows of ``sources``.

    Returns (layer, table_name, row_count, passed) for each stored table.
    """
    wh = Warehouse(spark, root, target)
    ns = resolve_namespace("quarantine", target)

    def split(source: str) -> tuple[str, DataFrame, int]:
        judged = cut_lineage(judge_rows(source, sources[source]))
        info = wh.write(set_aside(judged), f"quarantine_{source}", ns, description=f"Rows of {source} that were set aside, with the reasons.")
        return source, sound(judged), info["rows"]

    with ThreadPoolExecutor(refresh.SIDE_BY_SIDE) as pool:
        parts = list(pool.map(split, SOURCES))
    rows = [("quarantine", f"quarantine_{source}", count, None) for source, _, count in parts]
    return rows + refresh.refresh_layers(spark, None, root, target=target, sources={source: clean for source, clean, _ in parts})


def _among(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows whose values of the columns of ``keys`` are in it (left_semi) or not (left_anti); NULLs agree."""
    named = keys.toDF(*(f"_{c}" for c in keys.columns))
    return rows.join(named, reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys.columns)), how)


class _Changes:
    """Replaces parts of stored tables and keeps count of the rows that differ."""

    def __init__(self, wh: Warehouse, target: str):
        self.wh, self.target, self.run = wh, target, refresh.next_run(wh, target)
        self.frames = LayerFrames(wh.spark, None, wh, target)
        self.counts: dict[str, tuple[int, int]] = {}

    def read(self, name: str, layer: str | None = None) -> DataFrame:
        return self.wh.read(name, resolve_namespace(layer or SPECS[name].layer, self.target))

    def replace(self, name: str, fresh: DataFrame, keys: DataFrame | None = None, layer: str | None = None, inputs: dict | None = None) -> None:
        """Put ``fresh`` in the place of the rows with these ``keys`` (of all rows without keys).

        If that changes nothing, no version is written.
        """
        stored, fresh = self.read(name, layer), cut_lineage(fresh)
        before = cut_lineage(stored if keys is None else _among(stored, keys, "left_semi"))
        self.counts[name] = fresh.exceptAll(before).count(), before.exceptAll(fresh).count()
        if any(self.counts[name]):
            if layer is None and SPECS[name].layer != "bronze":
                inputs = {i: self.wh.current(i, resolve_namespace(SPECS[i].layer, self.target))["version"] for i in SPECS[name].inputs}
            kept = fresh if keys is None else _among(stored, keys, "left_anti").unionByName(fresh)
            self.wh.write(kept, name, resolve_namespace(layer or SPECS[name].layer, self.target), inputs=inputs, run=None if layer else self.run)


def _merge_source(changes: _Changes, source: str, arrivals: DataFrame) -> DataFrame:
    """Judge the arrivals together with stored rows of the same ids; returns all of these rows."""
    columns, key = [c for c, _ in SOURCE_COLUMNS[source]], _id_of(source)
    bronze = next(t.name for t in TABLES if t.layer == "bronze" and t.inputs == (source,))
    ids = cut_lineage(arrivals.select(key).distinct())
    own = changes.read(bronze).columns[0]  # bronze keeps the order of columns and may rename them
    clean = _among(changes.read(bronze).toDF(*columns), ids, "left_semi")
    bad = _among(changes.read(f"quarantine_{source}", "quarantine").select(*columns), ids, "left_semi")
    judged = cut_lineage(judge_rows(source, arrivals.select(*columns).unionByName(clean).unionByName(bad)))
    # Rows only ever move into quarantine, and do so first: a stop in between leaves them in both, not in neither.
    changes.replace(f"quarantine_{source}", set_aside(judged), ids, "quarantine")
    changes.replace(bronze, SPECS[bronze].build(sound(judged)), ids.toDF(own), inputs={source: "arrivals"})
    return judged


def merge_arrivals(spark: SparkSession, arrivals: dict[str, DataFrame], root: str, target: str = "prod") -> list[tuple]:
    """Bring the tables of ``refresh_with_quarantine`` up to date after new orders and items.

    Afterwards they hold what that refresh would store from all rows. Returns CHANGE_SCHEMA rows for
    the 13 layer tables; a changed row counts as removed and as added. What has to be recomputed
    follows from the arrivals and stored source rows alone, so a run that stopped part way is
    finished by running it again, and one without news changes nothing.
    """
    unknown = set(arrivals) - set(ARRIVING)
    if unknown:
        raise ValueError(f"only {sorted(ARRIVING)} can be merged, not {sorted(unknown)}: run a full refresh")
    changes = _Changes(Warehouse(spark, root, target), target)
    if "shop_orders" in arrivals:
        orders = _merge_source(changes, "shop_orders", arrivals["shop_orders"])
        changes.replace("stg_orders", stg_orders(SPECS["bronze_orders"].build(sound(orders))), orders.select("order_id").distinct())
    if "order_items" in arrivals:
        items = _merge_source(changes, "order_items", arrivals["order_items"])
        fresh = stg_order_items(SPECS["bronze_order_items"].build(sound(items)), changes.read("bronze_products"))
        changes.replace("stg_order_items", fresh, items.select(F.col("id").alias("order_item_id")).distinct())
        stored = changes.read("stg_order_items")
        for name, column in (("daily_revenue", utc_date("created_at").alias("order_date")), ("product_performance", F.col("product_id"))):
            touched = cut_lineage(items.select(column).distinct())
            changes.replace(name, SPECS[name].build(_among(stored, touched, "left_semi")), touched)
        buyers = cut_lineage(items.select("user_id").distinct())
        users = _among(changes.read("stg_users"), buyers, "left_semi")
        changes.replace("customer_summary", SPECS["customer_summary"].build(users, _among(stored, buyers, "left_semi")), buyers)
        # A buyer's new first month changes both its old and its new cohort; these tables are small.
        for name in ("user_cohorts", "rpt_executive_summary", "rpt_top_products"):
            changes.replace(name, changes.frames.build(name))
    return [(layer, name, rows, *changes.counts.get(name, (0, 0))) for layer, name, rows in refresh.stored_tables(spark, root, target)]
