"""Every version of each row, kept as full exports replace one another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.tables import Warehouse, resolve_namespace


def next_versions(latest: DataFrame | None, export: DataFrame, taken_at: dt.datetime) -> DataFrame:
    """The versions in force before an export (``valid_from``), and what the export makes of them.

    A row that the export still holds stays in force, one that it no longer holds ends
    (``valid_to``), and a row that is new begins. Rows are compared over all columns, so one grouping
    does for all three, whatever the key and however often it occurs. Equal rows count once.
    """
    now = F.lit(taken_at).cast("timestamp")
    rows = export.withColumns({"valid_from": F.lit(None).cast("timestamp"), "_held": F.lit(True)})
    if latest is not None:
        rows = rows.unionByName(latest.drop("valid_to").withColumn("_held", F.lit(False)))
    merged = rows.groupBy(*export.columns).agg(F.min("valid_from").alias("valid_from"), F.bool_or("_held").alias("_held"))
    return merged.select(*export.columns, F.coalesce("valid_from", now).alias("valid_from"), F.when(~F.col("_held"), now).alias("valid_to"))


def add_export(wh: Warehouse, name: str, export: DataFrame, taken_at: dt.datetime) -> DataFrame:
    """Add a full export, taken at ``taken_at`` (with a time zone), to the stored history ``name``; returns the history.

    An export that was added before changes nothing. One that is older than the newest and was never
    added raises ValueError, as versions can't be put in between. Versions that have ended are copied
    without a shuffle. A row has few versions, so this costs little more than reading the export.
    """
    ns = resolve_namespace("history", wh.target)
    stamp = taken_at.astimezone(dt.timezone.utc).isoformat(timespec="microseconds")
    stored = wh.current(name, ns)
    if stored and stamp <= stored["inputs"]["export"]:
        if wh.history([(name, ns)]).where(F.col("inputs")["export"] == stamp).isEmpty():
            raise ValueError(f"the export of {stamp} is older than the history of {name}")
        return wh.read(name, ns)
    if stored:
        history = wh.read(name, ns)
        ended = history.where("valid_to IS NOT NULL")
        rows = ended.unionByName(next_versions(history.where("valid_to IS NULL"), export, taken_at))
    else:
        rows = next_versions(None, export, taken_at)
    wh.write(rows, name, ns, description="Every version of each row, with the exports from and to which it was in force.", inputs={"export": stamp})
    return wh.read(name, ns)
