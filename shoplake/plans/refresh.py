"""Layered refresh: rebuild, store, check, and stop before the next layer on failure.

Each layer's tables are built from the stored tables of the layer before (bronze
from the sources), written with whole-table replacement, then checked. Commit
records carry the versions of their inputs, which lets an interrupted refresh
resume by rebuilding only missing or stale tables. After a refresh each table can
be read by name, for example ``spark.table("gold_prod.daily_revenue")``.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.quality import QUALITY_LAYERS, RULES, QualityGateError, enforce, quality_report
from shoplake.plans.layers import LAYERS, SOURCES, SPECS, TABLES, LayerFrames, tables_of
from shoplake.sources.readers import source_path
from shoplake.sources.tables import Warehouse, resolve_namespace

#: Tables of a layer that are built side by side.
SIDE_BY_SIDE = 4
RESULT_SCHEMA = "layer string, table_name string, row_count bigint, passed boolean"


def _input_stamps(wh: Warehouse, frames: LayerFrames, name: str) -> dict:
    spec = SPECS[name]
    stamps = {}
    for i in spec.inputs:
        if i in frames.sources:
            stamps[i] = uuid.uuid4().hex  # rows that were passed on have no state to come back to
        elif spec.layer == "bronze":
            stamps[i] = wh.fingerprint(source_path(frames.source_dir, i))
        else:
            info = wh.current(i, resolve_namespace(SPECS[i].layer, frames.target))
            stamps[i] = info["version"] if info else None
    return stamps


def fresh_tables(wh: Warehouse, frames: LayerFrames) -> set[str]:
    """Stored tables whose recorded inputs are still current, all the way up to the sources."""
    fresh: set[str] = set()
    for spec in TABLES:
        info = wh.current(spec.name, resolve_namespace(spec.layer, frames.target))
        if info is None:
            continue
        upstream_fresh = spec.layer == "bronze" or all(i in fresh for i in spec.inputs)
        if upstream_fresh and info.get("inputs") == _input_stamps(wh, frames, spec.name):
            fresh.add(spec.name)
    return fresh


def _layer_tables(frames: LayerFrames, layer: str, tables: set[str]) -> dict[str, DataFrame]:
    """Current contents of everything a layer's checks read."""
    if layer == "source":
        return {s: frames.source(s) for s in SOURCES}
    return {t.name: frames.stored(t.name) for t in tables_of(layer) if t.name in tables}


def check_layer(wh: Warehouse, frames: LayerFrames, layer: str, rules=RULES) -> list:
    """Run one layer's assertions over its current contents; returns the report rows."""
    if not any(r.layer == layer for r in rules):
        return []
    return quality_report(_layer_tables(frames, layer, {r.table for r in rules}), rules, layer).collect()


def check_stored(spark: SparkSession, source_dir: str | None, root: str, layers=QUALITY_LAYERS, target: str = "prod",
                 rules=RULES) -> list[tuple]:
    """(layer, table_name, columns, check_name, failures, passed) of each rule on the tables as they are stored.

    Writes nothing. Rules on a table that isn't stored have no failures (None) and don't pass.
    """
    wh = Warehouse(spark, root, target)
    frames = LayerFrames(spark, source_dir, wh, target)
    stored = {*SOURCES, *(name for _, name, _ in stored_tables(spark, root, target))}
    found = [r for r in rules if r.table in stored]
    rows = [tuple(row) for layer in layers for row in check_layer(wh, frames, layer, found)]
    return rows + [(r.layer, r.table, r.column, r.check, None, False) for r in rules if r.layer in layers and r.table not in stored]


def _passed_by_table(rows) -> dict[str, bool]:
    out: dict[str, bool] = {}
    for r in rows:
        out[r["table_name"]] = out.get(r["table_name"], True) and bool(r["passed"])
    return out


def next_run(wh: Warehouse, target: str) -> int:
    """One more than the latest refresh that stored any layer table."""
    current = [wh.current(t.name, resolve_namespace(t.layer, target)) for t in TABLES]
    return 1 + max((info["run"] or 0 for info in current if info), default=0)


def _write_layer(wh: Warehouse, frames: LayerFrames, layer: str, run: int, only_stale: bool = False) -> list[tuple[str, int]]:
    """Build and store a layer's tables, several at a time; returns their names and rows."""
    ns = resolve_namespace(layer, frames.target)

    def write(spec) -> tuple[str, int]:
        stamps = _input_stamps(wh, frames, spec.name)
        info = wh.current(spec.name, ns)
        if only_stale and info is not None and info.get("inputs") == stamps:
            wh.name_table(spec.name, ns)
        else:
            info = wh.write(frames.build(spec.name), spec.name, ns, inputs=stamps, run=run)
        return spec.name, info["rows"]

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        return list(pool.map(write, tables_of(layer)))


def refresh_layers(spark: SparkSession, source_dir: str | None, root: str, layers=LAYERS, target: str = "prod",
                   gate: bool = True, only_stale: bool = False, check: bool = True, rules=RULES,
                   sources: dict[str, DataFrame] | None = None) -> list[tuple]:
    """Rebuild the given layers in order; returns (layer, table_name, row_count, passed) rows.

    After each checked layer (all but bronze) its assertions run; with ``gate`` a
    failure stops the run before the next layer, leaving the failing layer
    published and later layers as they were. With ``only_stale`` a table whose
    stored inputs are unchanged since it was written is kept as it is. With
    ``check`` false nothing is checked (``passed`` is NULL) and nothing stops.
    ``rules`` are the assertions, by default the declared ones. ``sources`` are taken
    in place of those in ``source_dir``.
    """
    for layer in layers:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    wh = Warehouse(spark, root, target)
    frames = LayerFrames(spark, source_dir, wh, target, sources)
    if "bronze" in layers:
        # every source must carry its declared columns before any table is replaced
        for name in SOURCES:
            frames.source(name)
    run = next_run(wh, target)
    results: list[tuple] = []
    for layer in [lyr for lyr in LAYERS if lyr in layers]:
        written = _write_layer(wh, frames, layer, run, only_stale)
        if layer == "bronze" or not check:
            results += [(layer, n, rows, None) for n, rows in written]
            continue
        passed = _passed_by_table(check_layer(wh, frames, layer, rules))
        results += [(layer, n, rows, passed.get(n, True)) for n, rows in written]
        if gate and not all(passed.values()):
            break
    return results


def refresh_one_layer(spark: SparkSession, source_dir: str, root: str, layer: str, target: str = "prod",
                      rules=RULES) -> list[tuple]:
    """Rebuild and check one layer from the stored layer before it.

    Raises QualityGateError after writing when an assertion fails; an unknown layer
    is rejected before anything is written.
    """
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    wh = Warehouse(spark, root, target)
    frames = LayerFrames(spark, source_dir, wh, target)
    if layer == "bronze":
        for name in SOURCES:  # all must have their declared columns before any table is replaced
            frames.source(name)
    written = _write_layer(wh, frames, layer, next_run(wh, target))
    if layer == "bronze":
        return [(layer, n, rows, None) for n, rows in written]
    report = check_layer(wh, frames, layer, rules)
    passed = _passed_by_table(report)
    rows = [(layer, n, r, passed.get(n, True)) for n, r in written]
    enforce(report, layer)
    return rows


def stored_tables(spark: SparkSession, root: str, target: str = "prod") -> list[tuple]:
    """(layer, table_name, row_count) of every stored layer table."""
    wh = Warehouse(spark, root, target)
    out = []
    for spec in TABLES:
        info = wh.current(spec.name, resolve_namespace(spec.layer, target))
        if info is not None:
            out.append((spec.layer, spec.name, info["rows"]))
    return out


def refresh_history(spark: SparkSession, root: str, target: str = "prod") -> DataFrame:
    """One row for each version of a layer table that a refresh published, with what it was built from.

    Inputs are sources by name and stored tables as ``name@version``.
    """
    wh = Warehouse(spark, root, target)
    records = wh.history([(t.name, resolve_namespace(t.layer, target)) for t in TABLES]).where("run IS NOT NULL")
    layer = F.regexp_extract("namespace", "^(.*)_[^_]*$", 1)
    named = F.transform(F.map_entries("inputs"), lambda i: F.when(layer == "bronze", i["key"]).otherwise(F.concat(i["key"], F.lit("@"), i["value"])))
    return records.select("run", layer.alias("layer"), F.col("table").alias("table_name"), "version", F.col("rows").alias("row_count"), F.sort_array(named).alias("inputs"))


def table_catalog(spark: SparkSession, root: str, target: str = "prod") -> DataFrame:
    """One row for each column of each stored layer table, as it is read in SQL by its name."""
    rows = []
    for layer, name, _ in stored_tables(spark, root, target):
        namespace = resolve_namespace(layer, target)
        table = spark.table(f"`{namespace}`.`{name}`")
        count = table.count()
        rows += [(namespace, name, f.name, at, f.dataType.simpleString(), f.metadata.get("comment"), count) for at, f in enumerate(table.schema, 1)]
    return spark.createDataFrame(rows, "namespace string, table_name string, column_name string, position bigint, data_type string, description string, row_count bigint")


__all__ = ["QualityGateError", "RESULT_SCHEMA", "check_layer", "check_stored", "refresh_layers", "refresh_history",
           "refresh_one_layer", "stored_tables", "table_catalog"]
