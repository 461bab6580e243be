"""The four layers, their tables and how each table is built from its inputs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import bronze, gold, reporting, silver
from shoplake.sources.readers import read_source
from shoplake.sources.tables import Warehouse, resolve_namespace

LAYERS = ("bronze", "silver", "gold", "reporting")


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]  # source names for bronze, table names otherwise


TABLES: tuple[TableSpec, ...] = (
    TableSpec("bronze_orders", "bronze", bronze.bronze_orders, ("shop_orders",)),
    TableSpec("bronze_users", "bronze", bronze.bronze_users, ("shop_users",)),
    TableSpec("bronze_order_items", "bronze", bronze.bronze_order_items, ("order_items",)),
    TableSpec("bronze_products", "bronze", bronze.bronze_products, ("products",)),
    TableSpec("stg_orders", "silver", silver.stg_orders, ("bronze_orders",)),
    TableSpec("stg_users", "silver", silver.stg_users, ("bronze_users",)),
    TableSpec("stg_order_items", "silver", silver.stg_order_items, ("bronze_order_items", "bronze_products")),
    TableSpec("daily_revenue", "gold", gold.daily_revenue, ("stg_order_items",)),
    TableSpec("product_performance", "gold", gold.product_performance, ("stg_order_items",)),
    TableSpec("customer_summary", "gold", gold.customer_summary, ("stg_users", "stg_order_items")),
    TableSpec("user_cohorts", "gold", gold.user_cohorts, ("stg_order_items",)),
    TableSpec("rpt_executive_summary", "reporting", reporting.rpt_executive_summary, ("daily_revenue",)),
    TableSpec("rpt_top_products", "reporting", reporting.rpt_top_products, ("product_performance",)),
)

SPECS = {t.name: t for t in TABLES}
SOURCES = ("shop_orders", "shop_users", "order_items", "products")


def tables_of(layer: str) -> list[TableSpec]:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return [t for t in TABLES if t.layer == layer]


class LayerFrames:
    """Layer tables as DataFrames.

    With no warehouse every table is a lazy plan fused from the sources, so one
    query reads only the sources and columns it needs. With a warehouse, inputs of
    a layer are read from the stored tables of the layer before it. ``sources`` are
    taken in place of those in the source folder.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None, warehouse: Warehouse | None = None,
                 target: str = "prod", sources: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.sources = sources or {}
        self.source_dir = source_dir
        self.warehouse = warehouse
        self.target = target
        self._memo: dict[str, DataFrame] = {}

    def source(self, name: str) -> DataFrame:
        return self.sources[name] if name in self.sources else read_source(self.spark, name, self.source_dir)

    def stored(self, name: str) -> DataFrame:
        spec = SPECS[name]
        return self.warehouse.read(name, resolve_namespace(spec.layer, self.target))

    def build(self, name: str) -> DataFrame:
        """The table computed from its inputs (stored inputs when a warehouse is set)."""
        spec = SPECS[name]
        if spec.layer == "bronze":
            args = [self.source(i) for i in spec.inputs]
        elif self.warehouse is not None:
            args = [self.stored(i) for i in spec.inputs]
        else:
            args = [self.table(i) for i in spec.inputs]
        return spec.build(*args)

    def table(self, name: str) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = self.build(name)
        return self._memo[name]

    def keep(self, name: str, table: DataFrame) -> None:
        """Use ``table`` wherever ``name`` is read from now on."""
        self._memo[name] = table
