"""Current state of order items, merged from a stream of item rows by id.

For each id the winning row has the greatest ``created_at`` (NULL least), then
the greatest status text, then the greatest price; rows equal in all of these
are ordered by their remaining columns so the choice never depends on arrival.
Merging is a grouped maximum over the stored state and the batch, so replaying
a batch gives the same table. State is kept in ranges of the item id, and a batch
rewrites only the ranges it touches (new items have new, increasing ids).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import SOURCE_COLUMNS
from shoplake.sources.tables import HadoopFS, resolve_namespace
from shoplake.streaming.common import run_file_stream

ITEM_COLUMNS = [c for c, _ in SOURCE_COLUMNS["order_items"]]
ITEM_SCHEMA = ", ".join(f"{c} {t}" for c, t in SOURCE_COLUMNS["order_items"])
PRIORITY = ("created_at", "status", "sale_price")


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per non-NULL id: the winning row (see the module docstring).

    ``max`` of a struct compares fields in order with NULL smallest; partial
    aggregation keeps a heavily repeated id from landing whole in one task.
    """
    rest = [c for c in ITEM_COLUMNS if c not in ("id", *PRIORITY)]
    ranked = rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct(*PRIORITY, *rest)).alias("_w")
    )
    return ranked.select("id", *[F.col(f"_w.{c}").alias(c) for c in ITEM_COLUMNS if c != "id"]).select(*ITEM_COLUMNS)


def merge_items(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch.select(*ITEM_COLUMNS)
    if state is not None:
        rows = state.select(*ITEM_COLUMNS).unionByName(rows)
    return latest_per_id(rows)


class RangedState:
    """A current-state table split into ranges of its key; a merge rewrites only touched ranges.

    Each merge writes the merged rows of the ranges its batch touches into a fresh
    version folder (``v=<id>/range=<k>``) and then publishes a manifest, by rename
    under the next sequence number, mapping every range to the version holding it.
    Readers use the newest manifest. Nothing is overwritten or deleted, a merge that
    dies before its manifest is invisible, and the work of a merge is proportional
    to the ranges it touches rather than to the whole table.
    """

    def __init__(self, spark: SparkSession, base: str, key: str = "id", range_size: int = 1 << 20):
        self.spark = spark
        self.base = base.rstrip("/")
        self.key = key
        self.range_size = range_size
        self._fs = HadoopFS(spark, self.base)

    def _manifest(self) -> tuple[int, dict[str, str]]:
        names = [n for n in self._fs.list_names(f"{self.base}/_manifests") if n.endswith(".json")]
        if not names:
            return 0, {}
        latest = max(names)
        return int(latest.split(".")[0]), json.loads(self._fs.read_text(f"{self.base}/_manifests/{latest}"))

    def _paths(self, ranges: dict[str, str]) -> list[str]:
        return [f"{self.base}/v={version}/range={k}" for k, version in sorted(ranges.items())]

    def read(self, ranges=None) -> DataFrame | None:
        """The current rows (of the given ranges only, when given)."""
        _, manifest = self._manifest()
        if ranges is not None:
            manifest = {k: v for k, v in manifest.items() if k in {str(r) for r in ranges}}
        if not manifest:
            return None
        return self.spark.read.parquet(*self._paths(manifest))

    def merge(self, batch: DataFrame, merge) -> None:
        """Merge ``batch`` into the touched ranges with ``merge(state_rows, batch_rows)``."""
        keyed = batch.where(F.col(self.key).isNotNull())
        range_of = F.floor(F.col(self.key) / F.lit(self.range_size)).cast("bigint")
        touched = [str(r[0]) for r in keyed.select(range_of).distinct().collect()]
        if not touched:
            return
        seq, manifest = self._manifest()
        current = self.read(touched)
        merged = merge(current, keyed).withColumn("range", range_of)
        version = uuid.uuid4().hex
        # one file for each range, which holds `range_size` ids at most
        merged.repartition("range").write.mode("errorifexists").partitionBy("range").parquet(f"{self.base}/v={version}")
        manifest = {**manifest, **{k: version for k in touched}}
        self._fs.publish_text(f"{self.base}/_manifests/{seq + 1:020d}.json", json.dumps(manifest, sort_keys=True))


def stream_order_items_upsert(spark: SparkSession, items_path: str, root: str, checkpoint: str,
                              target: str = "prod", max_files_per_trigger: int | None = None,
                              table: str = "order_items_current") -> DataFrame:
    """Run the stream over the files now present; return the current-state table."""
    state = RangedState(spark, f"{root}/{resolve_namespace('silver', target)}/{table}")

    def process(batch: DataFrame, batch_id: int) -> None:
        state.merge(batch, merge_items)

    run_file_stream(spark, items_path, ITEM_SCHEMA, process, checkpoint, max_files_per_trigger)
    current = state.read()
    if current is None:
        return spark.createDataFrame([], ITEM_SCHEMA)
    return current.select(*ITEM_COLUMNS)


# Oracle SQL (DuckDB): the winning row per id over the whole item table.
ORDER_ITEMS_CURRENT_SQL = """
SELECT id, order_id, user_id, product_id, inventory_item_id, status, created_at, shipped_at, delivered_at,
       returned_at, sale_price
FROM order_items WHERE id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY created_at DESC NULLS LAST, status DESC NULLS LAST, sale_price DESC NULLS LAST,
  order_id DESC NULLS LAST, user_id DESC NULLS LAST, product_id DESC NULLS LAST,
  inventory_item_id DESC NULLS LAST, shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST,
  returned_at DESC NULLS LAST) = 1
"""
