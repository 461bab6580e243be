"""Refreshes with quarantine: reasons, published layers, and arrivals merged as in a full refresh."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.plans import quarantine, refresh
from shoplake.plans.layers import SOURCES, TABLES
from shoplake.sources.readers import read_source
from shoplake.sources.tables import Warehouse, resolve_namespace
from tests.conftest import data_dir


def contents(spark, root) -> dict[str, Counter]:
    wh = Warehouse(spark, root)
    names = [(t.name, t.layer) for t in TABLES] + [(f"quarantine_{s}", "quarantine") for s in SOURCES]
    return {n: Counter(map(repr, wh.read(n, resolve_namespace(layer, "prod")).collect())) for n, layer in names}


def test_reasons_of_made_up_items(spark):
    items = [(1, 9.0, 1), (1, 9.0, 1), (2, 9.0, 1), (2, 8.0, None), (None, None, 1), (3, 1.0, 1)]
    rows = spark.createDataFrame(items, "id long, sale_price double, product_id long").withColumn("created_at", F.lit("2024-01-01").cast("timestamp"))
    judged = quarantine.judge_rows("order_items", rows)
    got = Counter((r["id"], *sorted(r["reasons"])) for r in judged.collect())
    assert got == Counter([(1,), (2, "shared_id"), (2, "null_product_id", "shared_id"), (None, "null_id", "null_sale_price"), (3,)])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_all_tables_pass_and_arrivals_match_a_full_refresh(spark, folder):
    sources = {s: read_source(spark, s, data_dir(folder)) for s in SOURCES}
    whole, merged = tempfile.mkdtemp(), tempfile.mkdtemp()
    rows = quarantine.refresh_with_quarantine(spark, sources, whole)
    assert len(rows) == 17 and all(passed is not False for *_, passed in rows)
    late = F.coalesce(F.col("created_at") >= "2025-10-01", F.lit(True))
    early = {s: df.where(~late) if s in quarantine.ARRIVING else df for s, df in sources.items()}
    quarantine.refresh_with_quarantine(spark, early, merged)
    before = contents(spark, merged)
    arrivals = {s: sources[s].where(late) for s in quarantine.ARRIVING}
    changed = {name: (count, added, removed) for _, name, count, added, removed in quarantine.merge_arrivals(spark, arrivals, merged)}
    after, want = contents(spark, merged), contents(spark, whole)
    assert {n for n in want if after[n] != want[n]} == set()
    for name, (count, added, removed) in changed.items():
        assert (count, added, removed) == (after[name].total(), (after[name] - before[name]).total(), (before[name] - after[name]).total()), name
    versions = refresh.refresh_history(spark, merged).count()
    assert all(added == removed == 0 for *_, added, removed in quarantine.merge_arrivals(spark, arrivals, merged))
    assert refresh.refresh_history(spark, merged).count() == versions


def test_only_orders_and_items_can_arrive(spark):
    with pytest.raises(ValueError, match="full refresh"):
        quarantine.merge_arrivals(spark, {"products": spark.range(1)}, tempfile.mkdtemp())
