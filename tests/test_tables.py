"""Whole-table replacement: namespaces, descriptions, and a failed rewrite."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shoplake.sources.tables import Warehouse, resolve_namespace, write_table


def test_namespaces():
    assert resolve_namespace("gold", "dev") == "gold_dev"
    assert resolve_namespace("gold", "dev", namespace=" audit ") == "audit"
    assert resolve_namespace(None, "prod") == "analytics_prod"


def test_replace_keeps_previous_table_when_query_fails(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    wh = Warehouse(spark, root)
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id bigint, name string")
    wh.write(first, "t", "bronze_dev", description="test table", column_docs={"name": "a name"})
    assert sorted(tuple(r) for r in wh.read("t", "bronze_dev").collect()) == [(1, "a"), (1, "a"), (2, "b")]
    assert wh.current("t", "bronze_dev")["description"] == "test table"
    assert wh.read("t", "bronze_dev").schema["name"].metadata["comment"] == "a name"
    failing = first.withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        wh.write(failing, "t", "bronze_dev")
    assert wh.read("t", "bronze_dev").count() == 3
    second = spark.createDataFrame([(3, "c")], "id bigint, name string")
    wh.write(second, "t", "bronze_dev")
    assert [tuple(r) for r in wh.read("t", "bronze_dev").collect()] == [(3, "c")]


def test_write_table_returns_stored_rows(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    df = spark.createDataFrame([(1,), (1,)], "id bigint")
    back = write_table(spark, df, "x", root, layer="gold", target="dev")
    assert back.count() == 2
    assert Warehouse(spark, root).exists("x", "gold_dev")


def test_half_written_version_is_never_read(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    wh = Warehouse(spark, root)
    wh.write(spark.createDataFrame([(1,)], "id bigint"), "t", "silver_prod")
    # a newer version whose job died before its record was published
    spark.createDataFrame([(9,), (9,)], "id bigint").write.parquet(f"{root}/silver_prod/t/rows-{'9' * 32}")
    assert [r[0] for r in wh.read("t", "silver_prod").collect()] == [1]
    assert wh.current("t", "silver_prod")["rows"] == 1


def test_every_layer_column_is_described(spark):
    from shoplake.plans import jobs
    from shoplake.plans.layers import TABLES
    from shoplake.schemas import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
    from tests.conftest import data_dir

    for spec in TABLES:
        assert TABLE_DESCRIPTIONS[spec.name]
        missing = [c for c in jobs.layer_table(spark, data_dir("sf0.001"), spec.name).columns
                   if c not in COLUMN_DESCRIPTIONS]
        assert missing == [], spec.name


def test_finding_the_newest_version_does_not_depend_on_how_many_there_were(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="tables-")
    wh = Warehouse(spark, root)
    opened = []
    read, exists = wh._fs.read_text, wh._fs.exists
    monkeypatch.setattr(wh._fs, "read_text", lambda p: opened.append(p) or read(p))
    monkeypatch.setattr(wh._fs, "exists", lambda p: opened.append(p) or exists(p))
    costs = []
    for n in range(5):
        wh.write(spark.createDataFrame([(n,)], "id bigint"), "t", "gold_dev")
        opened.clear()
        assert wh.current("t", "gold_dev")["version"] == n + 1
        costs.append(len(opened))
        assert spark.table("gold_dev.t").first()[0] == n
    assert len(set(costs)) == 1
    wh._fs.replace_text(f"{root}/gold_dev/t/latest", "")  # as if a writer had just begun to replace it
    assert wh.current("t", "gold_dev")["version"] == 5
    assert [r["version"] for r in wh.history([("t", "gold_dev"), ("u", "gold_dev")]).orderBy("version").collect()] == [1, 2, 3, 4, 5]
