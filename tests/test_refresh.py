"""Layered refresh on small made-up sources: gates, stops and resumes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplake import cli
from shoplake.operators.quality import QualityGateError, unique_combination
from shoplake.plans import refresh

T = dt.datetime(2024, 1, 5, 12, 0)


def write_sources(spark, folder, repeat_product=False, null_item_time=False, only=None):
    """Made-up clean sources, optionally dirtied by one rule; ``only`` limits which are rewritten."""
    orders = spark.createDataFrame(
        [(10, 1, "Complete", "F", T, None, T, T, 1), (11, 2, "Shipped", "M", T, None, T, None, 1)],
        "order_id bigint, user_id bigint, status string, gender string, created_at timestamp, "
        "returned_at timestamp, shipped_at timestamp, delivered_at timestamp, num_of_item bigint")
    users = spark.createDataFrame(
        [(u, "A", "B", f"u{u}@x", 30, "F", "S", "st", "1", "C", "DE", 0.0, 0.0, "Search", T) for u in (1, 2)],
        "id bigint, first_name string, last_name string, email string, age bigint, gender string, state string, "
        "street_address string, postal_code string, city string, country string, latitude double, "
        "longitude double, traffic_source string, created_at timestamp")
    items = spark.createDataFrame(
        [(100, 10, 1, 5, 1, "Complete", None if null_item_time else T, None, None, None, 10.0),
         (101, 11, 2, 6, 2, "Shipped", T, None, None, None, 20.0)],
        "id bigint, order_id bigint, user_id bigint, product_id bigint, inventory_item_id bigint, status string, "
        "created_at timestamp, shipped_at timestamp, delivered_at timestamp, returned_at timestamp, sale_price double")
    prods = [(5, 4.0, "Tops", "Tee", "B", 12.0, "Men", "s", 1), (6, 5.0, "Tops", "Top", "B", 22.0, "Women", "t", 2)]
    if repeat_product:
        prods.append((5, 4.5, "Tops", "Tee", "B", 13.0, "Men", "s", 1))
    products = spark.createDataFrame(
        prods, "id bigint, cost double, category string, name string, brand string, retail_price double, "
        "department string, sku string, distribution_center_id bigint")
    for name, df in [("shop_orders", orders), ("shop_users", users), ("order_items", items), ("products", products)]:
        if only is not None and name not in only:
            continue
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_clean_refresh_builds_all_thirteen_tables(spark):
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src)
    rows = refresh.refresh_layers(spark, src, root, target="dev")
    assert len(rows) == 13
    assert all(p is None for layer, _, _, p in rows if layer == "bronze")
    assert all(p for layer, _, _, p in rows if layer != "bronze")
    again = refresh.refresh_layers(spark, src, root, target="dev", only_stale=True)
    assert [r[:3] for r in again] == [r[:3] for r in rows]


def test_repeated_product_stops_after_silver(spark):
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src)
    refresh.refresh_layers(spark, src, root, target="dev")
    before = {t: n for _, t, n in refresh.stored_tables(spark, root, "dev")}
    write_sources(spark, src, repeat_product=True)
    rows = refresh.refresh_layers(spark, src, root, target="dev")
    assert {r[0] for r in rows} == {"bronze", "silver"}
    assert [r for r in rows if r[1] == "stg_order_items"][0][3] is False
    after = {t: n for _, t, n in refresh.stored_tables(spark, root, "dev")}
    assert after["stg_order_items"] == 3 and after["daily_revenue"] == before["daily_revenue"]


def test_null_item_time_fails_gold_and_keeps_reporting(spark):
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src, null_item_time=True)
    rows = refresh.refresh_layers(spark, src, root, target="dev")
    assert {r[0] for r in rows} == {"bronze", "silver", "gold"}
    assert not [r for r in rows if r[1] == "user_cohorts"][0][3]


def test_one_layer_rejects_unknown_and_fails_after_writing(spark):
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src, repeat_product=True)
    with pytest.raises(ValueError):
        refresh.refresh_one_layer(spark, src, root, "platinum")
    assert refresh.refresh_one_layer(spark, src, root, "bronze")[0][3] is None
    with pytest.raises(QualityGateError):
        refresh.refresh_one_layer(spark, src, root, "silver")
    assert {t for _, t, _ in refresh.stored_tables(spark, root)} >= {"stg_order_items"}


def test_resume_rebuilds_only_stale_tables(spark):
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src)
    refresh.refresh_layers(spark, src, root, layers=("bronze", "silver"))
    from shoplake.sources.tables import Warehouse
    wh = Warehouse(spark, root)
    silver_version = wh.current("stg_orders", "silver_prod")["version"]
    refresh.refresh_layers(spark, src, root, only_stale=True)
    assert wh.current("stg_orders", "silver_prod")["version"] == silver_version
    assert len(refresh.stored_tables(spark, root)) == 13
    versions = {t: wh.current(t, ns)["version"] for t, ns in [("daily_revenue", "gold_prod"),
                                                              ("rpt_top_products", "reporting_prod")]}
    refresh.refresh_layers(spark, src, root, only_stale=True)
    assert versions == {t: wh.current(t, ns)["version"] for t, ns in [("daily_revenue", "gold_prod"),
                                                                     ("rpt_top_products", "reporting_prod")]}


def test_missing_declared_column_fails_before_writing(spark):
    from shoplake.sources.readers import MissingColumnsError, read_sources_validated

    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src)
    spark.read.parquet(os.path.join(src, "products.parquet")).drop("sku").withColumn("note", F.lit("x")) \
        .write.parquet(os.path.join(src, "products2.parquet"))
    os.rename(os.path.join(src, "products.parquet"), os.path.join(src, "products_old.parquet"))
    os.rename(os.path.join(src, "products2.parquet"), os.path.join(src, "products.parquet"))
    report = {(r["source"], r["column_name"]): r["status"] for r in read_sources_validated(spark, src).collect()}
    assert report[("products", "sku")] == "missing" and report[("products", "note")] == "extra"
    assert report[("order_items", "id")] == "present"
    with pytest.raises(MissingColumnsError):
        refresh.refresh_layers(spark, src, root)
    assert refresh.stored_tables(spark, root) == []


def test_resume_after_a_crash_matches_an_uninterrupted_run(spark, monkeypatch):
    import dataclasses

    from shoplake.plans import layers
    from shoplake.sources.tables import Warehouse, resolve_namespace

    src, crashed, clean = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src)
    refresh.refresh_layers(spark, src, clean)

    spec = layers.SPECS["product_performance"]

    def boom(*_):
        raise RuntimeError("executor lost for good")  # made up: the job dies while building gold

    monkeypatch.setitem(layers.SPECS, "product_performance", dataclasses.replace(spec, build=boom))
    with pytest.raises(RuntimeError):
        refresh.refresh_layers(spark, src, crashed)
    stored = {t for _, t, _ in refresh.stored_tables(spark, crashed)}
    assert "daily_revenue" in stored and "product_performance" not in stored
    monkeypatch.setitem(layers.SPECS, "product_performance", spec)

    refresh.refresh_layers(spark, src, crashed, only_stale=True)
    a, b = Warehouse(spark, crashed), Warehouse(spark, clean)
    for t in layers.TABLES:
        ns = resolve_namespace(t.layer, "prod")
        assert sorted(map(repr, a.read(t.name, ns).collect())) == sorted(map(repr, b.read(t.name, ns).collect())), t.name
    versions = {t.name: a.current(t.name, resolve_namespace(t.layer, "prod"))["version"] for t in layers.TABLES}
    refresh.refresh_layers(spark, src, crashed, only_stale=True)
    assert versions == {t.name: a.current(t.name, resolve_namespace(t.layer, "prod"))["version"] for t in layers.TABLES}


def test_command_line_runs_one_layer(spark):
    from shoplake import cli

    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src)
    assert cli.main(["refresh", "--sources", src, "--warehouse", root, "--layer", "bronze", "--target", "dev"]) == 0
    assert cli.main(["refresh", "--sources", src, "--warehouse", root, "--target", "dev"]) == 0
    write_sources(spark, src, repeat_product=True)
    assert cli.main(["refresh", "--sources", src, "--warehouse", root, "--layer", "bronze", "--target", "dev"]) == 0
    assert cli.main(["refresh", "--sources", src, "--warehouse", root, "--layer", "silver", "--target", "dev"]) == 1


def test_fresh_tables_follow_their_inputs(spark):
    from shoplake.plans.layers import LayerFrames
    from shoplake.sources.tables import Warehouse

    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src)
    refresh.refresh_layers(spark, src, root)
    wh = Warehouse(spark, root)
    frames = LayerFrames(spark, src, wh)
    assert len(refresh.fresh_tables(wh, frames)) == 13
    write_sources(spark, src, repeat_product=True, only=("products",))
    fresh = refresh.fresh_tables(wh, LayerFrames(spark, src, wh))
    assert "bronze_products" not in fresh and "stg_order_items" not in fresh and "daily_revenue" not in fresh
    assert "bronze_orders" in fresh and "stg_orders" in fresh


def test_repeated_combination_stops_refresh(spark):
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src)
    rules = [unique_combination("silver", "stg_order_items", "order_id", "product_id")]
    assert len(refresh.refresh_layers(spark, src, root, target="dev", rules=rules)) == 13
    items = spark.read.parquet(f"{src}/order_items.parquet")
    dirty = tempfile.mkdtemp()
    write_sources(spark, dirty, only=("shop_orders", "shop_users", "products"))
    items.union(items.where("id = 100").withColumn("id", F.lit(102).cast("long"))).write.parquet(f"{dirty}/order_items.parquet")
    rows = refresh.refresh_layers(spark, dirty, root, target="dev", rules=rules)
    assert {r[0] for r in rows} == {"bronze", "silver"}
    assert [r[1] for r in rows if r[3] is False] == ["stg_order_items"]


def test_tables_are_read_by_name_and_checked_from_the_command_line(spark, capsys):
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src)
    refresh.refresh_layers(spark, src, root, target="dev")
    assert spark.table("gold_dev.daily_revenue").count() == 1
    assert spark.table("silver_dev.stg_order_items").count() == 2
    command = ["check", "--sources", src, "--warehouse", root, "--target", "dev"]
    before = sorted(os.listdir(root))
    assert cli.main(command) == 0
    assert len(capsys.readouterr().out.splitlines()) == 41
    write_sources(spark, src, repeat_product=True)
    spark.catalog.refreshByPath(src)
    assert cli.main([*command, "--layer", "source"]) == 1
    assert cli.main([*command, "--layer", "silver"]) == 0  # the stored tables are still the clean ones
    assert sorted(os.listdir(root)) == before
    refresh.refresh_layers(spark, src, root, target="dev")
    assert spark.table("silver_dev.stg_order_items").count() == 3


def test_rules_on_stored_tables_report_missing_ones(spark):
    from shoplake.operators.quality import COMPOSITE_KEYS, RULES

    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src, repeat_product=True)
    refresh.refresh_layers(spark, src, root, target="dev")
    rules = [r for r in (*RULES, *COMPOSITE_KEYS) if r.layer != "source"]
    got = {r[1:4]: r[4:] for r in refresh.check_stored(spark, None, root, ("bronze", "silver", "gold", "reporting"), "dev", rules)}
    assert len(got) == len(rules) == 31
    assert got["stg_order_items", "order_id, order_item_id", "unique_combination_of_columns"] == (1, False)
    assert got["stg_users", "user_id", "unique"] == (0, True)
    assert got["user_cohorts", "cohort_month, activity_month", "unique_combination_of_columns"] == (None, False)


def test_history_has_each_published_version(spark):
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src)
    refresh.refresh_layers(spark, src, root, target="dev")
    first = {tuple(map(str, r)) for r in refresh.refresh_history(spark, root, "dev").collect()}
    write_sources(spark, src, repeat_product=True)
    refresh.refresh_layers(spark, src, root, target="dev")  # stops after silver
    rows = refresh.refresh_history(spark, root, "dev").collect()
    assert len(first) == 13 and first <= {tuple(map(str, r)) for r in rows} and len(rows) == 20
    newest = {r["table_name"]: r for r in rows if r["run"] == 2}
    assert newest["stg_order_items"]["inputs"] == ["bronze_order_items@2", "bronze_products@2"]
    assert newest["bronze_users"]["inputs"] == ["shop_users"] and newest["bronze_users"]["version"] == 2


def test_catalog_describes_every_column_under_its_name(spark):
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_sources(spark, src)
    refresh.refresh_layers(spark, src, root, target="dev")
    rows = refresh.table_catalog(spark, root, "dev").collect()
    assert len({r["table_name"] for r in rows}) == 13 and all(r["description"] for r in rows)
    assert {(r["position"], r["data_type"], r["row_count"]) for r in rows if (r["table_name"], r["column_name"]) == ("bronze_orders", "created_at")} == {(5, "timestamp", 2)}
