"""Assertions must be seen to fail on dirty input and pass on clean input."""

import pytest

from shoplake.operators import quality


@pytest.fixture(scope="module")
def keys(spark):
    return spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k bigint")


def test_not_null(keys):
    assert quality.check_not_null(keys, "k").count() == 2


def test_unique(keys):
    assert [tuple(r) for r in quality.check_unique(keys, "k").collect()] == [(1, 3)]


def test_unique_combination_groups_nulls(keys):
    got = sorted((r[0] for r in quality.check_unique_combination(keys, ["k"]).collect()), key=lambda v: (v is None, v))
    assert got == [1, None]


def test_unique_combination_accepts_expressions(spark):
    df = spark.createDataFrame([("A@x",), ("a@x ",), ("b@x",)], "email string")
    got = [r[0] for r in quality.check_unique_combination(df, ["lower(trim(email)) AS e"]).collect()]
    assert got == ["a@x"]


def test_accepted_values(spark):
    df = spark.createDataFrame([("shipped",), ("Shipped",), ("lost",), ("lost",), (None,)], "status string")
    got = sorted(tuple(r) for r in quality.check_accepted_values(df, "status", quality.SILVER_STATUSES).collect())
    assert got == [("Shipped", 1), ("lost", 2)]


def test_report_counts_failures(spark):
    dirty = spark.createDataFrame([(1, "ok"), (1, "ok"), (None, "ok"), (2, "Lost"), (3, "lost")], "order_id bigint, status string")
    rules = [quality.Rule("silver", "t", "order_id", "unique"), quality.Rule("silver", "t", "order_id", "not_null"),
             quality.Rule("silver", "t", "status", "accepted_values", ("ok",))]
    rows = {(r["column_name"], r["check_name"]): (r["failures"], r["passed"])
            for r in quality.quality_report({"t": dirty}, rules).collect()}
    assert rows == {("order_id", "unique"): (1, False), ("order_id", "not_null"): (1, False),
                    ("status", "accepted_values"): (2, False)}
    clean = spark.createDataFrame([(1, "ok"), (2, "ok")], "order_id bigint, status string")
    assert all(r["passed"] for r in quality.quality_report({"t": clean}, rules).collect())
    with pytest.raises(quality.QualityGateError):
        quality.enforce(quality.quality_report({"t": dirty}, rules).collect(), "silver")


def test_thirty_nine_rules():
    assert len(quality.RULES) == 39
    assert {r.layer for r in quality.RULES} == set(quality.QUALITY_LAYERS)


def test_quarantine_reasons(spark):
    # made-up raw items: a repeated id, a NULL id, a missing price and time, an unknown status
    items = spark.createDataFrame(
        [(1, "Complete", 1.0, "2024-01-01"), (1, "Complete", 1.0, "2024-01-01"), (None, " shipped", 2.0, "2024-01-01"),
         (2, "lost", None, None), (3, "Returned\t", 3.0, "2024-01-02")],
        "id bigint, status string, sale_price double, created_at string",
    ).selectExpr("id", "status", "sale_price", "CAST(created_at AS timestamp) AS created_at")
    got = sorted((r["id"] or 0, r["reason"]) for r in quality.quarantine_invalid_order_items(items).collect())
    assert got == [(0, "null_id"), (1, "repeated_id"), (1, "repeated_id"), (2, "null_created_at"),
                   (2, "null_sale_price"), (2, "unknown_status")]
    assert [r["id"] for r in quality.clean_order_items(items).collect()] == [3]


def test_layer_table_jobs_record_their_checks(spark):
    from shoplake.plans import jobs
    from shoplake.sources.tables import Warehouse
    from tests.conftest import data_dir

    jobs.stg_order_items(spark, data_dir("sf0.01"))
    info = Warehouse(spark, jobs.warehouse_root(spark)).current("stg_order_items", "silver_prod")
    checks = {(c["column_name"], c["check_name"]): c["passed"] for c in info["checks"]}
    assert set(checks) == {("order_item_id", "unique"), ("order_item_id", "not_null"), ("sale_price", "not_null")}
    assert checks[("order_item_id", "unique")] is False
