"""Invariants: totals reconcile across tables and results ignore the partition count."""

import pytest

from shoplake.plans import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_totals_reconcile(spark, folder):
    rows = {r["measure"]: (r["total"], r["matches"]) for r in jobs.revenue_reconciliation(spark, data_dir(folder)).collect()}
    assert set(rows) == {"daily", "monthly", "product", "items"}
    assert all(m for _, m in rows.values())


@pytest.mark.parametrize("name", ["daily_revenue", "customer_summary", "user_cohorts", "rpt_top_products"])
def test_results_do_not_depend_on_partition_count(spark, name):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, jobs.layer_table(spark, folder, name).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = sorted(map(tuple, jobs.layer_table(spark, folder, name).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
