"""Plan shape: no Python in the hot path, filters and projections reach the scan."""

import pytest

from shoplake.plans import jobs
from tests.conftest import data_dir

HOT_QUERIES = ["daily_revenue", "product_performance", "customer_summary", "user_cohorts",
               "monthly_category_revenue", "session_summary", "daily_event_counts"]


def plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", HOT_QUERIES)
def test_no_python_evaluation(spark, name):
    df = jobs.layer_table(spark, data_dir("sf0.001"), name) if name in (
        "daily_revenue", "product_performance", "customer_summary", "user_cohorts") else \
        getattr(jobs, name)(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark):
    df = jobs.layer_table(spark, data_dir("sf0.001"), "daily_revenue")
    text = plan_text(df)
    assert "ReadSchema: struct<id:bigint,order_id:bigint,user_id:bigint,product_id:bigint,status:string," \
           "created_at:timestamp,sale_price:double>" in text
    assert "inventory_item_id" not in text


def test_filter_reaches_the_scan(spark):
    text = plan_text(jobs.layer_table(spark, data_dir("sf0.001"), "stg_orders"))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(user_id)]" in text
