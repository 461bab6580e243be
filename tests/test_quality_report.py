"""The quality report, recomputed rule by rule in DuckDB from each table's oracle query."""

import pytest

from shoplake.operators import bronze, gold, quality, reporting, silver
from shoplake.plans import jobs
from tests.compare import duck
from tests.conftest import data_dir

TABLE_SQL = {
    "shop_orders": "SELECT * FROM shop_orders", "shop_users": "SELECT * FROM shop_users",
    "order_items": "SELECT * FROM order_items", "products": "SELECT * FROM products",
    "bronze_orders": bronze.BRONZE_ORDERS_SQL, "bronze_users": bronze.BRONZE_USERS_SQL,
    "bronze_order_items": bronze.BRONZE_ORDER_ITEMS_SQL, "bronze_products": bronze.BRONZE_PRODUCTS_SQL,
    "stg_orders": silver.STG_ORDERS_SQL, "stg_users": silver.STG_USERS_SQL,
    "stg_order_items": silver.STG_ORDER_ITEMS_SQL, "daily_revenue": gold.DAILY_REVENUE_SQL,
    "product_performance": gold.PRODUCT_PERFORMANCE_SQL, "customer_summary": gold.CUSTOMER_SUMMARY_SQL,
    "user_cohorts": gold.USER_COHORTS_SQL, "rpt_executive_summary": reporting.RPT_EXECUTIVE_SUMMARY_SQL,
    "rpt_top_products": reporting.RPT_TOP_PRODUCTS_SQL,
}


def failures_sql(rule):
    t, c = f"({TABLE_SQL[rule.table]})", rule.column
    if rule.check == "not_null":
        return f"SELECT count(*) FROM {t} WHERE {c} IS NULL"
    if rule.check == "unique":
        return f"SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    values = ", ".join(f"'{v}'" for v in rule.values)
    return f"SELECT count(DISTINCT {c}) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({values})"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_rule_by_rule_counts(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    got = {(r["table_name"], r["column_name"], r["check_name"]): (r["failures"], r["passed"])
           for r in jobs.quality_report(spark, path).collect()}
    assert len(got) == 39
    for rule in quality.RULES:
        want = con.sql(failures_sql(rule)).fetchall()[0][0]
        assert got[(rule.table, rule.column, rule.check)] == (want, want == 0), rule
