"""Hand-worked rows: a tiny shop whose every aggregate was computed by hand.

All rows here are made up for the test. Each item exercises one rule: margin
subtracts before rounding, an order spanning two days counts on both, unknown
and cancelled statuses, a missing cost or product, zero revenue, exact ties.
"""

import datetime as dt

import pytest

from shoplake.operators import bronze, gold, reporting, silver

D = dt.date


def ts(s):
    return dt.datetime.fromisoformat(s)


PRODUCTS = [(1, 40.006, 100.0), (2, 700.0, 1000.0), (3, None, 500.0), (4, 5.0, 10.0)]
ITEMS = [
    (1, 10, 1, 1, "Complete", "2024-01-05 23:50:00", 100.004),
    (2, 10, 1, 2, " Shipped ", "2024-01-06 00:10:00", 900.0),
    (3, 11, 2, 3, "Processing", "2024-01-05 12:00:00", 500.0),
    (4, 12, 3, 1, " Cancelled", "2024-01-20 12:00:00", 100.0),
    (5, 13, 3, 9, "Complete", "2024-03-01 00:00:00", 100.0),
    (6, 14, 4, 4, "Complete", "2024-04-02 12:00:00", 0.0),
    (7, 15, 5, 1, None, "2024-03-01 12:00:00", 100.0),
    (8, 16, 2, 1, "Complete", "2024-03-01 12:00:00", 50.01),
    (9, 17, 5, 2, "RETURNED", "2024-03-02 12:00:00", 1000.0),
    (10, 18, 6, 1, "Shipped", "2024-05-31 23:59:59", 99.99),
    (None, 19, 1, 1, "Complete", "2024-01-05 12:00:00", 100.0),
]


@pytest.fixture(scope="module")
def shop(spark):
    products = spark.createDataFrame(
        [(i, c, None, f"p{i}", "b", r, "Men", "x", 1) for i, c, r in PRODUCTS],
        "id bigint, cost double, category string, name string, brand string, retail_price double, "
        "department string, sku string, distribution_center_id bigint",
    )
    items = spark.createDataFrame(
        [(i, o, u, p, None, s, ts(t), None, None, None, price) for i, o, u, p, s, t, price in ITEMS],
        "id bigint, order_id bigint, user_id bigint, product_id bigint, inventory_item_id bigint, status string, "
        "created_at timestamp, shipped_at timestamp, delivered_at timestamp, returned_at timestamp, sale_price double",
    )
    users = spark.createDataFrame(
        [(u, "f", "l", f"u{u}@x.com", 30, "f", "s", "a", "p", "c", "DE", 0.0, 0.0, "search", ts("2023-01-01 00:00:00"))
         for u in range(1, 7)],
        "id bigint, first_name string, last_name string, email string, age bigint, gender string, state string, "
        "street_address string, postal_code string, city string, country string, latitude double, "
        "longitude double, traffic_source string, created_at timestamp",
    )
    stg = silver.stg_order_items(bronze.bronze_order_items(items), bronze.bronze_products(products))
    return {"stg": stg, "users": silver.stg_users(bronze.bronze_users(users))}


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def test_daily_revenue(shop):
    got = rows(gold.daily_revenue(shop["stg"]), ["order_date", "total_orders", "unique_customers", "total_revenue",
                                                 "total_gross_margin", "avg_sale_price", "gross_margin_pct"])
    assert got == [
        (D(2024, 1, 5), 2, 2, 600.0, 560.0, 300.0, 93.33),
        (D(2024, 1, 6), 1, 1, 900.0, 200.0, 900.0, 22.22),
        (D(2024, 3, 1), 2, 2, 150.01, 110.0, 75.01, 73.33),
        (D(2024, 4, 2), 1, 1, 0.0, -5.0, 0.0, None),
        (D(2024, 5, 31), 1, 1, 99.99, 59.98, 99.99, 59.99),
    ]


def test_executive_summary(shop):
    daily = gold.daily_revenue(shop["stg"])
    got = rows(reporting.rpt_executive_summary(daily), [
        "order_month", "monthly_orders", "monthly_active_customers", "monthly_revenue", "monthly_gross_margin",
        "avg_order_value", "gross_margin_pct", "mom_revenue_growth_pct"])
    assert got == [
        (D(2024, 1, 1), 3, 3, 1500.0, 760.0, 500.0, 50.67, None),
        (D(2024, 3, 1), 2, 2, 150.01, 110.0, 75.01, 73.33, -90.0),
        (D(2024, 4, 1), 1, 1, 0.0, -5.0, 0.0, None, -100.0),
        (D(2024, 5, 1), 1, 1, 99.99, 59.98, 99.99, 59.99, None),
    ]


def test_customer_summary(shop):
    got = rows(gold.customer_summary(shop["users"], shop["stg"]), [
        "user_id", "total_orders", "total_spent", "avg_order_value", "first_order_date", "last_order_date",
        "customer_lifespan_days", "customer_segment"])
    assert got == [
        (1, 1, 1000.0, 1000.0, D(2024, 1, 5), D(2024, 1, 6), 1, "VIP"),
        (2, 2, 550.01, 275.01, D(2024, 1, 5), D(2024, 3, 1), 56, "High Value"),
        (3, 1, 100.0, 100.0, D(2024, 3, 1), D(2024, 3, 1), 0, "Mid Value"),
        (4, 1, 0.0, 0.0, D(2024, 4, 2), D(2024, 4, 2), 0, "No Purchase"),
        (5, None, None, None, None, None, None, "No Purchase"),
        (6, 1, 99.99, 99.99, D(2024, 5, 31), D(2024, 5, 31), 0, "Low Value"),
    ]


def test_user_cohorts(shop):
    got = rows(gold.user_cohorts(shop["stg"]), [
        "cohort_month", "activity_month", "months_since_first_order", "active_users", "cohort_revenue",
        "cohort_orders"])
    assert got == [
        (D(2024, 1, 1), D(2024, 1, 1), 0, 2, 1500.0, 2),
        (D(2024, 1, 1), D(2024, 3, 1), 2, 1, 50.01, 1),
        (D(2024, 3, 1), D(2024, 3, 1), 0, 1, 100.0, 1),
        (D(2024, 4, 1), D(2024, 4, 1), 0, 1, 0.0, 1),
        (D(2024, 5, 1), D(2024, 5, 1), 0, 1, 99.99, 1),
    ]


def test_product_performance_and_ranks(shop):
    perf = gold.product_performance(shop["stg"])
    got = rows(perf, ["product_id", "total_items_sold", "total_orders", "unique_buyers", "total_revenue",
                      "total_gross_margin", "avg_sale_price", "avg_retail_price", "gross_margin_pct"])
    assert got == [
        (1, 3, 3, 3, 250.0, 129.98, 83.33, 100.0, 51.99),
        (2, 1, 1, 1, 900.0, 200.0, 900.0, 1000.0, 22.22),
        (3, 1, 1, 1, 500.0, 500.0, 500.0, 500.0, 100.0),
        (4, 1, 1, 1, 0.0, -5.0, 0.0, 10.0, None),
        (9, 1, 1, 1, 100.0, 100.0, 100.0, None, 100.0),
    ]
    ranks = rows(reporting.rpt_top_products(perf), ["product_id", "revenue_rank", "margin_rank"])
    assert ranks == [(1, 3, 3), (2, 1, 2), (3, 2, 1), (4, 5, 5), (9, 4, 4)]


def test_margin_subtracts_before_rounding(shop):
    first = shop["stg"].where("order_item_id = 1").first()
    assert (first["sale_price"], first["product_cost"], first["gross_margin"]) == (100.0, 40.01, 60.0)
    unknown = shop["stg"].where("order_item_id = 5").first()
    assert unknown["product_cost"] is None and unknown["gross_margin"] == 100.0
