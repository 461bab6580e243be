"""Windows, last touches and stockouts on a few made-up rows whose results can be seen by eye."""

import datetime as dt

from shoplake.operators.activity import rolling_active_customers
from shoplake.operators.inventory import inventory_aging, product_stockout_periods
from shoplake.operators.touches import last_touches, revenue_by_last_touch
from shoplake.schemas import SOURCE_COLUMNS

ITEM = ", ".join(f"{name} {kind}" for name, kind in SOURCE_COLUMNS["order_items"])
EVENT = "id long, user_id long, created_at string, traffic_source string"


def day(n: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=n - 1)


def sale(n, user, at, price=1.0, status="Complete"):
    return (n, n, user, 1, n, status, at, None, None, None, price)


def test_buyers_count_once_in_each_window(spark):
    items = [sale(1, 1, day(1)), sale(2, 1, day(1)), sale(3, 1, day(5)), sale(4, 2, day(8)), sale(5, 3, day(40)),
             sale(6, 9, day(2), status="Returned"), sale(7, None, day(3)), sale(8, 4, None)]
    got = {r[0].day + 31 * (r[0].month - 1): tuple(r[1:]) for r in rolling_active_customers(spark.createDataFrame(items, ITEM)).collect()}
    assert got == {1: (1, 1, 1), 5: (1, 1, 1), 8: (1, 2, 2), 40: (1, 1, 1)}


def test_last_touch_is_the_latest_event_before_buying(spark):
    items = [sale(1, 1, day(3)), sale(2, 1, day(1, 0)), sale(3, 2, day(3)), sale(4, None, day(3)), sale(5, 3, day(9)), sale(6, 3, None)]
    events = [
        (10, 1, "2024-01-01 08:00:00", "Search"), (11, 1, "2024-01-03 12:00:00", "Email"), (12, 1, "2024-01-03 12:00:00", "Social"),
        (12, 1, "2024-01-03 12:00:00", "Social"), (13, 1, "2024-01-03 12:00:01", "Search"),
        (14, 2, "2024-01-04 08:00:00", "Search"), (15, 3, "2024-01-02 08:00:00", "Search"), (16, 3, "2024-01-05 08:00:00", None), (17, 3, "junk", "Email"),
    ]
    args = spark.createDataFrame(items, ITEM), spark.createDataFrame(events, EVENT)
    found = {r["order_id"]: r["touch"] and r["touch"]["id"] for r in last_touches(*args).collect()}
    assert found == {1: 12, 2: None, 3: None, 4: None, 5: 16, 6: None}
    assert {tuple(r) for r in revenue_by_last_touch(*args).collect()} == {("Social", 1, 1, 1.0), (None, 5, 5, 5.0)}


UNIT = "id long, product_id long, created_at timestamp, sold_at timestamp, product_category string, product_distribution_center_id long"


def test_stockouts_join_across_months(spark):
    spans = {
        1: [(day(1), day(20)), (day(5), day(25)), (day(70), None)],  # out until a later month
        2: [(day(1), day(5)), (day(5), day(9))],  # the next unit comes just as the last one goes
        3: [(day(3), None)],
        4: [(day(3), day(3)), (day(4), day(2))],  # never on hand
    }
    rows = [(n, p, a, b, None, 1) for p, units in spans.items() for n, (a, b) in enumerate(units)]
    units = spark.createDataFrame(rows, UNIT)
    got = {tuple(r) for r in product_stockout_periods(units).selectExpr("product_id", "date_diff(out_from, '2023-12-31')", "date_diff(back_at, '2023-12-31')").collect()}
    assert got == {(1, 25, 70), (2, 9, None)}
    assert {tuple(r) for r in inventory_aging(units).collect()} == {(None, 1, 0, 1), (None, 1, 9, 1)}
    assert inventory_aging(units.limit(0)).collect() == product_stockout_periods(units.limit(0)).collect() == []
