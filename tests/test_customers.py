"""Segment moves and the spend forecast of made-up buyers."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shoplake.operators.segments import customer_segment_moves
from shoplake.operators.spend import HORIZON, customer_spend_forecast
from tests.test_activity import ITEM, day, sale

AS_OF = day(800, 0)


def test_moves_cover_everyone_in_every_month(spark):
    items = [
        sale(1, 1, day(1), 100.0), sale(2, 1, day(100), 900.0),  # Mid Value, then VIP in April
        sale(3, 2, day(40), 99.99), sale(4, 2, day(41), 0.01),  # Mid Value in February
        sale(5, 3, day(1), None), sale(6, 4, day(40), -5.0), sale(7, 5, day(300), 9.0, "Cancelled"),
    ]
    got = {(r[0].month, r[1], r[2]): r[3] for r in customer_segment_moves(spark.createDataFrame(items, ITEM)).collect()}
    none, mid = "No Purchase", "Mid Value"
    assert got == {
        (1, none, mid): 1, (1, none, none): 3, (2, none, mid): 1, (2, mid, mid): 1, (2, none, none): 2,
        (3, mid, mid): 2, (3, none, none): 2, (4, mid, "VIP"): 1, (4, mid, mid): 1, (4, none, none): 2,
    }


def test_forecast_beats_the_mean_and_ignores_later_items(spark):
    rng, items = random.Random(5), []
    for user in range(300):  # a third buys every other week, the others seldom
        gap = 14 if user % 3 == 0 else 200
        at = rng.random() * gap
        while at < 890:
            items.append(sale(len(items), user, day(1) + dt.timedelta(days=at), 10.0 + rng.random()))
            at += gap * (0.5 + rng.random())
    rows = spark.createDataFrame(items + items[:50], ITEM)
    forecast = {r[0]: r[1] for r in customer_spend_forecast(rows, AS_OF).collect()}
    assert set(forecast) == {r[2] for r in items if r[6] < AS_OF} and min(forecast.values()) >= 0
    actual = dict.fromkeys(forecast, 0.0)
    for r in items:
        if AS_OF <= r[6] < AS_OF + HORIZON and r[2] in actual:
            actual[r[2]] += r[10]
    mean = sum(actual.values()) / len(actual)
    assert sum((actual[u] - forecast[u]) ** 2 for u in actual) < 0.5 * sum((a - mean) ** 2 for a in actual.values())
    again = customer_spend_forecast(rows.where(F.col("created_at") < F.lit(AS_OF)), AS_OF).collect()
    assert {r[0]: round(r[1], 6) for r in again} == {u: round(f, 6) for u, f in forecast.items()}


def test_no_items_and_no_earlier_quarter(spark):
    few = spark.createDataFrame([sale(1, 7, AS_OF - dt.timedelta(days=3))], ITEM)
    assert [tuple(r) for r in customer_spend_forecast(few, AS_OF).collect()] == [(7, 0.0)]
    assert customer_spend_forecast(few.limit(0), AS_OF).collect() == customer_segment_moves(few.limit(0)).collect() == []
