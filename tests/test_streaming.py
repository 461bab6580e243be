"""Streams over made-up arrival files: stop, restart and replay give the batch result."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shoplake.operators import bronze, gold, silver
from shoplake.streaming.carts import stream_abandoned_carts
from shoplake.streaming.common import DatedStage
from shoplake.streaming.daily_revenue import stream_daily_revenue
from shoplake.streaming.hourly_events import EVENT_SCHEMA, stream_hourly_event_counts
from shoplake.streaming.upsert import ITEM_SCHEMA, latest_per_id, stream_order_items_upsert

T = dt.datetime(2024, 1, 5, 12, 0)


def items_rows(start, n, day_offset=0):
    return [(i, i // 2, i % 7, i % 3, i, "Complete" if i % 5 else " Returned", T + dt.timedelta(days=(i + day_offset) % 4),
             None, None, None, 10.0 + i) for i in range(start, start + n)]


def add_file(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, "_tmp", name))
    src = os.path.join(folder, "_tmp", name)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src, f), os.path.join(folder, f"{name}.parquet"))


def products(spark):
    return spark.createDataFrame([(p, 2.0, "c", "n", "b", 20.0, "Men", "s", 1) for p in range(3)],
                                 "id bigint, cost double, category string, name string, brand string, "
                                 "retail_price double, department string, sku string, distribution_center_id bigint")


def test_daily_revenue_stream_survives_restart(spark):
    base = tempfile.mkdtemp()
    watched, root, ckpt = f"{base}/in", f"{base}/wh", f"{base}/ckpt"
    os.makedirs(watched)
    add_file(spark, watched, items_rows(0, 40), ITEM_SCHEMA, "a")
    stream_daily_revenue(spark, watched, products(spark), root, ckpt, max_files_per_trigger=1)
    # a late file repeats rows (a re-delivered row counts as in batch) and touches old days
    add_file(spark, watched, items_rows(30, 30, day_offset=1), ITEM_SCHEMA, "b")
    add_file(spark, watched, items_rows(60, 10), ITEM_SCHEMA, "c")
    got = stream_daily_revenue(spark, watched, products(spark), root, ckpt, max_files_per_trigger=1)
    again = stream_daily_revenue(spark, watched, products(spark), root, ckpt, max_files_per_trigger=1)
    everything = spark.createDataFrame(items_rows(0, 40) + items_rows(30, 30, 1) + items_rows(60, 10), ITEM_SCHEMA)
    want = gold.daily_revenue(silver.stg_order_items(bronze.bronze_order_items(everything),
                                                     bronze.bronze_products(products(spark))))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))


def test_upsert_keeps_the_winning_row(spark):
    base = tempfile.mkdtemp()
    watched, root, ckpt = f"{base}/in", f"{base}/wh", f"{base}/ckpt"
    os.makedirs(watched)
    first = items_rows(0, 10)
    later = [(r[0], r[1], r[2], r[3], r[4], "Shipped", r[6] + dt.timedelta(hours=1), None, None, None, r[10])
             for r in first[:5]]
    add_file(spark, watched, first, ITEM_SCHEMA, "a")
    stream_order_items_upsert(spark, watched, root, ckpt)
    add_file(spark, watched, later + [(None, 1, 1, 1, 1, "x", T, None, None, None, 1.0)], ITEM_SCHEMA, "b")
    got = stream_order_items_upsert(spark, watched, root, ckpt)
    want = latest_per_id(spark.createDataFrame(first + later, ITEM_SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r["status"] for r in got.where(F.col("id") < 5).collect()} == {"Shipped"}


def test_hourly_stream_drops_late_and_repeated_events(spark):
    schema = ("id bigint, user_id bigint, sequence_number bigint, session_id string, created_at string, "
              "ip_address string, city string, state string, postal_code string, browser string, "
              "traffic_source string, uri string, event_type string")

    def ev(i, when, kind="home", session="s1"):
        return (i, None, 1, session, when, None, None, None, None, None, None, "/", kind)

    base = tempfile.mkdtemp()
    watched, root, ckpt = f"{base}/in", f"{base}/wh", f"{base}/ckpt"
    os.makedirs(watched)
    add_file(spark, watched, [ev(1, "2024-03-10 10:00:00"), ev(2, "2024-03-10 10:30:00", "purchase"),
                              ev(3, "junk")], schema, "a")
    stream_hourly_event_counts(spark, watched, root, ckpt)
    # event 4 is 8 days behind the running maximum and is dropped; 5 is a copy of 2
    add_file(spark, watched, [ev(4, "2024-03-02 09:00:00"), ev(2, "2024-03-10 10:30:00", "purchase"),
                              ev(6, "2024-03-04 11:00:00", session="s2")], schema, "b")
    got = sorted((r["window_start"], r["events"], r["sessions"], r["purchases"])
                 for r in stream_hourly_event_counts(spark, watched, root, ckpt).collect())
    assert got == [(dt.datetime(2024, 3, 4, 11), 1, 1, 0), (dt.datetime(2024, 3, 10, 10), 2, 1, 1)]


def test_replayed_batch_is_read_once(spark):
    stage = DatedStage(spark, tempfile.mkdtemp() + "/stage", "day")
    monday, tuesday = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = spark.createDataFrame([(1, monday), (2, tuesday), (4, None)], "v bigint, day date")
    assert stage.write(rows, 0) == [monday, tuesday, None]
    stage.write(rows, 0)  # the same batch again, as after a failure before the stream committed it
    stage.write(spark.createDataFrame([(3, monday)], "v bigint, day date"), 1)
    assert sorted(r["v"] for r in stage.read([monday, tuesday, None]).collect()) == [1, 2, 3, 4]
    assert [r["v"] for r in stage.read([None]).collect()] == [4]
    assert stage.write(rows.limit(0), 2) == []


def test_reading_a_day_opens_only_its_folders(spark):
    stage = DatedStage(spark, tempfile.mkdtemp() + "/stage", "day")
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(12)]
    for n, day in enumerate(days):  # many small batches; each also has a late row of the day before
        stage.write(spark.createDataFrame([(n, day), (-n, day - dt.timedelta(1))], "v bigint, day date"), n)
    assert len(stage.folders([days[5]])) == 2
    read = stage.read([days[5]])
    assert all("day=2024-01-06" in name for name in read.inputFiles())
    assert sorted(r["v"] for r in read.collect()) == [-6, 5]


def test_ranged_state_rewrites_only_touched_ranges(spark):
    from shoplake.streaming.upsert import RangedState, merge_items

    state = RangedState(spark, tempfile.mkdtemp() + "/state", range_size=10)
    state.merge(spark.createDataFrame(items_rows(0, 30), ITEM_SCHEMA), merge_items)
    first = state._manifest()[1]
    changed = [(5, 2, 5, 2, 5, "Shipped", T + dt.timedelta(days=9), None, None, None, 15.0)]
    state.merge(spark.createDataFrame(changed, ITEM_SCHEMA), merge_items)
    second = state._manifest()[1]
    assert {k for k in second if second[k] != first[k]} == {"0"}
    rows = {r["id"]: r["status"] for r in state.read().collect()}
    assert len(rows) == 30 and rows[5] == "Shipped"


def test_late_purchase_withdraws_a_cart(spark):
    base = tempfile.mkdtemp()
    watched, args = f"{base}/in", (f"{base}/wh", f"{base}/ckpt")
    os.makedirs(watched)
    assert stream_abandoned_carts(spark, watched, *args).collect() == []

    def event(n, user, place, session, hour, kind, uri="/"):
        at = (T + dt.timedelta(hours=hour)).strftime("%Y-%m-%d %H:%M:%S")
        return (n, user, place, session, at, "", "", "", "", "", "", uri, kind)

    first = [
        event(1, 1, 1, "a", 0, "product", "/product/7"), event(2, 1, 2, "a", 1, "cart"), event(3, 2, 1, "b", 1, "cart"),
        event(4, 3, 1, "c", 1, "cart"), event(5, 3, 2, "c", 40, "purchase"), event(6, None, 1, "d", 1, "cart"),
        event(7, 4, 1, "e", 30, "cart"), event(8, 5, 5, "f", 1, "cart"), event(9, 5, 1, "g", 26, "purchase"),
    ]
    add_file(spark, watched, first, EVENT_SCHEMA, "a")
    found = lambda: {r["session_id"]: r["products"] for r in stream_abandoned_carts(spark, watched, *args).collect()}
    assert found() == {"a": [7], "b": [], "f": []}
    # user 2 bought in another session just 24 hours later; session a goes on; e's 24 hours end
    second = [event(10, 2, 1, "h", 25, "purchase"), event(11, 1, 3, "a", 41, "product", "/product/3"), event(12, 9, 1, "i", 54, "home")]
    add_file(spark, watched, second, EVENT_SCHEMA, "b")
    assert found() == {"a": [3, 7], "e": [], "f": []}
    assert found() == {"a": [3, 7], "e": [], "f": []}
