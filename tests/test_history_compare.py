"""The kept history of made-up exports, and tables compared by key."""

import datetime as dt
import tempfile

import pytest
from shoplake.plans.history import add_export
from shoplake.sources.tables import Warehouse
from tests.test_activity import day


def test_history_gives_back_every_export(spark):
    exports = {
        day(1): [(1, "new"), (2, None), (None, "x")],
        day(2): [(1, "sent"), (2, None), (3, "new"), (3, "new")],
        day(3): [(1, "new"), (2, None), (3, "new"), (3, "sent")],  # back to an earlier state; one id with two rows
        day(4): [],
    }
    wh = Warehouse(spark, tempfile.mkdtemp())
    add = lambda at: add_export(wh, "orders", spark.createDataFrame(exports[at], "order_id long, status string"), at)
    for at in exports:
        history = add(at)
    for at, rows in exports.items():
        stood = history.where(f"valid_from <= timestamp '{at:%F %T}' AND coalesce(valid_to > timestamp '{at:%F %T}', true)")
        assert sorted(map(repr, (tuple(r)[:2] for r in stood.collect()))) == sorted(map(repr, set(rows)))
    version = wh.current("orders", "history_prod")["version"]
    assert add(day(2)).count() == history.count() == 7  # (1, "new") was in force twice
    assert wh.current("orders", "history_prod")["version"] == version
    with pytest.raises(ValueError, match="older than the history"):
        add_export(wh, "orders", history.select("order_id", "status"), day(2) + dt.timedelta(hours=1))
