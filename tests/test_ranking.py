"""Bucketed exact ranks and running maxima against brute force, with ties and NULLs."""

import random

import pytest

from shoplake.operators import ranking


def brute_before(values, descending, nulls_first):
    def before(a, b):  # is b strictly before a?
        if a is None and b is None:
            return False
        if a is None:
            return not nulls_first
        if b is None:
            return nulls_first
        return b > a if descending else b < a
    return [sum(before(a, b) for b in values) for a in values]


@pytest.mark.parametrize("descending,nulls_first", [(True, False), (False, True), (True, True), (False, False)])
def test_rows_before_matches_brute_force(spark, descending, nulls_first):
    rnd = random.Random(7)
    values = [rnd.choice([None, *range(40)]) for _ in range(600)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v long")
    got = {r["i"]: r["b"] for r in ranking.rows_before(df, "v", descending, nulls_first, out="b",
                                                         rows_per_bucket=4).collect()}
    want = brute_before(values, descending, nulls_first)
    assert [got[i] for i in range(len(values))] == want


def test_running_max_matches_brute_force(spark):
    rnd = random.Random(3)
    vals = [rnd.choice([None, *range(1000)]) for _ in range(500)]
    df = spark.createDataFrame([((i - 100) * 3, v) for i, v in enumerate(vals)], "id long, v long")
    got = {r["id"]: r["m"] for r in ranking.after_running_max(df, "id", "v", "m", bits=4).collect()}
    running, want = None, []
    for v in vals:
        want.append(running)
        if v is not None:
            running = v if running is None else max(running, v)
    assert [got[(i - 100) * 3] for i in range(len(vals))] == want


def test_bucketed_rank_window_is_partitioned_by_bucket(spark):
    df = spark.range(5000).selectExpr("id % 997 AS v")
    lookup = ranking.rows_before_lookup(df, "v", descending=True, nulls_first=False, rows_per_bucket=100)
    jvm = spark.sparkContext._jvm
    plan = jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(lookup._jdf.queryExecution(), "simple")
    assert "hashpartitioning(_b" in plan
    # the only single-partition step is the prefix over one row per bucket
    assert plan.count("SinglePartition") <= 1
