"""Queries without oracle SQL, checked against brute force and error bounds."""

import collections

import pytest
from pyspark.sql import functions as F

from shoplake.operators import approx, graph
from shoplake.plans import jobs
from tests.conftest import data_dir


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = collections.defaultdict(list)
    for u, ip in pairs:
        find(u)
        by_ip[ip].append(u)
    for users in by_ip.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {u: find(u) for u in parent}
    sizes = collections.Counter(groups.values())
    return {u: (g, sizes[g]) for u, g in groups.items()}


def test_components_of_a_long_chain(spark):
    # made-up accounts 1..60 linked pairwise in a chain through addresses a1..a59
    pairs = [(u, f"a{u}") for u in range(1, 60)] + [(u + 1, f"a{u}") for u in range(1, 60)] + [(100, "solo")]
    events = spark.createDataFrame(pairs, "user_id bigint, ip_address string")
    got = {r["user_id"]: (r["group_id"], r["group_size"]) for r in graph.shared_address_user_groups(events).collect()}
    assert got == union_find_groups(pairs)


def test_components_on_sample_data(spark):
    path = data_dir("sf0.01")
    events = spark.read.parquet(f"{path}/web_events.parquet")
    pairs = [(r[0], r[1]) for r in events.where("user_id IS NOT NULL AND ip_address IS NOT NULL")
             .select("user_id", "ip_address").distinct().collect()]
    want = union_find_groups(pairs)
    for u in [r[0] for r in events.where("user_id IS NOT NULL").select("user_id").distinct().collect()]:
        want.setdefault(u, (u, 1))
    got = {r["user_id"]: (r["group_id"], r["group_size"]) for r in jobs.shared_address_user_groups(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_counts_within_bounds(spark, folder):
    path = data_dir(folder)
    daily = {r["order_date"]: r for r in jobs.daily_revenue(spark, path).collect()}
    approx_rows = jobs.approx_daily_unique_customers(spark, path).collect()
    assert len(approx_rows) == len(daily)

    def close(est, exact):
        return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= 0.05 * exact

    for r in approx_rows:
        d = daily[r["order_date"]]
        assert close(r["approx_customers"], d["unique_customers"]) and close(r["approx_orders"], d["total_orders"])


def test_quantiles_within_rank_bounds(spark):
    path = data_dir("sf0.01")
    got = jobs.approx_sale_price_quantiles(spark, path).collect()
    from shoplake.operators.sales import valid_sales
    prices = collections.defaultdict(list)
    for r in valid_sales(spark.read.parquet(f"{path}/order_items.parquet")).where("sale_price IS NOT NULL") \
            .select("order_month", "sale_price").collect():
        prices[r[0]].append(r[1])
    for r in got:
        vals = sorted(prices[r["order_month"]])
        n = len(vals)
        assert r["items"] == n
        for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = sum(v < r[col] for v in vals)
            hi = sum(v <= r[col] for v in vals)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters(spark):
    path = data_dir("sf0.01")
    from shoplake.operators.sales import valid_sales
    units = valid_sales(spark.read.parquet(f"{path}/order_items.parquet")).where("product_id IS NOT NULL")
    n = units.count()
    exact = {r[0]: r[1] for r in units.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["approx_items"] for r in approx.approx_heavy_hitter_products(units).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.005 * n


def test_frequent_sets_contain_pairs_of_bought_together(spark):
    path = data_dir("sf0.01")
    sets = jobs.frequent_product_sets(spark, path)
    pairs = {(r[0], r[1]): r[2] for r in jobs.products_bought_together(spark, path).collect()}
    for r in sets.where(F.col("size") == 2).collect():
        assert pairs[tuple(r["products"])] == r["orders"]
