"""Recommendations on made-up buyers who each keep to one taste."""

import datetime as dt
import random
from collections import Counter

from shoplake.operators import recommend
from shoplake.operators.recommend import PER_BUYER, product_recommendations
from shoplake.schemas import SOURCE_COLUMNS

ITEM = ", ".join(f"{name} {kind}" for name, kind in SOURCE_COLUMNS["order_items"])


def test_recommendations_beat_best_sellers_on_later_purchases(spark):
    rng = random.Random(8)
    seen, later = {}, {}
    for user in range(200):
        taste = user % 5
        basket = rng.sample(range(taste * 20, taste * 20 + 20), 8)
        seen[user], later[user] = basket[:6] + [100], set(basket[6:])  # everybody buys product 100
    start = dt.datetime(2024, 1, 1)
    items = [(n, n, u, p, n, "Complete", start, None, None, None, 5.0) for n, (u, p) in enumerate((u, p) for u, ps in seen.items() for p in ps)]
    items += [(None, 1, 1, 101, 1, "Complete", start, None, None, None, 5.0), (9999, 1, None, 101, 1, "Complete", start, None, None, None, 5.0)]
    products = spark.range(102)
    got = {}
    for r in product_recommendations(spark.createDataFrame(items, ITEM), products).collect():
        got.setdefault(r["user_id"], []).append(r["product_id"])
    assert set(got) == set(seen)
    assert all(len(ps) == len(set(ps)) == PER_BUYER and not set(ps) & set(seen[u]) for u, ps in got.items())
    top = [p for p, _ in Counter(p for ps in seen.values() for p in ps).most_common()]
    best = {u: [p for p in top if p not in seen[u]][:PER_BUYER] for u in seen}
    hits = lambda lists: sum(len(later[u] & set(ps)) for u, ps in lists.items())
    assert hits(got) > 3 * hits(best)


def test_no_items_no_recommendations(spark):
    assert product_recommendations(spark.createDataFrame([], ITEM), spark.range(3)).collect() == []


def test_candidates_are_not_shuffled_one_by_one(spark, monkeypatch):
    """Lists of candidates are taken apart, summed and ranked in the task that has all of a buyer's, a bounded number in each."""
    monkeypatch.setattr(recommend, "OPENED", 10)
    items = [(n, n, n % 7, n % 5, n, "Complete", dt.datetime(2024, 1, 1), None, None, None, 5.0) for n in range(40)]
    found = product_recommendations(spark.createDataFrame(items, ITEM), spark.range(5))
    steps = found._jdf.queryExecution().executedPlan().toString().splitlines()
    ranking = next(k for k, line in enumerate(steps) if "HashAggregate(keys=[user_id" in line)
    assert not any("Exchange" in line for line in steps[:ranking])
    assert ", 4), REPARTITION_BY_NUM" in next(line for line in steps if "Exchange" in line)  # 35 different purchases
