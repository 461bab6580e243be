"""Learned models: held-out accuracy on made-up data with a known signal, and sanity on real tables."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shoplake.operators import models
from shoplake.plans import jobs
from tests.conftest import data_dir


def test_return_model_learns_a_clear_signal(spark):
    # made-up items: shoes are returned 80% of the time, everything else 5%
    rnd = random.Random(11)
    rows = []
    for i in range(4000):
        shoe = i % 2 == 0
        returned = rnd.random() < (0.8 if shoe else 0.05)
        rows.append((i, i, i % 300, 1 if shoe else 2, "Returned" if returned else "Complete", 20.0 + i % 7))
    items = spark.createDataFrame(rows, "id bigint, order_id bigint, user_id bigint, product_id bigint, "
                                        "status string, sale_price double").withColumn(
        "created_at", F.lit(dt.datetime(2024, 1, 1)).cast("timestamp"))
    products = spark.createDataFrame([(1, "Shoes", "Men", 30.0), (2, "Socks", "Men", 30.0)],
                                     "id bigint, category string, department string, retail_price double")
    users = spark.createDataFrame([(u, "f", "search", 30) for u in range(300)],
                                  "id bigint, gender string, traffic_source string, age bigint")
    feats = models.return_features(items, products, users)
    train, test = feats.where(F.col("id") % 4 != 0), feats.where(F.col("id") % 4 == 0)
    model = models.return_model_pipeline().fit(train)
    scored = model.transform(test).select("label", F.col("_prob").alias("p")).collect()
    correct = sum((r["p"][1] > 0.5) == (r["label"] == 1.0) for r in scored)
    assert correct / len(scored) > 0.8


def test_return_scores_cover_open_items(spark):
    path = data_dir("sf0.01")
    scores = jobs.return_risk_scores(spark, path)
    statuses = {r[0] for r in scores.select("status").distinct().collect()}
    assert statuses <= set(models.OPEN_STATUSES)
    bounds = scores.agg(F.min("return_probability"), F.max("return_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_value_clusters(spark):
    path = data_dir("sf0.01")
    clusters = jobs.customer_value_clusters(spark, path)
    assert clusters.count() == jobs.customer_rfm_scores(spark, path).count()
    means = [r[1] for r in clusters.groupBy("cluster").agg(F.avg("monetary")).orderBy("cluster").collect()]
    assert means == sorted(means) and len(means) == models.VALUE_CLUSTERS


def test_forecast_recovers_a_linear_trend(spark):
    # made-up history: revenue grows by exactly 100 a month from 1000
    rows = []
    for m in range(24):
        day = dt.datetime(2023 + m // 12, m % 12 + 1, 10)
        rows.append((m + 1, 1, "Complete", day, 1000.0 + 100 * m))
    items = spark.createDataFrame(rows, "id bigint, product_id bigint, status string, created_at timestamp, "
                                        "sale_price double").withColumn("order_id", F.col("id")).withColumn(
        "user_id", F.lit(1).cast("bigint"))
    products = spark.createDataFrame([(1, 1.0, "c", "n", "b", 2.0, "Men", "s", 1)],
                                     "id bigint, cost double, category string, name string, brand string, "
                                     "retail_price double, department string, sku string, distribution_center_id bigint")
    got = [(r["forecast_month"], r["forecast_revenue"]) for r in
           models.monthly_revenue_forecast(items, products).orderBy("forecast_month").collect()]
    assert got == [(dt.date(2025, 1, 1), 3400.0), (dt.date(2025, 2, 1), 3500.0), (dt.date(2025, 3, 1), 3600.0)]


def test_value_clusters_recover_separated_groups(spark):
    # made-up buyers in four clearly different groups: (orders each, price, days before 2026)
    groups = {0: (1, 5.0, 900), 1: (2, 60.0, 400), 2: (6, 200.0, 100), 3: (12, 900.0, 5)}
    rows, item = [], 0
    for g, (orders, price, days_ago) in groups.items():
        for u in range(25):
            user = g * 100 + u
            for o in range(orders):
                item += 1
                when = dt.datetime(2026, 1, 1) - dt.timedelta(days=days_ago + (u % 3))
                rows.append((item, user * 1000 + o, user, 1, "Complete", when, price + u % 5))
    items = spark.createDataFrame(rows, "id bigint, order_id bigint, user_id bigint, product_id bigint, "
                                        "status string, created_at timestamp, sale_price double")
    got = {r["user_id"]: r["cluster"] for r in models.customer_value_clusters(items).collect()}
    assert {got[g * 100 + u] for g in groups for u in range(25)} == {0, 1, 2, 3}
    for g in groups:
        assert {got[g * 100 + u] for u in range(25)} == {g}


def test_models_without_items_give_no_rows(spark):
    from shoplake.schemas import SOURCE_COLUMNS

    empty = {name: spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns)) for name, columns in SOURCE_COLUMNS.items()}
    assert models.customer_value_clusters(empty["order_items"]).collect() == []
    assert models.return_risk_scores(empty["order_items"], empty["products"], empty["shop_users"]).collect() == []
