"""What each buyer will spend next, learned from how earlier quarters followed from what came before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.sales import valid_sales
from shoplake.session import cut_lineage

HORIZON = dt.timedelta(days=90)
#: Earlier dates, one horizon apart, whose outcome is known and from which the model learns.
LESSONS = 4
RIDGE = 10.0
FEATURES = ("spent", "spent_year", "spent_quarter", "orders", "orders_year", "days_since_last", "days_since_first")


def buyer_features(sales: DataFrame, dates: list[dt.datetime]) -> DataFrame:
    """For each date and buyer with a sale before it: FEATURES up to then, and ``outcome``, the spend in the horizon after it.

    All dates share one grouping of plain sums, so a heavy buyer is reduced before the shuffle.
    """
    dated = sales.select("*", F.explode(F.array(*(F.lit(d).cast("timestamp") for d in dates))).alias("date"))
    age = (F.unix_seconds("date") - F.unix_seconds("created_at")) / 86_400
    before, year, quarter = F.col("created_at") < F.col("date"), age <= 365, age <= HORIZON.days

    def spent(when: Column) -> Column:
        return F.sum(F.when(when, F.col("amount")).otherwise(0.0))

    return dated.where(F.col("created_at") < F.col("date") + F.lit(HORIZON)).groupBy("date", "user_id").agg(
        spent(before).alias("spent"), spent(before & year).alias("spent_year"), spent(before & quarter).alias("spent_quarter"),
        F.count_if(before).cast("double").alias("orders"), F.count_if(before & year).cast("double").alias("orders_year"),
        F.min(F.when(before, age)).alias("days_since_last"), F.max(F.when(before, age)).alias("days_since_first"),
        spent(~before).alias("outcome"),
    ).where("days_since_last IS NOT NULL")


def customer_spend_forecast(order_items: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Expected spend of each buyer in the 90 days from ``as_of``, from sales before it alone.

    A ridge regression learns from the buyers of four earlier dates, the last of them 90 days before
    ``as_of``. Forecasts are never negative. Without any earlier sale to learn from they are 0.
    """
    known = order_items.where(F.col("created_at") < F.lit(as_of)).distinct()
    sales = valid_sales(known).where("user_id IS NOT NULL").select("user_id", "created_at", F.coalesce("sale_price", F.lit(0.0)).alias("amount"))
    dates = [as_of - n * HORIZON for n in range(LESSONS + 1)]
    buyers = cut_lineage(buyer_features(sales, dates))
    lessons, today = buyers.where(F.col("date") < F.lit(as_of)), buyers.where(F.col("date") == F.lit(as_of))
    if lessons.isEmpty():
        return today.select("user_id", F.lit(0.0).alias("expected_spend"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LinearRegression(labelCol="outcome", regParam=RIDGE, predictionCol="forecast").fit(vectors.transform(lessons))
    return model.transform(vectors.transform(today)).select("user_id", F.greatest("forecast", F.lit(0.0)).alias("expected_spend"))
