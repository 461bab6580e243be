"""Learned models over the sales history, trained and applied with Spark ML.

* buyer value clusters: k-means on standardised recency, frequency and spend;
* return risk: logistic regression on item, product and buyer attributes,
  learned from items whose outcome is known;
* revenue forecast: per-department linear trend with a monthly seasonal index,
  fitted by least squares from grouped sums.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import from_cents, norm
from shoplake.operators.sales import valid_sales, with_products
from shoplake.session import cut_lineage

VALUE_CLUSTERS = 4
SEED = 42


def buyer_features(order_items: DataFrame, as_of: _dt.date = _dt.date(2026, 1, 1)) -> DataFrame:
    """One row per buyer: recency in days (NULL without a dated item), number of orders and spend."""
    sales = valid_sales(order_items).where(F.col("user_id").isNotNull())
    agg = sales.groupBy("user_id").agg(
        F.max("order_date").alias("_last"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("price_cents").alias("_spent"),
    )
    return agg.select(
        "user_id",
        F.datediff(F.lit(as_of), "_last").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.coalesce(from_cents("_spent"), F.lit(0.0)).alias("monetary"),
    )


#: More rounds than a fit needs; it stops by itself once it has settled.
ROUNDS = 10_000


def customer_value_clusters(order_items: DataFrame, k: int = VALUE_CLUSTERS, tol: float = 1e-6) -> DataFrame:
    """Cluster buyers by recency, frequency and log spend; clusters numbered by mean spend.

    K-means (k-means|| initialisation) iterates until centres move less than
    ``tol``. Cluster 0 holds the lowest mean spend. Buyers without a dated item
    are placed at the mean recency of the others.
    """
    feats = cut_lineage(buyer_features(order_items).withColumn(
        "_log_spend", F.log1p(F.greatest(F.col("monetary"), F.lit(0.0)))
    ).withColumn("_log_freq", F.log1p("frequency")))
    mean_recency = feats.agg(F.avg("recency_days")).first()[0] or 0.0
    feats = feats.withColumn("_recency", F.coalesce("recency_days", F.lit(mean_recency)))
    assembler = VectorAssembler(inputCols=["_recency", "_log_freq", "_log_spend"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)

    kmeans = KMeans(k=k, seed=SEED, maxIter=ROUNDS, tol=tol, featuresCol="_features", predictionCol="_cluster")
    if feats.isEmpty():
        scored = feats.withColumn("_cluster", F.lit(0))
    else:
        scored = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats).transform(feats)
    # renumber clusters by mean spend so labels are stable and meaningful
    order = scored.groupBy("_cluster").agg(F.avg("monetary").alias("_m"))
    order = order.withColumn("cluster", (F.rank().over(Window.orderBy("_m", "_cluster")) - 1).cast("int"))
    out = scored.join(F.broadcast(order.select("_cluster", "cluster")), "_cluster")
    return out.select(
        "user_id", F.col("recency_days").cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"), "monetary", "cluster",
    )


RETURN_LABELS = ("returned", "complete")
OPEN_STATUSES = ("processing", "shipped")
CATEGORICAL = ("product_category", "department", "gender", "traffic_source")
NUMERIC = ("sale_price", "retail_price", "discount_pct", "age")


def return_features(order_items: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Items with a known status and the attributes the return model uses."""
    items = order_items.where(F.col("id").isNotNull()).select(
        "id", "order_id", "user_id", "product_id", norm("status").alias("status"),
        "sale_price", "created_at",
    ).where(F.col("status").isNotNull())
    cat = products.select(
        F.col("id").alias("product_id"), F.col("category").alias("product_category"),
        "department", "retail_price",
    ).groupBy("product_id").agg(
        # a re-listed product or repeated account keeps one deterministic value per attribute
        F.max("product_category").alias("product_category"),
        F.max("department").alias("department"),
        F.max("retail_price").alias("retail_price"),
    )
    people = users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id")).agg(
        F.max(norm("gender")).alias("gender"),
        F.max(norm("traffic_source")).alias("traffic_source"),
        F.max("age").alias("age"),
    )
    # stored first, so that Spark can split the items of a best-seller, or those without a user
    joined = items.join(cut_lineage(cat), "product_id", "left").join(cut_lineage(people), "user_id", "left")
    filled = joined.select(
        "id", "order_id", "user_id", "product_id", "status",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.coalesce("sale_price", F.lit(0.0)).alias("sale_price"),
        F.coalesce("retail_price", "sale_price", F.lit(0.0)).alias("retail_price"),
        F.coalesce(
            (F.col("retail_price") - F.col("sale_price")) / F.when(F.col("retail_price") > 0, F.col("retail_price")),
            F.lit(0.0),
        ).alias("discount_pct"),
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("age"),
    )
    return filled.withColumn("label", (F.col("status") == "returned").cast("double"))


def return_model_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"_{c}_i" for c in CATEGORICAL],
                            outputCols=[f"_{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"_{c}_v" for c in CATEGORICAL]], outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=ROUNDS, regParam=0.01,
                            probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred")
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def return_risk_scores(order_items: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Each open item (processing or shipped) with its estimated chance of being returned.

    Trained on items whose outcome is settled (returned or complete). Without any, the chance is NULL.
    """
    feats = return_features(order_items, products, users)
    feats = cut_lineage(feats.where(F.col("status").isin(*RETURN_LABELS, *OPEN_STATUSES)))
    train = feats.where(F.col("status").isin(*RETURN_LABELS))
    open_items, chance = feats.where(F.col("status").isin(*OPEN_STATUSES)), F.lit(None).cast("double")
    if not train.isEmpty():
        open_items, chance = return_model_pipeline().fit(train).transform(open_items), F.round(vector_to_array("_prob")[1], 6)
    return open_items.select("id", "order_id", "user_id", "product_id", "status", chance.alias("return_probability"))


FORECAST_MONTHS = 3


def monthly_department_revenue(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue in cents per (department, month) over valid sales with a month."""
    sales = with_products(valid_sales(order_items), products).where(F.col("order_month").isNotNull())
    return sales.groupBy("department", "order_month").agg(F.sum("price_cents").alias("_rev"))


def monthly_revenue_forecast(order_items: DataFrame, products: DataFrame,
                             horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Next ``horizon`` months of revenue per department.

    Model: revenue = intercept + slope * t, times a seasonal index per calendar
    month (mean of actual / trend for that month, 1 when unseen). The trend is an
    ordinary least-squares line over the department's monthly history, fitted
    from grouped sums; everything stays a grouped aggregate.
    """
    hist = cut_lineage(monthly_department_revenue(order_items, products).select(
        "department", "order_month", (F.col("_rev") / 100.0).alias("revenue"),
        (F.year("order_month") * 12 + F.month("order_month") - 1).alias("t"),
    ))
    fit = hist.groupBy("department").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("revenue").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("revenue")).alias("sty"),
        F.max("t").alias("last_t"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    )
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    seasonal = hist.join(
        fit.select(F.col("department").alias("_department"), "intercept", "slope"),
        F.col("department").eqNullSafe(F.col("_department")),
    ).where(trend > 0).groupBy(
        "department", F.month("order_month").alias("calendar_month")
    ).agg(F.avg(F.col("revenue") / trend).alias("season")).toDF("_department", "_calendar_month", "season")
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    future = fit.select("department", "intercept", "slope", "last_t", "n", steps).withColumn(
        "t", F.col("last_t") + F.col("step")
    ).withColumn(
        "forecast_month", F.make_date((F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int"), F.lit(1))
    ).withColumn("calendar_month", F.month("forecast_month"))
    out = future.join(
        seasonal,
        F.col("department").eqNullSafe(F.col("_department")) & (F.col("calendar_month") == F.col("_calendar_month")), "left",
    ).select(
        "department", "forecast_month", F.col("step").cast("int").alias("months_ahead"),
        F.round(F.greatest(F.lit(0.0), (F.col("intercept") + F.col("slope") * F.col("t"))
                           * F.coalesce("season", F.lit(1.0))), 2).alias("forecast_revenue"),
        F.round("slope", 2).alias("trend_per_month"),
        F.col("n").alias("history_months"),
    )
    return out
