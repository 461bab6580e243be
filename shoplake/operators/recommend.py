"""Products for each buyer, learned from what buyers have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.sales import valid_sales
from shoplake.session import cut_lineage

PER_BUYER = 10
#: A buyer's latest products that similarities are learned from and looked up for; bounds the pairs per buyer.
LATEST = 50
#: Most similar products kept for each product.
SIMILAR = 50
#: Chance pairs weigh less: this is added to the buyers that a pair could have had.
DAMPING = 5
#: Purchases whose lists of similar products one task opens; this bounds its memory, however many buyers there are.
OPENED = 10_000


def _first(rows: DataFrame, group: str, n: int, *order) -> DataFrame:
    """The first ``n`` rows of each group; Spark cuts the groups down before it shuffles them."""
    return rows.withColumn("_rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("_rank") <= n)


def product_similarity(latest: DataFrame) -> DataFrame:
    """product_id, similar_id, similarity: shared buyers in relation to the buyers of either product.

    Buyers are counted before products are paired, so that only the much smaller ``latest`` is joined with
    them, and each pair is counted in one direction.
    """
    buyers = latest.groupBy("product_id").agg(F.count(F.lit(1)).alias("_buyers"))
    one = latest.join(buyers, "product_id").select("user_id", "product_id", "_buyers")
    pairs = one.join(one.toDF("user_id", "similar_id", "_others"), "user_id").where("product_id < similar_id")
    pairs = pairs.groupBy("product_id", "similar_id").agg(F.count(F.lit(1)).alias("_both"), F.first("_buyers").alias("_buyers"), F.first("_others").alias("_others"))
    score = F.col("_both") / (F.sqrt(F.col("_buyers") * F.col("_others")) + DAMPING)
    ways = F.array(F.struct("product_id", "similar_id"), F.struct(F.col("similar_id").alias("product_id"), F.col("product_id").alias("similar_id")))
    both_ways = pairs.select(score.alias("similarity"), F.inline(ways))
    return _first(both_ways, "product_id", SIMILAR, F.desc("similarity"), "similar_id").select("product_id", "similar_id", "similarity")


def product_recommendations(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Up to PER_BUYER listed products for each buyer that the buyer never bought: user_id, rank, product_id, score.

    A product's score is the sum of its similarities to the buyer's latest products. Best-sellers fill
    the places that are left, with score 0. Returned and cancelled items count as not bought.
    """
    sales = valid_sales(order_items).where("user_id IS NOT NULL").join(products.select(F.col("id").alias("product_id")).distinct(), "product_id", "left_semi")
    bought = cut_lineage(sales.groupBy("user_id", "product_id").agg(F.max("created_at").alias("_last")))
    latest = cut_lineage(_first(bought, "user_id", LATEST, F.col("_last").desc_nulls_last(), "product_id").select("user_id", "product_id"))
    best = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), "product_id").limit(PER_BUYER + LATEST)
    sellers = F.lit([r["product_id"] for r in best.collect()]).cast("array<bigint>")
    # Each purchase brings its whole list of similar products to the buyer in one row. The lists are only
    # taken apart where all rows of a buyer are, so that candidates aren't shuffled one by one.
    lists = product_similarity(latest).groupBy("product_id").agg(F.collect_list(F.struct("similar_id", "similarity")).alias("_list"))
    similar = latest.join(lists, "product_id").select("user_id", F.col("_list.similar_id").alias("product_id"), F.col("_list.similarity").alias("similarity"))
    filling = latest.select("user_id").distinct().select("user_id", sellers.alias("product_id"), F.transform(sellers, lambda _: F.lit(0.0)).alias("similarity"))
    owned = bought.select("user_id", F.array("product_id").alias("product_id"), F.array(F.lit(None).cast("double")).alias("similarity"))
    of_buyer = similar.unionByName(filling).unionByName(owned).repartition(1 + latest.count() // OPENED, "user_id")
    candidates = of_buyer.select("user_id", F.inline(F.arrays_zip("product_id", "similarity"))).groupBy("user_id", "product_id")
    candidates = candidates.agg(F.sum("similarity").alias("score"), F.count_if(F.col("similarity").isNull()).alias("_owned"))
    place = F.nullif(F.array_position(sellers, F.col("product_id")), F.lit(0))
    ranked = _first(candidates.where("_owned = 0"), "user_id", PER_BUYER, F.desc(F.round("score", 9)), place.asc_nulls_last(), "product_id")
    return ranked.select("user_id", F.col("_rank").cast("long").alias("rank"), "product_id", F.round("score", 6).alias("score"))
