"""Mix sources to target weights by systematic sampling.

Each source has a target number of words, and each of its documents the same expected number of
copies: target / source size. Along the source's documents, ordered by size, these expectations are
summed up from one random offset, and a document is taken once for every integer that the sum
passes. So every document gets the rounded-down or rounded-up number of copies, and the words taken
differ from the target by about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplake.llm.textbatch import free_name
from shoplake.session import cut_lineage

WEIGHTS = (3, 1, 2)
SHARE_OF_ALL = 1.5
MOST_COPIES = 2
#: Documents that one task puts in order; a source with more of them is dealt to more parts.
PART_ROWS = 1_000_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, newline, vertical tab, form feed, return; NULL: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: source, source_size, n_docs, target. Input columns: source, size.

    Sources in code-point order, NULL last, weigh WEIGHTS in turn and share SHARE_OF_ALL of all
    words. A target stops at MOST_COPIES times its source; the excess goes to the others by weight.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("weight", F.element_at(weights, (turn + 1).cast("int")).cast("double"))
        .withColumn("most", MOST_COPIES * F.col("source_size").cast("double"))
    )
    # Sources reach their maximum in the order of most / weight. If just those before a source had
    # reached it, the others would get `level` words per weight; the true level is the largest.
    order = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    full = F.coalesce(F.sum("most").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    budget = SHARE_OF_ALL * F.sum("source_size").over(everything)
    levels = sources.withColumn("level", (budget - full) / open_weight)
    target = F.least(F.col("most"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", "n_docs", target.alias("target"))


def plan_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and row_key for each row of `docs`.

    Rows without words get copies like all others (they add nothing). Ties in size are ordered by a
    hash of the row, so reruns agree; fully repeated rows may swap their copies among themselves.
    """
    row_key = F.xxhash64("doc_id", "source", "text")
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_key.alias("row_key")))
    targets = source_targets(sizes).withColumnRenamed("source", "_source")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # Documents are ordered by size class, part, size: no task orders a whole source.
    parts = F.floor(F.col("n_docs") / PART_ROWS) + 1
    rows = rows.withColumn("size_class", F.floor(2 * F.log2(F.col("size") + 1))).withColumn("part", F.pmod("row_key", parts))
    cell = ["source", "size_class", "part"]
    before = F.sum("n").over(W.partitionBy("source").orderBy("size_class", "part")) - F.col("n")
    cells = rows.groupBy(*cell).agg(F.count("*").alias("n")).withColumn("before", before)
    cells = cells.select(*(F.col(c).alias(f"_{c}") for c in cell), "before")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cell]
    within = F.row_number().over(W.partitionBy(*cell).orderBy("size", "row_key", "doc_id"))
    ranked = rows.withColumn("within", within).join(cells, same)
    rank = F.col("before") + F.col("within")
    # Twenty binary digits, so that adding it to a large sum stays exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(rate * rank + offset) - F.floor(rate * (rank - 1) + offset)
    return ranked.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), "row_key")


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of `docs`, with all its columns, as many times as it is taken.

    Fully repeated rows share one number of copies.
    """
    key, copies, copy = (free_name(name, docs.columns) for name in ("_row_key", "_copies", "_copy"))
    taken = plan_copies(docs, seed).groupBy(F.col("row_key").alias(key)).agg(F.max("copies").alias(copies)).where(F.col(copies) > 0)
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "source", "text"))
    joined = keyed.join(taken, key).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
    return joined.select(*docs.columns)
