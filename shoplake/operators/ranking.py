"""Exact whole-table ranks and running maxima without a single-task window.

``rank() OVER (ORDER BY x)`` with no partition sends every row to one task. Here a
rank is ``1 + (rows strictly before the row in the order)``, computed from the
distinct values: values are range-partitioned into ordered buckets, each bucket
counts its rows, bucket totals are prefix-summed over a table with one row per
bucket, and a window within each bucket adds the rows before a value in its own
bucket. A value held by many rows collapses into one distinct row first, so hot
values cost nothing extra. The running maximum over an order works the same way.

The number of buckets grows with the data (about a million rows each), so no task
holds more than one bucket; the bucket table itself stays small enough to
broadcast (it has one row per million input rows).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import cut_lineage

ROWS_PER_BUCKET = 1_000_000


def rows_before_lookup(df: DataFrame, value: str, descending: bool, nulls_first: bool,
                       out: str = "rows_before", rows_per_bucket: int | None = None) -> DataFrame:
    """One row per distinct ``value`` (NULL included) with ``out`` = rows of ``df`` before it.

    The order is by ``value`` (descending or ascending), with NULL values either
    before or after all others. Equal values share the count (ties).
    """
    counts = cut_lineage(df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")))
    v = F.col(value)
    n_nulls, n_all, n_distinct = counts.agg(
        F.coalesce(F.sum(F.when(v.isNull(), F.col("_n"))), F.lit(0)),
        F.coalesce(F.sum(F.when(v.isNotNull(), F.col("_n"))), F.lit(0)),
        F.count(v),
    ).first()
    order = v.desc() if descending else v.asc()
    # Range partitioning places values by bounds from a sample; stored, so that every use sees the same buckets.
    buckets = max(1, math.ceil(n_distinct / (rows_per_bucket or ROWS_PER_BUCKET)))
    ranged = counts.where(v.isNotNull()).repartitionByRange(buckets, order)
    tagged = cut_lineage(ranged.withColumn("_b", F.spark_partition_id()))
    local = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    tagged = tagged.withColumn("_local", F.coalesce(F.sum("_n").over(local), F.lit(0)))
    totals = tagged.groupBy("_b").agg(F.sum("_n").alias("_t"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", F.sum("_t").over(earlier).alias("_off"))
    ranked = tagged.join(F.broadcast(offsets), "_b").select(
        v, (F.coalesce("_off", F.lit(0)) + F.col("_local") + F.lit(n_nulls if nulls_first else 0)).alias(out)
    )
    null_row = df.sparkSession.range(1).select(
        F.lit(None).cast(df.schema[value].dataType).alias(value),
        F.lit(0 if nulls_first else n_all).cast("bigint").alias(out),
    )
    return ranked.select(v, F.col(out).cast("bigint").alias(out)).unionByName(null_row)


def rows_before(df: DataFrame, value: str, descending: bool, nulls_first: bool,
                out: str = "rows_before", rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``out`` = number of rows of ``df`` strictly before each row (see the lookup)."""
    lookup = rows_before_lookup(df, value, descending, nulls_first, out, rows_per_bucket)
    return df.join(lookup, df[value].eqNullSafe(lookup[value]), "left").drop(lookup[value])


def after_running_max(df: DataFrame, order: str, value: str, out: str, bits: int = 20, levels: int = 2) -> DataFrame:
    """Add ``out`` = the greatest ``value`` among rows with a smaller ``order`` key.

    ``order`` is a unique 64-bit number (a NULL counts as the smallest). Without its last
    ``bits`` binary digits it names a bucket of at most ``2**bits`` rows, which one window
    task orders. The maxima of the buckets are ordered in the same way, in buckets of their
    own, so however sparse the keys are, no task orders more than ``2**24`` rows.
    """
    before = Window.orderBy(F.col(order).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    if levels == 0:
        return df.withColumn(out, F.max(value).over(before))
    bucket, most, inside, earlier = (f"_{name}{levels}" for name in ("bucket", "most", "inside", "earlier"))
    tagged = df.withColumn(bucket, F.shiftright(F.coalesce(F.col(order), F.lit(-(1 << 63))), bits))
    maxima = tagged.groupBy(bucket).agg(F.max(value).alias(most))
    maxima = after_running_max(maxima, bucket, most, earlier, bits, levels - 1).select(bucket, earlier)
    within = Window.partitionBy(bucket).orderBy(F.col(order).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    joined = tagged.withColumn(inside, F.max(value).over(within)).join(maxima, bucket)
    return joined.withColumn(out, F.greatest(inside, earlier)).drop(bucket, inside, earlier)
