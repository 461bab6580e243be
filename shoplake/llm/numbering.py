"""Number the rows of each group in order, however large a group is."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplake.session import shared_dir
from shoplake.sources.tables import HadoopFS

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """`rows` written to the shared folder and read back, so that later steps don't repeat their work."""
    path = f"{shared_dir(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def stored_for_now(rows: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """As `stored`, with a function that deletes the stored rows once no step needs them.

    What Spark shuffled to make them is deleted as soon as they are written, so that the steps of a
    long job don't add up on the disks.
    """
    spark = rows.sparkSession
    path = f"{shared_dir(spark)}/rows-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    files = HadoopFS(spark, path)
    return spark.read.parquet(path), lambda: files.fs.delete(files.path(path), True)


def number_in_groups(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add `place` (0, 1, ... in the order of `order`, NULL first) and `of`, the group's number of
    rows, and number the groups themselves: `group_place`, `groups`.

    A NULL group is a group too. Rows are range-partitioned by group and order, so a large group is
    spread over many tasks; each task's part of a group then learns how many rows lie before it.
    `rows` is read twice, so it should be stored if it's costly.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = stored(ranged.withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)
    parts = ranged.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    same, everything = W.partitionBy("_group"), W.partitionBy()
    parts = (
        parts.withColumn("_before", F.sum("_n").over(same.orderBy("_task")) - F.col("_n")).withColumn("of", F.sum("_n").over(same))
        .withColumn("group_place", (F.dense_rank().over(W.orderBy(F.col("_group").asc_nulls_first())) - 1).cast("long"))
        .withColumn("groups", F.max("group_place").over(everything) + 1)
    )
    joined = ranged.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (task == F.col("_task")))
    return joined.withColumn("place", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_group", "_task", "_first", "_n", "_before")
