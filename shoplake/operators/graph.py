"""Connected components of accounts that share a network address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import cut_lineage


def user_address_edges(events: DataFrame) -> DataFrame:
    """Distinct (user_id, ip_address) pairs of signed-in events with an address."""
    return events.where(F.col("user_id").isNotNull() & F.col("ip_address").isNotNull()).select(
        "user_id", "ip_address"
    ).distinct()


def connected_users(edges: DataFrame) -> DataFrame:
    """Label every user with the smallest user id reachable through shared addresses.

    Min-label propagation on the user-address bipartite graph: each round every
    address takes the smallest label of its users and every user the smallest
    label of its addresses, then takes its label's own label (pointer jumping).
    Each round is two grouped minimums (partial
    aggregation, so a busy shared address is reduced map-side) and a join; the
    labels are checkpointed each round so lineage stays short. It stops when no
    label changes.
    """
    edges = cut_lineage(edges)
    labels = cut_lineage(edges.select("user_id").distinct().withColumn("label", F.col("user_id")))
    while True:  # labels only ever fall, so this ends
        # stored, so that Spark can split the users of a busy address in the join below
        addr = cut_lineage(edges.join(labels, "user_id").groupBy("ip_address").agg(F.min("label").alias("_al")))
        best = edges.join(addr, "ip_address").groupBy("user_id").agg(F.min("_al").alias("_new"))
        stepped = labels.join(best, "user_id", "left").select(
            "user_id", "label", F.least("label", F.coalesce("_new", "label")).alias("_step"),
        )
        # shortcut: a user's label is itself a user of the same group, so adopt that
        # user's label too; chains then shrink geometrically instead of one hop a round
        jump = labels.select(F.col("user_id").alias("_step"), F.col("label").alias("_jump"))
        updated = stepped.join(jump, "_step", "left").select(
            "user_id", F.least("_step", F.coalesce("_jump", "_step")).alias("label"),
            (F.least("_step", F.coalesce("_jump", "_step")) < F.col("label")).alias("_changed"),
        )
        updated = cut_lineage(updated)
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels


def shared_address_user_groups(events: DataFrame) -> DataFrame:
    """One row per signed-in user: group id (smallest user id in the group) and size."""
    users = events.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    labels = connected_users(user_address_edges(events))
    grouped = users.join(labels, "user_id", "left").select(
        "user_id", F.coalesce("label", "user_id").alias("group_id")
    )
    sizes = cut_lineage(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")))
    return grouped.join(sizes, "group_id").select("user_id", "group_id", "group_size")
