"""Iterative graph jobs over the payment graphs and the ledger.

Both jobs are frontier iterations of joins and aggregations.  Every round
writes its state to the checkpoint folder, which keeps the lineage (and the
plan) a fixed size however many rounds run and lets a round resume from the
last one after an executor is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.operators.components import connected_components
from ledgertrace.session import materialize


def reach_within(starts: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Nodes reachable from each group's start nodes in at most ``k`` directed edges.

    ``starts`` has columns (group, node); ``edges`` has (src, dst).  Returns
    (group, node, hop) for every node first reached at hop 1..k, start nodes
    excluded; each (group, node) appears once, with its fewest hops.

    A round follows each edge once for all groups together: a node carries the
    list of groups that reached it, so a node with very many edges that every
    group reaches doesn't give a row per edge and group.  Groups that already
    visited a node (in the earlier, stored frontiers) are taken off its list.
    The lists become rows only in the result.
    """
    if k < 0:
        raise ValueError("k must be non-negative")

    def merged(rows: DataFrame, name: str) -> DataFrame:
        """One row per node with the groups of all its lists."""
        return rows.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_set("groups"))).alias(name))

    started = starts.where(F.col("node").isNotNull()).groupBy("node")
    frontier = materialize(started.agg(F.sort_array(F.collect_set(F.struct("group"))).alias("groups")))
    visited = frontier
    found: list[DataFrame] = []
    step_edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    for hop in range(1, k + 1):
        leaving = step_edges.join(frontier.withColumnRenamed("node", "src"), "src")
        reached = merged(leaving.select(F.col("dst").alias("node"), "groups"), "reached")
        known = merged(visited, "known") if found else visited.withColumnRenamed("groups", "known")
        fresh = F.sort_array(F.when(F.col("known").isNull(), F.col("reached")).otherwise(F.array_except("reached", "known")))
        frontier = materialize(reached.join(known, "node", "left").select("node", fresh.alias("groups")).where(F.size("groups") > 0))
        if frontier.isEmpty():
            break
        found.append(frontier.withColumn("hop", F.lit(hop)))
        visited = visited.unionByName(frontier)
    if not found:
        return starts.sparkSession.createDataFrame([], "group string, node string, hop int").select(
            F.col("group").cast(starts.schema["group"].dataType),
            F.col("node").cast(starts.schema["node"].dataType),
            "hop",
        )
    return reduce(DataFrame.unionByName, found).select(F.inline("groups"), "node", "hop").select("group", "node", "hop")


def co_spend_components(txs: DataFrame) -> DataFrame:
    """Ownership clusters by the multi-input rule: addresses spent together share an owner.

    Returns (address, representative, size) for every non-NULL input
    address: the smallest address of its connected component (code-point
    order) and the component's size.

    Each transaction links its input addresses to the smallest of them (a
    star, not every pair), which gives the same components; the star is
    built inside each ledger row, so no leg is shuffled to find it.
    """
    spenders = F.array_distinct(F.filter(F.col("inputs.address"), lambda a: a.isNotNull()))
    per_tx = txs.select(spenders.alias("spenders")).where(F.size("spenders") > 0)
    linked = per_tx.select(F.explode("spenders").alias("address"), F.array_min("spenders").alias("root"))
    clusters = materialize(connected_components(linked))
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return clusters.join(sizes, "component").select(F.col("node").alias("address"), F.col("component").alias("representative"), "size")
