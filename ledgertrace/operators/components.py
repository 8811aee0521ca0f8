"""Connected components of a graph of any shape, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.session import materialize


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest v of its u, as ``low``.

    The minima are stored before the join, so that both of its sides are shuffled for it and adaptive
    execution can split a node with very many edges.
    """
    lowest = materialize(edges.groupBy("u").agg(F.min("v").alias("low")))
    return edges.join(lowest, "u")


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at the most, and that has none itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("below")), F.struct(F.col("v").alias("node"), F.lit(0).alias("below")))).alias("e"))
    nodes = ends.select("e.*").groupBy("node").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return nodes.where("below > 1 or (below = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (two columns of one type): (node, component).

    A component is named by its smallest node.  Self-edges, repeated edges and both directions are
    allowed, edges with a null end are ignored, and a node without a row has no result.

    A round first links each node's larger neighbours to its smallest neighbour, then each node's
    smaller neighbours to the smallest of them.  Components stay connected throughout and shrink to
    stars around their smallest node; long chains need a number of rounds that grows with the
    logarithm of their length.  Every round is stored in the checkpoint folder.
    """
    a, b = edges.columns
    now = materialize(edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    alone = now.where("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    now = now.where("u > v")
    while not _settled(now):
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        large = materialize(large.distinct())
        small = _toward_smallest(large).select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        now = materialize(small.select("e.*").where("u > v").distinct())
    rooted = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return rooted.unionByName(rooted.select(F.col("component").alias("node"), "component")).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
