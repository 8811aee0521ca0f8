"""Money flows of watched addresses: payment legs and one-hop payment edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.functions.columns import hash_hex
from ledgertrace.operators.joins import lookup_clusters
from ledgertrace.session import materialize

LEG_SIDES = ("inputs", "outputs")


def transaction_legs(txs: DataFrame, side: str, *, hex_hash: bool = True) -> DataFrame:
    """One row per element of the ``side`` leg array (``inputs`` or ``outputs``).

    Columns: tx_hash, height, timestamp, address, value.  NULL or empty arrays
    give no rows; NULL leg addresses and values are kept; nothing is
    de-duplicated.  Only the needed nested columns are read from storage.
    """
    if side not in LEG_SIDES:
        raise ValueError(f"side must be one of {LEG_SIDES}")
    legs = txs.select("tx_hash", "height", "timestamp", F.inline(side))
    if hex_hash:
        legs = legs.withColumn("tx_hash", hash_hex("tx_hash"))
    return legs.select("tx_hash", "height", "timestamp", "address", "value")


def member_payments(members: DataFrame, txs: DataFrame, side: str) -> DataFrame:
    """One row per ``side`` leg whose address is a member, per family.

    While ``members`` are small enough to broadcast, the scan, unnest and match
    run map-side without shuffling the ledger.
    """
    legs = txs.select("tx_hash", "timestamp", F.inline(side)).where(F.col("address").isNotNull())
    matched = legs.join(members.select("address", "family", "cluster"), "address")
    return matched.select(
        "address",
        hash_hex("tx_hash").alias("tx_hash"),
        "timestamp",
        F.col("value").alias("value_satoshi"),
        "family",
        "cluster",
    )


def incoming_payments(members: DataFrame, txs: DataFrame) -> DataFrame:
    """Every transaction output paid to a member, once per member family."""
    return member_payments(members, txs, "outputs")


def outgoing_payments(members: DataFrame, txs: DataFrame) -> DataFrame:
    """Every transaction input spent by a member, once per member family."""
    return member_payments(members, txs, "inputs")


def outgoing_relations(
    members: DataFrame,
    address_relations: DataFrame,
    address_clusters: DataFrame,
) -> DataFrame:
    """One-hop payment edges leaving members, with the cluster at both ends.

    Edges are matched on their source address; edges that only enter a
    member are not reported.  The destination's cluster is NULL when it is
    unclustered.  The matched edges are written to the checkpoint folder
    once, so the edge table is scanned a single time for both the list
    of destinations and the cluster lookup.
    """
    edges = address_relations.select(
        F.col("src_address").alias("address"),
        "dst_address",
        F.col("estimated_value.usd").alias("estimated_value_usd"),
        F.col("estimated_value.satoshi").alias("estimated_value_satoshi"),
        "no_transactions",
    )
    sources = members.select("address", "family", F.col("cluster").alias("src_cluster"))
    rel = materialize(edges.join(sources, "address"))
    rel = lookup_clusters(rel, "dst_address", address_clusters, "dst_cluster")
    return rel.select(
        "dst_address",
        "address",
        "family",
        "src_cluster",
        "estimated_value_usd",
        "estimated_value_satoshi",
        "no_transactions",
        "dst_cluster",
    )
