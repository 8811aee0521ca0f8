"""Lifetime figures of watched addresses and clusters, and the ledger size summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _figures() -> tuple[F.Column, ...]:
    return (
        F.col("no_incoming_txs"),
        F.col("no_outgoing_txs"),
        F.col("first_tx.timestamp").alias("first_tx"),
        F.col("last_tx.timestamp").alias("last_tx"),
        F.col("total_received.satoshi").alias("total_received_satoshi"),
        F.col("total_received.usd").alias("total_received_usd"),
    )


def address_stats(members: DataFrame, addresses: DataFrame) -> DataFrame:
    """Lifetime figures of each member address, per family; members without figures drop."""
    joined = addresses.join(members.select("address", "family", "cluster"), "address")
    return joined.select("address", "family", "cluster", *_figures())


def cluster_stats(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Size and lifetime figures of each cluster holding a member, once per cluster."""
    keys = members.select("cluster").where(F.col("cluster").isNotNull()).distinct()
    held = clusters.join(keys, "cluster", "left_semi")
    return held.select("cluster", "no_addresses", *_figures())


def ledger_summary(
    txs: DataFrame,
    addresses: DataFrame,
    clusters: DataFrame,
    address_relations: DataFrame,
    cluster_relations: DataFrame,
) -> DataFrame:
    """One row: the highest block height and the stored row counts of five tables.

    Each table is aggregated on its own (row counts come from file metadata
    where the format allows); the five one-row results are stacked and folded
    into a single row, so no join is needed.  ``blocks`` is NULL on an empty
    ledger.
    """
    parts = [
        txs.agg(F.max("height").cast("bigint").alias("v"), F.count(F.lit(1)).alias("n")).select(
            F.struct(F.lit("transactions").alias("k"), "v", "n").alias("s")
        )
    ]
    for name, df in (
        ("addresses", addresses),
        ("clusters", clusters),
        ("address_rel", address_relations),
        ("cluster_rel", cluster_relations),
    ):
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n")).select(
                F.struct(F.lit(name).alias("k"), F.lit(None).cast("bigint").alias("v"), "n").alias("s")
            )
        )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)

    def pick(name: str, field: str = "n") -> F.Column:
        return F.max(F.when(F.col("s.k") == name, F.col(f"s.{field}")))

    return stacked.agg(
        pick("transactions", "v").cast("int").alias("blocks"),
        pick("transactions").alias("transactions"),
        pick("addresses").alias("addresses"),
        pick("clusters").alias("clusters"),
        pick("address_rel").alias("address_rel"),
        pick("cluster_rel").alias("cluster_rel"),
    )
