"""Watchlists: cleaning, cluster lookup and widening to cluster mates.

A watchlist is a bag of (address, family) rows.  Seeds are addresses known to
receive ransom for a malware family; collectors are addresses that collect or
cash out payments.  Seeds are filtered and widened to every address in the
same ownership cluster; collectors are only looked up.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertrace.operators.joins import lookup_clusters
from ledgertrace.session import materialize

# Family labels that name no malware family: a placeholder for an unidentified
# family and the generic label. Matched exactly, case and spaces included.
DENIED_FAMILIES = ("Unknown", "Ransomware")

# Address forms a watchlist entry must have to match the ledger: base58 (leading
# 1 or 3, 26 to 34 characters of the base58 alphabet) or lower-case bech32
# (leading 'bc1', 42 or 62 characters of the bech32 alphabet).  Checksums are
# not verified.
BASE58_ADDRESS = "[13][1-9A-HJ-NP-Za-km-z]{25,33}"
BECH32_ADDRESS = "bc1(?:[qpzry9x8gf2tvdw0s3jn54khce6mua7l]{39}|[qpzry9x8gf2tvdw0s3jn54khce6mua7l]{59})"


def watchlist_pairs(watchlist: DataFrame) -> DataFrame:
    """Distinct (address, family) pairs; other columns are ignored, NULL equals NULL."""
    return watchlist.select("address", "family").distinct()


def exclude_families(watchlist: DataFrame, denied: Iterable[str] = DENIED_FAMILIES) -> DataFrame:
    """Distinct pairs whose family is present and not one of ``denied``.

    An explicit NULL check keeps NULL families out even when ``denied`` is
    empty.  Addresses are kept exactly as typed.
    """
    denied = list(denied)
    keep = F.col("family").isNotNull()
    if denied:
        keep = keep & ~F.col("family").isin(denied)
    return watchlist_pairs(watchlist).where(keep)


def attach_clusters(watchlist: DataFrame, address_clusters: DataFrame) -> DataFrame:
    """Each (address, family) row with its cluster, NULL when the address is unclustered.

    No row is dropped or added: the map holds one row per address.
    """
    found = lookup_clusters(watchlist.select("address", "family"), "address", address_clusters, "cluster")
    return found.select("address", "family", "cluster")


def expand_watchlist(seeds: DataFrame, address_clusters: DataFrame) -> DataFrame:
    """Widen seeds to every address in their clusters, each carrying the seed's family.

    Result: the set of (address, family, cluster) triples.  A clustered seed
    is its own cluster mate, so the mates already include it; an unclustered
    seed stays once with a NULL cluster.  Because the map has one row per
    address and the (cluster, family) pairs are distinct, the two parts are
    disjoint sets and need no final de-duplication shuffle.  The seeds with
    their clusters are stored, so Spark knows whether they can be broadcast.
    """
    seeded = materialize(attach_clusters(watchlist_pairs(seeds), address_clusters))
    seed_clusters = seeded.where(F.col("cluster").isNotNull()).select("cluster", "family").distinct()
    mates = address_clusters.join(seed_clusters, "cluster")
    unclustered = seeded.where(F.col("cluster").isNull())
    return mates.select("address", "family", "cluster").unionByName(unclustered)


def watchlist_counts(seeds: DataFrame, collectors: DataFrame) -> DataFrame:
    """Distinct-pair and raw row counts of both watchlists, before any family filter."""

    def counts(name: str, wl: DataFrame) -> DataFrame:
        per_pair = wl.groupBy("address", "family").agg(F.count(F.lit(1)).alias("n"))
        return per_pair.agg(
            F.count(F.lit(1)).alias("pairs"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows")
        ).select(F.lit(name).alias("watchlist"), "pairs", "rows")

    return counts("seed", seeds).unionByName(counts("collector", collectors))


def well_formed(address: Column) -> Column:
    """Whether a text has the form of an address; its checksum isn't looked at."""
    return address.rlike(f"^{BASE58_ADDRESS}$") | address.rlike(f"^{BECH32_ADDRESS}$")


def validate_watchlists(watchlists: Mapping[str, DataFrame]) -> DataFrame:
    """Every row of the named watchlists (repeats kept) with the first problem found, or NULL.

    Problems, in order: 'null_address', 'padded' (white space at either end),
    'malformed' (neither a base58 nor a lower-case bech32 form) and
    'null_family'.
    """
    stacked = None
    for name, wl in watchlists.items():
        part = wl.select(F.lit(name).alias("watchlist"), "address", "family")
        stacked = part if stacked is None else stacked.unionByName(part)
    address = F.col("address")
    problem = (
        F.when(address.isNull(), "null_address")
        .when(address.rlike(r"^\s|\s$"), "padded")
        .when(~well_formed(address), "malformed")
        .when(F.col("family").isNull(), "null_family")
    )
    return stacked.withColumn("problem", problem)


def quarantine(checked: DataFrame, root: str) -> DataFrame:
    """Write rows with a problem to ``<root>/quarantine`` and the rest to ``<root>/clean``.

    Returns all checked rows, read back from the two written tables.
    """
    checked.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    checked.where(F.col("problem").isNull()).write.mode("overwrite").parquet(f"{root}/clean")
    spark = checked.sparkSession
    return spark.read.parquet(f"{root}/quarantine").unionByName(spark.read.parquet(f"{root}/clean"))


def merge_watchlist(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``stored``: one row per (address, family) pair of either.

    ``comment`` is the batch's non-NULL comment for the pair if it has one,
    else the stored one; among several non-NULL candidates on one side the
    code-point-smallest wins.  NULL equals NULL in the pair, and text is
    compared exactly.  One shuffle on the pair, no join; merging the same
    batch again changes nothing.
    """
    sides = stored.select("address", "family", "comment", F.lit(1).alias("from_batch")).unionByName(
        batch.select("address", "family", "comment", F.lit(2).alias("from_batch"))
    )
    merged = sides.groupBy("address", "family").agg(
        F.min(F.when(F.col("from_batch") == 2, F.col("comment"))).alias("batch_comment"),
        F.min(F.when(F.col("from_batch") == 1, F.col("comment"))).alias("stored_comment"),
    )
    return merged.select("address", "family", F.coalesce("batch_comment", "stored_comment").alias("comment"))
