"""Per-family analytics over the widened seeds and their payments.

A cluster seeded by two families gives both families to each member, so a
payment into it counts once per family: summing any of these figures across
families double-counts such payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertrace.functions.columns import sorted_set_text, split_list, utc_month
from ledgertrace.operators.attribution import tags_of_clusters
from ledgertrace.operators.joins import lookup_clusters
from ledgertrace.operators.ledger import both_sides
from ledgertrace.session import materialize


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per family: payment rows, distinct transactions and addresses, satoshi, active time range."""
    return payments.groupBy("family").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("tx_hash").alias("transactions"),
        F.count_distinct("address").alias("addresses"),
        F.sum("value_satoshi").cast("bigint").alias("satoshi"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def monthly_payments(payments: DataFrame) -> DataFrame:
    """Per family and UTC month 'YYYY-MM': payment rows, distinct transactions, satoshi (0 if none)."""
    return (
        payments.withColumn("month", utc_month("timestamp"))
        .groupBy("family", "month")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("tx_hash").alias("transactions"),
            F.coalesce(F.sum("value_satoshi"), F.lit(0)).cast("bigint").alias("satoshi"),
        )
    )


def expansion_summary(seeded: DataFrame, members: DataFrame) -> DataFrame:
    """How far clustering widened each family.

    ``seeded`` is the filtered seeds with their clusters, ``members`` the
    widened set.  Both sides are aggregated to one row per family before the
    join, so only family-sized frames meet.
    """
    seeds = seeded.groupBy("family").agg(
        F.count(F.lit(1)).alias("seeds"), F.count("cluster").alias("clustered_seeds")
    )
    widened = members.groupBy("family").agg(
        F.count_distinct("cluster").alias("clusters"), F.count(F.lit(1)).alias("members")
    )
    joined = seeds.join(widened, "family", "left")
    return joined.select(
        "family",
        "seeds",
        "clustered_seeds",
        F.coalesce("clusters", F.lit(0)).cast("bigint").alias("clusters"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        (F.coalesce("members", F.lit(0)) / F.col("seeds")).cast("double").alias("factor"),
    )


def multi_family_clusters(members: DataFrame) -> DataFrame:
    """Clusters seeded by two or more families, with the families and member count."""
    per_cluster = members.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.count_distinct("family").alias("family_count"),
        sorted_set_text("family").alias("families"),
        F.count_distinct("address").alias("members"),
    )
    return per_cluster.where(F.col("family_count") >= 2).select("cluster", "family_count", "families", "members")


def counterparty_categories(relations: DataFrame, tags_by_cluster: DataFrame) -> DataFrame:
    """Value each family paid to clusters of each tagged actor category.

    Each edge counts once under every category of its destination cluster;
    edges to untagged or unclustered destinations, and to clusters with no
    category, count under a NULL category.
    """
    wanted = tags_of_clusters(tags_by_cluster, relations, "dst_cluster")
    cats = wanted.select(F.col("cluster").alias("dst_cluster"), split_list("categories").alias("cats"))
    joined = relations.join(cats, "dst_cluster", "left")
    exploded = joined.select(
        "family", "estimated_value_satoshi", "estimated_value_usd", F.explode_outer("cats").alias("category")
    )
    return exploded.groupBy("family", "category").agg(
        F.count(F.lit(1)).alias("edges"),
        F.sum("estimated_value_satoshi").cast("bigint").alias("satoshi"),
        F.sum("estimated_value_usd").alias("usd"),
    )


def top_counterparty_clusters(relations: DataFrame, k: int = 10) -> DataFrame:
    """Per family, the ``k`` destination clusters that received the most satoshi.

    Ties are broken by the smaller cluster id.  The ranking filter lets
    Spark keep only the top ``k`` rows per family on each partition before the
    shuffle, so a family with very many counterparties never moves them all.
    """
    per_cluster = relations.where(F.col("dst_cluster").isNotNull()).groupBy("family", "dst_cluster").agg(
        F.sum("estimated_value_satoshi").cast("bigint").alias("satoshi"), F.count(F.lit(1)).alias("edges")
    )
    order = Window.partitionBy("family").orderBy(F.col("satoshi").desc_nulls_last(), F.col("dst_cluster").asc())
    ranked = per_cluster.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("family", "rank", "dst_cluster", "satoshi", "edges")


def inflow_to_addresses(relations: DataFrame, targets: DataFrame) -> DataFrame:
    """Edges of ``relations`` into any address of ``targets``, per (family, dst_address)."""
    keys = targets.select(F.col("address").alias("dst_address")).where(F.col("dst_address").isNotNull()).distinct()
    hits = relations.join(keys, "dst_address", "left_semi")
    return hits.groupBy("family", "dst_address").agg(
        F.count(F.lit(1)).alias("edges"),
        F.sum("no_transactions").cast("bigint").alias("no_transactions"),
        F.sum("estimated_value_satoshi").cast("bigint").alias("satoshi"),
    )


def member_net_flow(members: DataFrame, txs: DataFrame) -> DataFrame:
    """Satoshi each member received and spent according to the ledger legs, and the balance.

    Both leg sides are read in one scan of the ledger: the two arrays are
    tagged and concatenated per transaction before unnesting.
    """
    legs = both_sides(txs).where(F.col("address").isNotNull())
    keyed = members.where(F.col("address").isNotNull()).select("address", "family")
    matched = legs.join(keyed, "address")
    flows = matched.groupBy("address", "family").agg(
        F.sum(F.when(F.col("side") == "out", F.col("value"))).alias("received"),
        F.sum(F.when(F.col("side") == "in", F.col("value"))).alias("spent"),
    )
    joined = members.where(F.col("address").isNotNull()).join(flows, ["address", "family"], "left")
    received = F.coalesce("received", F.lit(0)).cast("bigint")
    spent = F.coalesce("spent", F.lit(0)).cast("bigint")
    return joined.select(
        "address",
        "family",
        "cluster",
        received.alias("received"),
        spent.alias("spent"),
        (received - spent).alias("net"),
    )


def payer_clusters(members: DataFrame, txs: DataFrame, address_clusters: DataFrame) -> DataFrame:
    """Per family, the clusters whose addresses paid into the family's addresses.

    For every transaction with an output to a member of a family, its payers
    are the distinct non-NULL input addresses that are not themselves members
    of that family (change and transfers inside the family drop).  Per
    (family, payer cluster; NULL for unclustered payers): ``transactions``
    (distinct), ``payers`` (distinct addresses) and ``satoshi`` (what the
    family's addresses received in those transactions, each transaction
    counted once per cluster).  ``txs`` should be free of replays (see
    ``ledger.replay_dedup``), or a replayed payment counts its value twice.

    The payers are stored once, as each figure reads them.  Only matched transactions carry their input array past the member join,
    and payer counts are distinct aggregations, never collected lists, so a
    heavily paying cluster costs no more memory than any other.
    """
    legs = txs.select("tx_hash", "inputs", F.inline("outputs")).where(F.col("address").isNotNull())
    keyed = members.where(F.col("address").isNotNull()).select("address", "family")
    paid = legs.join(keyed, "address").groupBy("tx_hash", "family").agg(
        F.sum("value").alias("received"), F.first("inputs").alias("inputs")
    )
    payers = paid.select(
        "tx_hash",
        "family",
        "received",
        F.explode(F.array_distinct(F.filter(F.col("inputs.address"), lambda a: a.isNotNull()))).alias("address"),
    )
    outside = payers.join(keyed, ["address", "family"], "left_anti")
    located = lookup_clusters(materialize(outside), "address", address_clusters, "cluster")
    by_tx = (
        located.groupBy("family", "cluster", "tx_hash")
        .agg(F.first("received").alias("received"))
        .groupBy("family", "cluster")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("received").cast("bigint").alias("satoshi"))
    )
    by_payer = located.select("family", "cluster", "address").distinct().groupBy("family", "cluster").agg(
        F.count(F.lit(1)).alias("payers")
    )
    same = (by_tx["family"] == by_payer["family"]) & by_tx["cluster"].eqNullSafe(by_payer["cluster"])
    return by_tx.join(by_payer, same).select(
        by_tx["family"], by_tx["cluster"], "transactions", "payers", "satoshi"
    )
