"""Ownership clusters widened by change: what a payer sends back to a new address of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertrace.operators.components import connected_components
from ledgertrace.operators.graph import co_spend_components
from ledgertrace.session import materialize


def _addresses(side: str) -> Column:
    known = F.array_distinct(F.filter(F.col(side)["address"], lambda a: a.isNotNull()))
    return F.coalesce(known, F.array().cast("array<string>"))


def change_addresses(txs: DataFrame) -> DataFrame:
    """Transactions with a change address: height, tx_hash, payer (one of the inputs) and change.

    Such a transaction has an input address and two or more output addresses, none of them an input, of which
    exactly one is new: it is in no other transaction of the same or a lower height.  NULL addresses are ignored.
    """
    sides = txs.select("height", "tx_hash", _addresses("inputs").alias("payers"), _addresses("outputs").alias("payees"))
    seen = sides.select("height", "tx_hash", F.explode(F.concat("payers", "payees")).alias("address"))
    # An address is new to one transaction if the first and the last hash at its lowest height are the same.
    first, last = F.min(F.struct("height", "tx_hash")), F.max(F.struct(-F.col("height"), "tx_hash"))
    new = seen.groupBy("address").agg(first["tx_hash"].alias("tx_hash"), last["tx_hash"].alias("last")).where("tx_hash = last").select("address", "tx_hash")
    paying = sides.where((F.size("payers") > 0) & (F.size("payees") > 1) & ~F.arrays_overlap("payers", "payees"))
    paid = paying.select("height", "tx_hash", F.array_min("payers").alias("payer"), F.explode("payees").alias("address"))
    one = paid.join(new, ["address", "tx_hash"]).groupBy("tx_hash", "height", "payer").agg(F.count(F.lit(1)).alias("new"), F.min("address").alias("change"))
    return one.where("new = 1").select("height", "tx_hash", "payer", "change")


def join_in_order(joins: DataFrame, names: DataFrame) -> DataFrame:
    """Clusters after the ``joins`` (place, u, v), made by ascending ``place`` unless two named ones would meet.

    ``names`` has (node, name) rows; a node may have several names.  A join is left out if both clusters, as
    they stand then, hold a name and together they hold more than one.  Places are distinct.

    Returns (node, component) for the nodes that were joined; a component is called by its smallest node.

    Making the joins one by one would take one task.  But a cluster without a name always makes the first join
    that it has, as nothing else can change it before.  So all of these make their first join at once, and
    again with what has become of them, until only joins of named clusters are left.  Each round at least
    halves the clusters without a name that still have joins, and is stored.
    """
    named = materialize(names.groupBy("node").agg(F.min("name").alias("name"), (F.min("name") != F.max("name")).alias("several")))

    def marked(edges: DataFrame) -> DataFrame:
        for end in ("u", "v"):
            edges = edges.join(named.select(F.col("node").alias(end), F.lit(True).alias(f"{end}_named")), end, "left")
        return edges.select("place", "u", "v", *(F.coalesce(f"{e}_named", F.lit(False)).alias(f"{e}_named") for e in ("u", "v")))

    made, between_named = [], []
    edges = materialize(marked(joins.where("u != v")))
    while True:
        between_named.append(edges.where("u_named and v_named").select("u", "v"))
        edges = edges.where("not (u_named and v_named)")
        ends = F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("other"), F.col("u_named").alias("named")), F.struct(F.col("v").alias("node"), F.col("u").alias("other"), F.col("v_named").alias("named")))
        asking = edges.select("place", F.inline(ends)).where("not named")
        first = materialize(asking.groupBy("node").agg(F.min_by("other", "place").alias("other")))
        if first.isEmpty():
            break
        made.append(first)
        groups = connected_components(first)
        # A group has one named cluster at the most, which goes on under its own name.
        kept = groups.join(named.select("node", F.col("node").alias("own")), "node", "left").groupBy("component").agg(F.coalesce(F.max("own"), F.min("node")).alias("now"))
        groups = materialize(groups.join(kept, "component").select("node", "now"))
        for end in ("u", "v"):
            edges = edges.join(groups.select(F.col("node").alias(end), F.col("now").alias(f"{end}_now")), end, "left")
        edges = edges.select("place", *(F.coalesce(f"{e}_now", e).alias(e) for e in ("u", "v")))
        edges = materialize(marked(edges.where("u != v")))

    # Named clusters join those of the same single name.
    single = named.where("not several")
    same = reduce(DataFrame.unionByName, between_named)
    for end in ("u", "v"):
        same = same.join(single.select(F.col("node").alias(end), F.col("name").alias(f"{end}_name")), end)
    made.append(same.where("u_name = v_name").select(F.col("u").alias("node"), F.col("v").alias("other")))
    return connected_components(reduce(DataFrame.unionByName, made))


def change_clusters(txs: DataFrame, actors: DataFrame) -> DataFrame:
    """Ownership clusters by common inputs, joined with those of the change that they paid to themselves.

    ``txs`` must be free of replays; ``actors`` has (address, actor).  Joins are made in order of height and
    tx_hash, but never between clusters that hold different known actors.

    Returns for every address of the ledger: before (the smallest address of its cluster by common inputs,
    which is itself if it never paid), representative (that of its final cluster) and size (of the latter).
    """
    txs = materialize(txs.select("height", "tx_hash", "inputs", "outputs"))
    owners = materialize(co_spend_components(txs).select("address", "representative"))

    def owned(rows: DataFrame, address: str, owner: str) -> DataFrame:
        found = rows.join(owners.select(F.col("address").alias(address), F.col("representative").alias(owner)), address, "left")
        return found.withColumn(owner, F.coalesce(owner, address))

    changes = owned(owned(change_addresses(txs), "payer", "u"), "change", "v")
    names = owned(actors.where(F.col("address").isNotNull()), "address", "node").select("node", F.col("actor").alias("name"))
    final = materialize(join_in_order(changes.select(F.struct("height", "tx_hash").alias("place"), "u", "v"), names))

    everyone = txs.select(F.explode(F.array_union(_addresses("inputs"), _addresses("outputs"))).alias("address")).distinct()
    placed = owned(everyone, "address", "before").join(final, F.col("before") == F.col("node"), "left")
    placed = materialize(placed.select("address", "before", F.coalesce("component", "before").alias("representative")))
    sizes = materialize(placed.groupBy("representative").agg(F.count(F.lit(1)).alias("size")))
    return placed.join(sizes, "representative").select("address", "before", "representative", "size")
