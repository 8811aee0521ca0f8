"""Peeling chains: transactions that each pay out a small part and pass the rest on to a fresh address."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.functions.columns import hash_hex, sorted_set_text
from ledgertrace.session import materialize


def chain_starts(links: DataFrame) -> DataFrame:
    """For every node on a chain of ``links`` (node, before): first (the chain's first node) and steps to it.

    Each node has one predecessor and one successor at the most; both columns are of one type.  Nodes on rings
    are left out.  Every round doubles how far nodes look back, so a chain of 10,000 nodes takes 14 rounds.
    Each is stored, and only works on nodes that haven't met their first one yet.
    """
    nodes = links.select("node")
    firsts = links.select(F.col("before").alias("node")).join(nodes, "node", "left_anti")
    found = [materialize(firsts.select("node", F.col("node").alias("first"), F.lit(0).cast("long").alias("steps")))]
    looking = materialize(links.select("node", F.col("before").alias("at"), F.lit(1).cast("long").alias("back")))
    while True:
        met = found[-1].select(F.col("node").alias("at"), "first", "steps")
        for earlier in found[:-1]:
            met = met.unionByName(earlier.select(F.col("node").alias("at"), "first", "steps"))
        arrived = materialize(looking.join(met, "at").select("node", "first", (F.col("back") + F.col("steps")).alias("steps")))
        # As long as a chain has nodes left, the next of them looks back at a node that has arrived.
        if arrived.isEmpty():
            return reduce(DataFrame.unionByName, found)
        found.append(arrived)
        left = materialize(looking.join(arrived.select("node"), "node", "left_anti"))
        farther = left.select(F.col("node").alias("at"), F.col("at").alias("farther"), F.col("back").alias("more"))
        # What a node looks at may have arrived just now; then it waits for the next round.
        ahead = left.join(farther, "at", "left")
        looking = materialize(ahead.select("node", F.coalesce("farther", "at").alias("at"), (F.col("back") + F.coalesce("more", F.lit(0))).alias("back")))


def peeling_chains(txs: DataFrame, members: DataFrame) -> DataFrame:
    """Chains of two or more steps, as long as they can be made.

    ``txs`` must be free of replays; ``members`` has (address, family).  A step spends from one address only and
    has two outputs with different positive values.  It is followed by the only transaction that spends from
    the address of its larger output, if that is a step too and no lower in height, and if nothing else was
    ever paid to that address.

    Returns first_tx, last_tx, steps, peeled (the sum of the smaller outputs), remainder (the last larger
    output) and families (of the addresses that the chain spends from).
    """
    payer, outputs = F.col("inputs")[0]["address"], F.col("outputs")
    one_payer = (F.size("inputs") > 0) & F.forall("inputs", lambda leg: F.coalesce(leg["address"] == payer, F.lit(False)))
    two_paid = (F.size("outputs") == 2) & F.forall("outputs", lambda leg: F.coalesce(leg["address"].isNotNull() & (leg["value"] > 0), F.lit(False)))
    larger = F.when(outputs[0]["value"] > outputs[1]["value"], outputs[0]).otherwise(outputs[1])
    smaller = F.least(outputs[0]["value"], outputs[1]["value"])
    steps = txs.where(one_payer & two_paid).where(outputs[0]["value"] != outputs[1]["value"])
    steps = materialize(steps.select("tx_hash", "height", payer.alias("payer"), larger["address"].alias("rest"), larger["value"].alias("remainder"), smaller.alias("peeled")))

    # Only addresses that a step passes its rest to, and another spends from, can link two steps.
    passed = materialize(steps.select(F.col("rest").alias("address")).join(steps.select(F.col("payer").alias("address")), "address", "left_semi").distinct())

    def legs(side: str) -> DataFrame:
        return txs.select("tx_hash", F.explode(F.col(side)["address"]).alias("address")).join(passed, "address", "left_semi")

    paid_once = legs("outputs").groupBy("address").agg(F.count(F.lit(1)).alias("times")).where("times = 1").select("address")
    spent_once = legs("inputs").groupBy("address").agg((F.min("tx_hash") == F.max("tx_hash")).alias("once")).where("once").select("address")
    fresh = materialize(paid_once.join(spent_once, "address"))
    before = steps.select(F.col("tx_hash").alias("before"), F.col("height").alias("since"), F.col("rest").alias("address")).join(fresh, "address")
    links = steps.select(F.col("tx_hash").alias("node"), "height", F.col("payer").alias("address")).join(before, "address").where("height >= since")
    placed = chain_starts(materialize(links.select("node", "before"))).withColumnRenamed("node", "tx_hash").withColumnRenamed("steps", "place")

    chained = materialize(steps.join(placed, "tx_hash"))
    chains = chained.groupBy("first").agg(
        F.max(F.struct("place", "tx_hash", "remainder")).alias("last"), F.count(F.lit(1)).alias("steps"), F.sum("peeled").alias("peeled")
    )
    families = chained.select("first", F.col("payer").alias("address")).join(members.select("address", "family"), "address").groupBy("first").agg(sorted_set_text("family").alias("families"))
    return chains.join(families, "first", "left").select(
        hash_hex("first").alias("first_tx"), hash_hex("last.tx_hash").alias("last_tx"), "steps", "peeled",
        F.col("last.remainder").alias("remainder"), F.coalesce("families", F.lit("")).alias("families"),
    )
