"""Money followed through dated payments, never back in time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertrace.session import materialize

# The height at which a family's own addresses count as reached, below any block.
START = -1
# Results of so many rounds are kept apart before they are brought together.
ROUNDS_APART = 8
# Families whose set fits into the bits of one number.
SET_BITS = 63


def _moving(side: str) -> Column:
    """The distinct addresses of legs that move money."""
    legs = F.filter(side, lambda leg: leg["address"].isNotNull() & (leg["value"] > 0))
    return F.array_distinct(legs["address"])


def _family_sets(families: DataFrame) -> DataFrame:
    """A place in a set for each family: family, block and member, a number with one bit."""
    numbered = families.select("family").distinct().withColumn("number", F.monotonically_increasing_id())
    member = F.expr(f"shiftleft(1L, cast(number % {SET_BITS} as int))")
    return materialize(numbered.select("family", F.floor(F.col("number") / SET_BITS).alias("block"), member.alias("member")))


def _without(families: str, others: Column) -> Column:
    return F.col(families).bitwiseAND(F.bitwise_not(others)).alias("families")


def earliest_arrivals(members: DataFrame, txs: DataFrame, ends: DataFrame, about: DataFrame | None = None) -> DataFrame:
    """When each family's money first could reach each address: family, address, height and tx_hash.

    ``members`` has (family, address), ``txs`` must be free of replays and ``ends`` has the addresses where a trail
    ends, unless they are the family's own.  A transaction pays from each input address to each output address;
    legs without an address or a positive value take no part.  A trail takes any number of payments, each at
    the height of the one before or higher.  ``tx_hash`` is the smallest of those that arrive at the lowest
    height.  The family's own addresses aren't returned.  Columns of ``about``, one row per address, are added
    if given (NULL where it has no row).

    All families are followed together: a row holds the set of those that a transaction brings to an address.
    Addresses and transactions go by numbers, the latter in order of height and hash.  Each round follows only
    addresses that were reached for the first time or earlier than known, and a transaction passes each family
    on once.  There are as many rounds as the longest such trail has payments.  Every round is stored.
    """
    moving = txs.select("height", "tx_hash", _moving("inputs").alias("payers"), _moving("outputs").alias("payees"))
    moving = moving.where((F.size("payers") > 0) & (F.size("payees") > 0)).orderBy("height", "tx_hash")
    numbered = materialize(moving.withColumn("tx", F.monotonically_increasing_id()))
    sides = [numbered.select("tx", "height", F.explode(side).alias("address"), F.lit(side == "payers").alias("pays")) for side in ("payers", "payees")]
    legs = sides[0].unionByName(sides[1])
    nodes = materialize(legs.select("address").distinct().withColumn("node", F.monotonically_increasing_id()))
    legs = materialize(legs.join(nodes, "address").select("tx", "height", "node", "pays"))
    spends, payees = legs.where("pays").drop("pays"), legs.where("not pays").select("tx", "node")
    passing = materialize(spends.join(nodes.join(ends, "address", "left_semi"), "node", "left_anti"))

    own = members.where(F.col("address").isNotNull()).select("family", "address").distinct()
    sets = _family_sets(own)
    start = own.join(sets, "family").join(nodes, "address").groupBy("block", "node").agg(F.bit_or("member").alias("families"))
    arrivals = materialize(start.select("block", "node", F.lit(START).alias("height"), F.lit(-1).cast("bigint").alias("tx"), "families", F.lit(True).alias("fresh")))
    earlier = Window.partitionBy("block", "node").orderBy("height", "tx").rowsBetween(Window.unboundedPreceding, -1)
    nobody = F.lit(0).cast("bigint")
    passed: list[DataFrame] = []
    while True:
        since = arrivals.where("fresh").select("block", "node", F.col("height").alias("since"), "families")
        funded = spends.join(since, "node").where("height >= since").select("block", "tx", "height", "families", nobody.alias("before"))
        for done in passed:
            funded = funded.unionByName(done.select("block", "tx", "height", nobody.alias("families"), F.col("families").alias("before")))
        funded = funded.groupBy("block", "tx", "height").agg(F.bit_or("families").alias("families"), F.bit_or("before").alias("before"))
        paying = materialize(funded.select("block", "tx", "height", _without("families", F.col("before"))).where("families != 0"))
        if paying.isEmpty():
            break
        passed.append(paying)
        if len(passed) > ROUNDS_APART:
            passed = [materialize(reduce(DataFrame.unionByName, passed).groupBy("block", "tx", "height").agg(F.bit_or("families").alias("families")))]
        # Of payments that bring the same families to an address, the first counts; few are left to put in order.
        paid = paying.join(payees, "tx").groupBy("block", "node", "families").agg(F.min(F.struct("height", "tx")).alias("at"))
        known = arrivals.withColumn("fresh", F.lit(False)).unionByName(paid.select("block", "node", "at.height", "at.tx", "families", F.lit(True).alias("fresh")))
        first = _without("families", F.coalesce(F.bit_or("families").over(earlier), nobody))
        arrivals = materialize(known.select("block", "node", "height", "tx", first, "fresh").where("families != 0"))
        spends = passing

    reached = arrivals.where(F.col("height") > START).select("block", "node", "tx", "families").join(numbered.select("tx", "height", "tx_hash"), "tx").join(nodes, "node")
    if about is not None:
        reached = reached.join(about, "address", "left")
    added = [c for c in about.columns if c != "address"] if about is not None else []
    return reached.join(sets, "block").where(F.col("families").bitwiseAND(F.col("member")) != 0).select("family", "address", "height", "tx_hash", *added)
