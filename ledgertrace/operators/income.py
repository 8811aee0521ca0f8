"""What families earned and where their money ended up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertrace.functions.columns import SECONDS_PER_DAY
from ledgertrace.operators.ledger import both_sides
from ledgertrace.session import materialize


def daily_rates(addresses: DataFrame) -> DataFrame:
    """US dollars per satoshi for each UTC day (days since 1970).

    An address with one incoming and no outgoing transaction holds that payment alone, so its stored
    dollar value is the value on that day.
    """
    single = addresses.where(
        (F.col("no_incoming_txs") == 1)
        & (F.col("no_outgoing_txs") == 0)
        & F.col("total_received.usd").isNotNull()
        & (F.col("total_received.satoshi") > 0)
        & F.col("first_tx.timestamp").isNotNull()
    )
    day = F.floor(F.col("first_tx.timestamp") / SECONDS_PER_DAY).alias("day")
    return single.groupBy(day).agg((F.sum("total_received.usd") / F.sum("total_received.satoshi")).alias("rate"))


def payments_from_outside(members: DataFrame, txs: DataFrame) -> DataFrame:
    """Output legs that pay a family's members: family, tx_hash, timestamp and value.

    ``txs`` must be free of replays.  Transactions that also spend from the family are its own transfers
    and don't count.
    """
    keyed = members.where(F.col("address").isNotNull()).select("family", "address").distinct()
    legs = materialize(both_sides(txs).join(keyed, "address").select("family", "tx_hash", "timestamp", "value", "side"))
    spent = legs.where(F.col("side") == "in").select("family", "tx_hash").distinct()
    return legs.where(F.col("side") == "out").join(spent, ["family", "tx_hash"], "left_anti").drop("side")


def family_income(members: DataFrame, txs: DataFrame, rates: DataFrame) -> DataFrame:
    """Per family: payments from outside, their satoshi and their value on the day of payment.

    ``txs`` must be free of replays.  A day without a rate takes the latest earlier one; payments before the
    first rate are unpriced.
    """
    paid = payments_from_outside(members, txs)
    per_day = materialize(
        paid.groupBy("family", F.floor(F.col("timestamp") / SECONDS_PER_DAY).alias("day")).agg(
            F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("value"), F.lit(0)).alias("satoshi")
        )
    )
    # One row per calendar day, however large the ledger, so a single ordered pass is small.
    days = per_day.select("day").distinct().join(rates, "day", "full")
    known = days.select("day", F.last("rate", ignorenulls=True).over(Window.orderBy("day")).alias("rate"))
    return per_day.join(known, "day").groupBy("family").agg(
        F.sum("payments").cast("bigint").alias("payments"),
        F.sum("satoshi").cast("bigint").alias("satoshi"),
        F.sum(F.col("satoshi") * F.col("rate")).alias("usd"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("payments"))), F.lit(0)).cast("bigint").alias("unpriced"),
    )


def money_destinations(starts: DataFrame, address_relations: DataFrame, actors: DataFrame, k: int) -> DataFrame:
    """Where each family's money lies after ``k`` payments, split over payment edges by their value.

    ``starts`` has (family, address, satoshi), one row per address of a family; ``actors`` has (address,
    cluster) for addresses of tagged actors.  Money stops at an actor ('actor', with its cluster) unless
    the address is the family's own, and where nothing was paid on ('unspent'); the rest is 'moving'.
    Addresses go by numbers, and each edge tells what becomes of money at its end: whether that pays on, and
    the actor.  So a round is one join with the edges and one sum.
    """
    edges = address_relations.select(
        F.col("src_address").alias("address"), "dst_address", F.col("estimated_value.satoshi").cast("double").alias("value")
    ).where((F.col("value") > 0) & (F.col("address") != F.col("dst_address")))
    totals = edges.groupBy("address").agg(F.sum("value").alias("total"))
    ends = edges.select(F.explode(F.array("address", "dst_address")).alias("address")).distinct()
    nodes = materialize(ends.join(totals, "address", "left").join(actors, "address", "left").withColumn("node", F.monotonically_increasing_id()))
    into = nodes.select(F.col("address").alias("dst_address"), F.col("node").alias("dst"), F.col("total").isNotNull().alias("pays"), "cluster")
    edges = edges.join(nodes.select("address", "node", "total"), "address").join(into, "dst_address")
    edges = materialize(edges.select("node", "dst", "value", "total", "pays", "cluster"))

    starts = starts.where(F.col("address").isNotNull()).join(nodes.select("address", "node", "total"), "address", "left")
    starts = materialize(starts.select("family", "node", F.col("satoshi").cast("double"), F.col("total").isNotNull().alias("pays")))
    own = starts.where(F.col("node").isNotNull()).select("family", "node", F.lit(True).alias("own"))
    money = starts.where(F.col("satoshi") > 0)
    places = []

    def place(rows: DataFrame, state: str, cluster=F.lit(None).cast("bigint")) -> None:
        places.append(rows.select("family", F.lit(state).alias("state"), cluster.alias("cluster"), "satoshi"))

    share = F.col("satoshi") * F.col("value") / F.col("total")
    for step in range(k + 1):
        place(money.where("not pays"), "unspent")
        spent = money.where("pays")
        if step == k:
            place(spent, "moving")
            break
        moved = spent.select("family", "node", "satoshi").join(edges, "node").groupBy("family", F.col("dst").alias("node"))
        moved = moved.agg(F.sum(share).alias("satoshi"), F.max("pays").alias("pays"), F.max("cluster").alias("cluster"))
        arrived = materialize(moved.join(own, ["family", "node"], "left"))
        stops = F.col("cluster").isNotNull() & F.col("own").isNull()
        place(arrived.where(stops), "actor", F.col("cluster"))
        money = arrived.where(~stops).select("family", "node", "satoshi", "pays")
        if money.isEmpty():
            break
    placed = places[0]
    for part in places[1:]:
        placed = placed.unionByName(part)
    return placed.groupBy("family", "state", "cluster").agg(F.sum("satoshi").alias("satoshi")).where(F.col("satoshi") > 0)
