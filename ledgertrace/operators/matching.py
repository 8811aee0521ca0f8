"""Matching what an address spends with what it received, oldest money first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertrace.functions.columns import hash_hex
from ledgertrace.session import materialize

# Legs of an address are worked on per so many heights, which bounds what one task holds of a busy address.
SPAN = 2000
# Marks money that no spend has used up.
UNSPENT = -1


def _events(txs: DataFrame) -> DataFrame:
    """Receipts and spends with an address and a positive value: address, span, height, spend, tx_hash, leg and value."""

    def numbered(side: str, spend: bool) -> Column:
        legs = F.coalesce(side, F.array().cast("array<struct<address:string,value:bigint>>"))
        return F.transform(legs, lambda l, i: F.struct(l["address"].alias("address"), F.lit(spend).alias("spend"), i.alias("leg"), l["value"].alias("value")))

    legs = txs.select("height", "tx_hash", F.inline(F.concat(numbered("outputs", False), numbered("inputs", True))))
    return legs.where("address is not null and value > 0").withColumn("span", F.floor(F.col("height") / SPAN))


def _placed(txs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each event's money lies on its address's line of all money received, and the same for whole spans.

    The first satoshi that an address received lies at 0.  A receipt covers ``start`` to ``end``; a spend covers
    the oldest part that is left.  Money that was missing so far is the most by which spends ever exceeded
    receipts, so running sums and maxima place every event.  They run within a span first, then over spans.
    """
    inside = Window.partitionBy("address", "span").orderBy("height", "spend", "tx_hash", "leg")
    received = F.sum(F.when(~F.col("spend"), F.col("value")).otherwise(0))
    spent = F.sum(F.when(F.col("spend"), F.col("value")).otherwise(0))
    events = _events(txs).select("*", received.over(inside).alias("received"), spent.over(inside).alias("spent"))
    lack = F.max(F.col("spent") - F.col("received"))
    until_before = inside.rowsBetween(Window.unboundedPreceding, -1)
    events = materialize(events.select("*", lack.over(inside).alias("lack"), lack.over(until_before).alias("lack_before")))

    spans = events.groupBy("address", "span").agg(F.max("received").alias("received"), F.max("spent").alias("spent"), F.max("lack").alias("lack"))
    before = Window.partitionBy("address").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("*", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_0") for c in ("received", "spent")))
    missing = F.greatest(F.lit(0), F.max(F.col("spent_0") - F.col("received_0") + F.col("lack")).over(before))
    spans = materialize(spans.withColumn("missing_0", missing))

    def missing_after(lack: str) -> Column:
        return F.greatest("missing_0", F.col("spent_0") - F.col("received_0") + F.col(lack))

    totals = spans.withColumn("missing", missing_after("lack")).select(
        "address",
        "span",
        F.col("received_0").alias("received_from"),
        (F.col("received_0") + F.col("received")).alias("received_to"),
        (F.col("spent_0") - F.col("missing_0")).alias("spent_from"),
        (F.col("spent_0") + F.col("spent") - F.col("missing")).alias("spent_to"),
    )
    offsets = spans.select("address", "span", "received_0", "spent_0", "missing_0")
    end = F.when(F.col("spend"), F.col("spent_0") + F.col("spent") - missing_after("lack")).otherwise(F.col("received_0") + F.col("received"))
    start = F.when(F.col("spend"), F.col("spent_0") + F.col("spent") - F.col("value") - missing_after("lack_before")).otherwise(end - F.col("value"))
    return events.join(offsets, ["address", "span"]).select("address", "span", "spend", "tx_hash", "leg", "value", start.alias("start"), end.alias("end")), totals


def match_spends(txs: DataFrame) -> DataFrame:
    """Which received money each spend used up, per address, oldest money first.

    ``txs`` must be free of replays.  Legs with a NULL address or a NULL, zero or negative value take no part.
    Within a height, receipts come before spends, and each side is ordered by tx_hash and leg.  What earlier
    receipts don't cover of a spend stays unfunded, whatever arrives later.

    Returns address, received_tx, received_leg, spent_tx, spent_leg and satoshi: a row per receipt and spend
    that share money, one for the unspent rest of a receipt (without a spend) and one for the unfunded rest
    of a spend (without a receipt).  The rows of a leg add up to its value.

    An address's line of money is cut where a span of receipts or a span of spends begins.  Each piece holds
    legs of one span on either side, so a busy address is spread over many tasks, and within a piece legs are
    matched by sorting where they start, never by comparing them with each other.
    """
    events, spans = _placed(txs)
    events = materialize(events)
    receipts = spans.where("received_to > received_from").select("address", F.col("received_from").alias("at"), F.col("span").alias("received_span"), F.lit(None).cast("bigint").alias("spent_span"))
    spends = spans.where("spent_to > spent_from").select("address", F.col("spent_from").alias("at"), F.lit(None).cast("bigint").alias("received_span"), F.col("span").alias("spent_span"))
    rest = spans.groupBy("address").agg(F.max("spent_to").alias("at"), F.lit(None).cast("bigint").alias("received_span"), F.lit(UNSPENT).cast("bigint").alias("spent_span"))
    ends = spans.groupBy("address").agg(F.max("received_to").alias("last"))
    along = Window.partitionBy("address").orderBy("at", F.col("spent_span").desc_nulls_last())
    cuts = receipts.unionByName(spends).unionByName(rest).select(
        "address",
        "at",
        F.lead("at").over(along).alias("next"),
        *(F.last(c, ignorenulls=True).over(along).alias(c) for c in ("received_span", "spent_span")),
    )
    pieces = cuts.join(ends, "address").withColumn("until", F.coalesce("next", "last")).where("until > at").select("address", "at", "until", "received_span", "spent_span")
    pieces = materialize(pieces)

    def within(spend: bool, span: str) -> DataFrame:
        """Events of one side in the pieces that they cover, cut to them."""
        side = events.where((F.col("spend") == spend) & (F.col("end") > F.col("start"))).withColumnRenamed("span", span)
        held = side.join(pieces, ["address", span]).where("start < until and end > at")
        leg = F.struct("tx_hash", "leg")
        nothing = F.lit(None).cast("struct<tx_hash:binary,leg:int>")
        return held.select(
            "address", "received_span", "spent_span", "until", F.greatest("start", "at").alias("start"),
            (nothing if spend else leg).alias("receipt"), (leg if spend else nothing).alias("payment"),
        )

    piece = Window.partitionBy("address", "received_span", "spent_span").orderBy("start")
    matched = within(False, "received_span").unionByName(within(True, "spent_span")).select(
        "address",
        F.last("receipt", ignorenulls=True).over(piece.rowsBetween(Window.unboundedPreceding, 0)).alias("receipt"),
        F.last("payment", ignorenulls=True).over(piece.rowsBetween(Window.unboundedPreceding, 0)).alias("payment"),
        (F.coalesce(F.lead("start").over(piece), F.col("until")) - F.col("start")).alias("satoshi"),
    )
    unfunded = events.where(F.col("spend") & (F.col("value") > F.col("end") - F.col("start")))
    unfunded = unfunded.select("address", F.lit(None).cast("struct<tx_hash:binary,leg:int>").alias("receipt"), F.struct("tx_hash", "leg").alias("payment"), (F.col("value") - F.col("end") + F.col("start")).alias("satoshi"))
    return matched.where("satoshi > 0").unionByName(unfunded).select(
        "address",
        hash_hex("receipt.tx_hash").alias("received_tx"),
        F.col("receipt.leg").alias("received_leg"),
        hash_hex("payment.tx_hash").alias("spent_tx"),
        F.col("payment.leg").alias("spent_leg"),
        "satoshi",
    )
