"""Ledger hygiene and figures recomputed from the ledger itself.

The ledger export is dirty: some transactions are replayed verbatim and a
few re-appear at a later height after a chain re-organisation.  These
operators remove those copies, find repeated keys, recompute lifetime
figures from the legs and compare them with the stored, upstream figures.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertrace.functions.columns import hash_hex, utc_month
from ledgertrace.session import materialize

LEG_ARRAYS = ("inputs", "outputs")


def _empty_legs() -> Column:
    return F.array().cast("array<struct<address:string,value:bigint>>")


def replay_dedup(txs: DataFrame) -> DataFrame:
    """One row per transaction hash: the version at the highest height.

    Rows sharing a hash and that height are mostly exact replays, so any one
    of them is kept; ``_version_rank`` decides between those that differ.  A
    later re-org version replaces the earlier one.  All columns of ``txs``
    pass through unchanged.

    Only the hashes are shuffled to find the repeated ones, which are a small
    share of the ledger.  They are stored, so Spark knows their size and
    broadcasts them while they are small.  Only rows of repeated hashes are
    grouped to pick a version.
    """
    repeated = materialize(
        txs.groupBy("tx_hash").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1).select("tx_hash")
    )
    unique = txs.join(repeated, "tx_hash", "left_anti")
    copies = txs.join(repeated, "tx_hash", "left_semi")
    return unique.unionByName(_pick_versions(copies))


def _pick_versions(txs: DataFrame) -> DataFrame:
    rest = [c for c in txs.columns if c != "tx_hash"]
    best = txs.groupBy("tx_hash").agg(F.max_by(F.struct(*rest), _version_rank(txs)).alias("row"))
    return best.select("tx_hash", *(F.col(f"row.{c}").alias(c) for c in rest))


def _version_rank(txs: DataFrame) -> Column:
    """Order of preference among rows sharing a hash.

    The highest height wins, then the most complete row (more leg arrays
    present, then more legs), then the later time, then the greater inputs
    and the greater outputs.  Legs are compared one by one, by address in
    code-point order and then by value, NULL lowest.  The choice never
    depends on file order.
    """
    present = [F.col(c).isNotNull().cast("int") for c in LEG_ARRAYS if c in txs.columns]
    legs = [F.coalesce(F.size(c), F.lit(0)) for c in LEG_ARRAYS if c in txs.columns]
    parts = [F.col("height").alias("height")]
    if present:
        parts.append(sum(present[1:], present[0]).alias("arrays"))
        parts.append(sum(legs[1:], legs[0]).alias("legs"))
    if "timestamp" in txs.columns:
        parts.append(F.col("timestamp").alias("time"))
    parts += [F.col(c) for c in LEG_ARRAYS if c in txs.columns]
    return F.struct(*parts)


def both_sides(txs: DataFrame, *more: str) -> DataFrame:
    """All legs of both sides from one scan: tx_hash, timestamp, ``more``, address, value, side ('in'/'out')."""

    def tagged(side: str, label: str) -> Column:
        return F.transform(
            F.coalesce(F.col(side), _empty_legs()),
            lambda leg: F.struct(
                leg["address"].alias("address"), leg["value"].alias("value"), F.lit(label).alias("side")
            ),
        )

    return txs.select("tx_hash", "timestamp", *more, F.inline(F.concat(tagged("inputs", "in"), tagged("outputs", "out"))))


def _per_address_tx(txs: DataFrame) -> DataFrame:
    """Legs collapsed to one row per (address, side, transaction) with the summed value."""
    legs = both_sides(txs).where(F.col("address").isNotNull())
    return legs.groupBy("address", "side", "tx_hash").agg(
        F.sum("value").alias("value"), F.min("timestamp").alias("timestamp")
    )


def address_totals(txs: DataFrame) -> DataFrame:
    """Per leg address: distinct transactions in and out, first and last time, received and spent.

    Two aggregations, each with a map-side partial step: legs to
    (address, side, transaction), then to the address.  A hot address is
    thus reduced on every partition before anything is shuffled by address.
    """
    per_tx = _per_address_tx(txs)
    return per_tx.groupBy("address").agg(
        F.count_if(F.col("side") == "out").alias("no_incoming_txs"),
        F.count_if(F.col("side") == "in").alias("no_outgoing_txs"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.coalesce(F.sum(F.when(F.col("side") == "out", F.col("value"))), F.lit(0)).cast("bigint").alias("received"),
        F.coalesce(F.sum(F.when(F.col("side") == "in", F.col("value"))), F.lit(0)).cast("bigint").alias("spent"),
    )


def cluster_totals(txs: DataFrame, address_clusters: DataFrame) -> DataFrame:
    """Per cluster: active addresses, distinct transactions in and out, time range, received and spent.

    A transfer inside a cluster counts on both sides.  Legs are first
    collapsed per (address, side, transaction), then mapped to clusters and
    stored, as two aggregations read them.
    """
    per_tx = materialize(_per_address_tx(txs).join(address_clusters.select("address", "cluster"), "address"))
    per_cluster_tx = per_tx.groupBy("cluster", "side", "tx_hash").agg(
        F.sum("value").alias("value"), F.min("timestamp").alias("timestamp")
    )
    tx_figures = per_cluster_tx.groupBy("cluster").agg(
        F.count_if(F.col("side") == "out").alias("no_incoming_txs"),
        F.count_if(F.col("side") == "in").alias("no_outgoing_txs"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum(F.when(F.col("side") == "out", F.col("value"))).cast("bigint").alias("received"),
        F.sum(F.when(F.col("side") == "in", F.col("value"))).cast("bigint").alias("spent"),
    )
    active = per_tx.select("cluster", "address").distinct().groupBy("cluster").agg(
        F.count(F.lit(1)).alias("active_addresses")
    )
    return tx_figures.join(active, "cluster").select(
        "cluster", "active_addresses", "no_incoming_txs", "no_outgoing_txs", "first_ts", "last_ts", "received", "spent"
    )


def address_stats_reconciliation(addresses: DataFrame, totals: DataFrame) -> DataFrame:
    """Addresses whose stored counts or received total differ from the ledger's.

    A full outer join on the exact address: a side that is absent gives
    NULLs, and NULL differs from any value.
    """
    stored = addresses.select(
        "address", "no_incoming_txs", "no_outgoing_txs", F.col("total_received.satoshi").alias("total_received_satoshi")
    )
    ledger = totals.select(
        "address",
        F.col("no_incoming_txs").alias("ledger_in"),
        F.col("no_outgoing_txs").alias("ledger_out"),
        F.col("received").alias("ledger_received"),
    )
    joined = stored.join(ledger, "address", "full")
    differs = (
        ~F.col("no_incoming_txs").cast("bigint").eqNullSafe(F.col("ledger_in"))
        | ~F.col("no_outgoing_txs").cast("bigint").eqNullSafe(F.col("ledger_out"))
        | ~F.col("total_received_satoshi").eqNullSafe(F.col("ledger_received"))
    )
    return joined.where(differs).select(
        "address",
        "no_incoming_txs",
        "ledger_in",
        "no_outgoing_txs",
        "ledger_out",
        "total_received_satoshi",
        "ledger_received",
    )


def cluster_size_reconciliation(clusters: DataFrame, address_clusters: DataFrame) -> DataFrame:
    """Each cluster's stored address count next to its rows in the address-to-cluster map."""
    mapped = address_clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("mapped"))
    stored = clusters.select("cluster", F.col("no_addresses").alias("stored"))
    joined = stored.join(mapped, "cluster", "full")
    mapped_col = F.coalesce("mapped", F.lit(0)).cast("bigint")
    return joined.select(
        "cluster", "stored", mapped_col.alias("mapped"), (mapped_col - F.col("stored").cast("bigint")).alias("diff")
    )


def activity_by_month(txs: DataFrame) -> DataFrame:
    """Per UTC month: transactions, input and output legs, output satoshi, highest height.

    Leg counts and sums are computed per row with array functions, so the
    legs are never unnested.
    """
    valued = F.filter(F.coalesce("outputs", _empty_legs()), lambda leg: leg["value"].isNotNull())
    per_tx = txs.select(
        utc_month("timestamp").alias("month"),
        "height",
        F.size(F.coalesce("inputs", _empty_legs())).alias("n_in"),
        F.size(F.coalesce("outputs", _empty_legs())).alias("n_out"),
        F.size(valued).alias("n_valued"),
        F.aggregate(valued, F.lit(0).cast("bigint"), lambda acc, leg: acc + leg["value"]).alias("out_sat"),
    )
    return per_tx.groupBy("month").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("n_in").cast("bigint").alias("inputs"),
        F.sum("n_out").cast("bigint").alias("outputs"),
        F.sum(F.when(F.col("n_valued") > 0, F.col("out_sat"))).cast("bigint").alias("output_satoshi"),
        F.max("height").alias("max_height"),
    )


def key_audit(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Keys held by more than one row, per table, with copies and distinct versions.

    Only the key columns are shuffled to find repeated keys; the full rows
    are then fetched for those keys alone (a broadcast semi join when they
    are few) and compared.  ``versions`` counts distinct full rows, NULLs
    equal.  ``tables`` maps a table name to (frame, key columns).
    """
    parts = []
    for name, (df, keys) in tables.items():
        repeated = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))
        rows = df.join(repeated.select(*keys), list(keys), "left_semi")
        versions = rows.groupBy(*keys).agg(F.count_distinct(F.struct(*df.columns)).alias("versions"))
        per_key = repeated.join(versions, list(keys))
        parts.append(
            per_key.select(
                F.lit(name).alias("table"),
                _key_text(df, keys).alias("key_text"),
                F.col("copies").cast("bigint"),
                F.col("versions").cast("bigint"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _key_text(df: DataFrame, keys: Sequence[str]) -> Column:
    types = dict(df.dtypes)
    rendered = [hash_hex(k) if types[k] == "binary" else F.col(k).cast("string") for k in keys]
    return rendered[0] if len(rendered) == 1 else F.concat_ws("|", *rendered)


def dangling_references(
    address_refs: Mapping[tuple[str, ...], DataFrame],
    cluster_refs: Mapping[tuple[str, ...], DataFrame],
    addresses: DataFrame,
    clusters: DataFrame,
) -> DataFrame:
    """Per reference kind: references, those with no entity row, and distinct missing values.

    Each frame has columns ``reference`` and ``value`` for the kinds of its key, so that a table with
    several references is scanned once.
    References are first counted per distinct value (hot addresses collapse
    map-side), then matched once against the entity keys.  Every kind gets a
    row, with zeros when it has no references.
    """

    def audit(refs: Mapping[tuple[str, ...], DataFrame], entity_keys: DataFrame) -> DataFrame:
        stacked = reduce(DataFrame.unionByName, [frame.select("reference", "value") for frame in refs.values()])
        counted = stacked.where(F.col("value").isNotNull()).groupBy("reference", "value").agg(F.count(F.lit(1)).alias("n"))
        keys = entity_keys.select(F.col(entity_keys.columns[0]).alias("value")).distinct()
        found = keys.withColumn("found", F.lit(True))
        matched = counted.join(found, "value", "left")
        missing = F.col("found").isNull()
        return matched.groupBy("reference").agg(
            F.sum("n").cast("bigint").alias("references"),
            F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("bigint").alias("missing"),
            F.count_if(missing).cast("bigint").alias("distinct_missing"),
        )

    counted = audit(address_refs, addresses.select("address")).unionByName(
        audit(cluster_refs, clusters.select("cluster"))
    )
    kinds = addresses.sparkSession.createDataFrame(
        [(kind,) for kinds in [*address_refs, *cluster_refs] for kind in kinds], "reference string"
    )
    every = kinds.join(counted, "reference", "left")
    return every.select(
        "reference",
        *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("references", "missing", "distinct_missing")),
    )


def cluster_relations_rollup(address_relations: DataFrame, address_clusters: DataFrame) -> DataFrame:
    """Address edges rolled up to cluster pairs; edges with an unclustered end drop."""
    src = address_clusters.select(F.col("address").alias("src_address"), F.col("cluster").alias("src_cluster"))
    dst = address_clusters.select(F.col("address").alias("dst_address"), F.col("cluster").alias("dst_cluster"))
    edges = address_relations.select(
        "src_address",
        "dst_address",
        "no_transactions",
        F.col("estimated_value.satoshi").alias("satoshi"),
        F.col("estimated_value.usd").alias("usd"),
    )
    joined = edges.join(src, "src_address").join(dst, "dst_address")
    return joined.groupBy("src_cluster", "dst_cluster").agg(
        F.count(F.lit(1)).alias("edges"),
        F.sum("no_transactions").cast("bigint").alias("no_transactions"),
        F.sum("satoshi").cast("bigint").alias("satoshi"),
        F.sum("usd").alias("usd"),
    )


def derive_address_relations(txs: DataFrame) -> DataFrame:
    """Directed address-to-address payment edges estimated from the legs.

    Per (src, dst): ``no_transactions`` distinct transactions and the estimated satoshi; see ``payment_estimates``.
    """
    return payment_estimates(txs).select("src_address", "dst_address", "no_transactions", F.round("estimate").cast("bigint").alias("estimated_satoshi"))


def payment_estimates(txs: DataFrame) -> DataFrame:
    """What each address paid each other one: src_address, dst_address, no_transactions, estimate (not rounded).

    Per transaction, each input address is taken to have paid each output
    address a share of that output in proportion to its part of the total
    input value (all equally when the input values are unknown).  Legs are
    first summed per address on each side; coinbase outputs have no payer and
    NULL addresses are skipped.

    A transaction's payers and payees are unnested one after the other from
    its own row, so no leg is shuffled to meet the other side and no row holds
    all pairs; the edges are summed over transactions with a map-side partial
    aggregation.
    """

    def per_address(side: str) -> Column:
        legs = F.filter(F.coalesce(F.col(side), _empty_legs()), lambda leg: leg["address"].isNotNull())
        return F.transform(
            F.array_distinct(F.transform(legs, lambda leg: leg["address"])),
            lambda a: F.struct(
                a.alias("address"),
                F.aggregate(
                    F.filter(legs, lambda leg: leg["address"] == a),
                    F.lit(0).cast("bigint"),
                    lambda acc, leg: acc + F.coalesce(leg["value"], F.lit(0).cast("bigint")),
                ).alias("value"),
            ),
        )

    sides = txs.select(per_address("inputs").alias("ins"), per_address("outputs").alias("outs"))
    totals = sides.select(
        "ins",
        "outs",
        F.aggregate("ins", F.lit(0).cast("bigint"), lambda acc, i: acc + i["value"]).alias("in_total"),
        F.size("ins").alias("n_in"),
    )

    payer, payee = F.col("payer"), F.col("payee")
    share = F.when(F.col("in_total") > 0, payer["value"].cast("double") / F.col("in_total")).otherwise(F.lit(1.0) / F.col("n_in"))
    pairs = totals.select("*", F.explode("ins").alias("payer")).select("in_total", "n_in", "payer", F.explode("outs").alias("payee"))
    edges = pairs.select(
        payer["address"].alias("src_address"), payee["address"].alias("dst_address"), (payee["value"].cast("double") * share).alias("value")
    )
    return edges.groupBy("src_address", "dst_address").agg(
        F.count(F.lit(1)).alias("no_transactions"),
        F.sum("value").alias("estimate"),
    )
