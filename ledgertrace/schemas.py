"""Declared schemas of the ledger tables, the watchlists and the reports.

The ledger tables are exports of a ledger store with precomputed ownership
clusters, lifetime figures and payment edges.  Every scan conforms what it
reads to these declarations (see :mod:`ledgertrace.sources.tables`), so a
missing column or a type that cannot be widened fails at analysis time
instead of silently producing NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Pointer to a transaction: hash, block height and block time (Unix seconds).
TXREF = T.StructType(
    [
        T.StructField("tx_hash", T.BinaryType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("timestamp", T.IntegerType()),
    ]
)

# An amount in satoshi with its fiat values at the time of the transaction.
MONEY = T.StructType(
    [
        T.StructField("satoshi", T.LongType()),
        T.StructField("eur", T.DoubleType()),
        T.StructField("usd", T.DoubleType()),
    ]
)

# One input or output of a transaction.
LEG = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


LEDGER_TXS = _struct(
    ("tx_hash", T.BinaryType()),
    ("height", T.IntegerType()),
    ("timestamp", T.IntegerType()),
    ("inputs", T.ArrayType(LEG)),
    ("outputs", T.ArrayType(LEG)),
)

ADDRESS_CLUSTERS = _struct(("address", T.StringType()), ("cluster", T.LongType()))

_LIFETIME = (
    ("no_incoming_txs", T.IntegerType()),
    ("no_outgoing_txs", T.IntegerType()),
    ("first_tx", TXREF),
    ("last_tx", TXREF),
    ("total_received", MONEY),
    ("total_spent", MONEY),
)

ADDRESSES = _struct(("address", T.StringType()), *_LIFETIME)

CLUSTERS = _struct(("cluster", T.LongType()), ("no_addresses", T.IntegerType()), *_LIFETIME)

ADDRESS_RELATIONS = _struct(
    ("src_address", T.StringType()),
    ("dst_address", T.StringType()),
    ("no_transactions", T.IntegerType()),
    ("estimated_value", MONEY),
)

CLUSTER_RELATIONS = _struct(
    ("src_cluster", T.LongType()),
    ("dst_cluster", T.LongType()),
    ("no_transactions", T.IntegerType()),
)

TAGS = _struct(
    ("address", T.StringType()),
    ("tag", T.StringType()),
    ("tag_uri", T.StringType()),
    ("description", T.StringType()),
    ("actor_category", T.StringType()),
    ("source", T.StringType()),
    ("source_uri", T.StringType()),
    ("timestamp", T.IntegerType()),
)

# A watchlist keeps only these two columns; any other column is ignored.
WATCHLIST = _struct(("address", T.StringType()), ("family", T.StringType()))

# The stored form of a watchlist, with its free-text note.
WATCHLIST_WITH_COMMENT = _struct(
    ("address", T.StringType()), ("family", T.StringType()), ("comment", T.StringType())
)

LEDGER_TABLES: dict[str, T.StructType] = {
    "ledger_txs": LEDGER_TXS,
    "address_clusters": ADDRESS_CLUSTERS,
    "addresses": ADDRESSES,
    "clusters": CLUSTERS,
    "address_relations": ADDRESS_RELATIONS,
    "cluster_relations": CLUSTER_RELATIONS,
    "tags": TAGS,
}

WATCHLIST_TABLES: dict[str, T.StructType] = {
    "seed_addresses": WATCHLIST_WITH_COMMENT,
    "collector_addresses": WATCHLIST_WITH_COMMENT,
}

# Report schemas, in the column order they are written.
MEMBERS = _struct(("address", T.StringType()), ("family", T.StringType()), ("cluster", T.LongType()))

ADDRESS_STATS = _struct(
    ("address", T.StringType()),
    ("family", T.StringType()),
    ("cluster", T.LongType()),
    ("no_incoming_txs", T.IntegerType()),
    ("no_outgoing_txs", T.IntegerType()),
    ("first_tx", T.IntegerType()),
    ("last_tx", T.IntegerType()),
    ("total_received_satoshi", T.LongType()),
    ("total_received_usd", T.DoubleType()),
)

CLUSTER_STATS = _struct(
    ("cluster", T.LongType()),
    ("no_addresses", T.IntegerType()),
    ("no_incoming_txs", T.IntegerType()),
    ("no_outgoing_txs", T.IntegerType()),
    ("first_tx", T.IntegerType()),
    ("last_tx", T.IntegerType()),
    ("total_received_satoshi", T.LongType()),
    ("total_received_usd", T.DoubleType()),
)

PAYMENTS = _struct(
    ("address", T.StringType()),
    ("tx_hash", T.StringType()),
    ("timestamp", T.IntegerType()),
    ("value_satoshi", T.LongType()),
    ("family", T.StringType()),
    ("cluster", T.LongType()),
)

RELATIONS = _struct(
    ("dst_address", T.StringType()),
    ("address", T.StringType()),
    ("family", T.StringType()),
    ("src_cluster", T.LongType()),
    ("estimated_value_usd", T.DoubleType()),
    ("estimated_value_satoshi", T.LongType()),
    ("no_transactions", T.IntegerType()),
    ("dst_cluster", T.LongType()),
)

CLUSTER_TAGS = _struct(
    ("cluster", T.LongType()),
    ("tag_count", T.LongType()),
    ("tags", T.StringType()),
    ("categories", T.StringType()),
)

LEDGER_SUMMARY = _struct(
    ("blocks", T.IntegerType()),
    ("transactions", T.LongType()),
    ("addresses", T.LongType()),
    ("clusters", T.LongType()),
    ("address_rel", T.LongType()),
    ("cluster_rel", T.LongType()),
)
