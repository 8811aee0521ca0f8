"""A tiny hand-written ledger whose report rows are worked out by hand.

All addresses, families, tags and amounts are made up for the tests.  Each
row hits a rule: repeated seeds, two families in one cluster, an
unclustered seed, a seed never seen on the ledger, placeholder and NULL
families, repeated and NULL legs, an edge into a member, tags on an
unclustered address, a cluster whose tags are all NULL and an untrusted or
NULL tag source.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgertrace import schemas

# The two sources this ledger's tags treat as curated.
TRUSTED = ("curated-one.example", "curated-two.example")

HASHES = {"t1": bytes.fromhex("00ab"), "t2": bytes.fromhex("0c02"), "t3": bytes.fromhex("ff03"), "t4": bytes.fromhex("0d04")}
HEIGHTS = {"t1": 10, "t2": 11, "t3": 14, "t4": 15}
TIMES = {"t1": 1000, "t2": 2000, "t3": 3000, "t4": 4000}


def ref(tx: str) -> tuple:
    return (HASHES[tx], HEIGHTS[tx], TIMES[tx])


def money(n: int) -> tuple:
    return (n, n / 4, n / 2)


def write_hand_ledger(spark: SparkSession, root: str) -> str:
    tables = {
        "seed_addresses": [
            ("a1", "Alpha", None),
            ("a1", "Alpha", "repeated"),
            ("a2", "Beta", None),
            ("s1", "Alpha", None),
            ("ghost", "Gamma", None),
            ("b1", "Unknown", None),
            ("b2", "Ransomware", None),
            ("e1", None, None),
        ],
        "collector_addresses": [("b1", "Unknown", None), ("s1", "Alpha", None), ("ghost", None, None)],
        "address_clusters": [("a1", 1), ("a2", 1), ("a3", 1), ("b1", 2), ("b2", 2), ("e1", 3), ("e2", 3)],
        "ledger_txs": [
            (HASHES["t1"], 10, 1000, [], [("a1", 50), ("a1", 50), (None, 7)]),
            (HASHES["t2"], 11, 2000, [("a1", 50), ("a1", 50)], [("a3", 30), ("b1", 70)]),
            (HASHES["t3"], 14, 3000, [("b1", 70)], [("s1", 40), ("e1", 30)]),
            (HASHES["t4"], 15, 4000, [("s1", None)], None),
        ],
        "addresses": [
            ("a1", 1, 1, ref("t1"), ref("t2"), money(100), money(100)),
            ("a3", 1, 0, ref("t2"), ref("t2"), money(30), money(0)),
            ("b1", 1, 1, ref("t2"), ref("t3"), money(70), money(70)),
            ("s1", 1, 1, ref("t3"), ref("t4"), money(40), money(0)),
        ],
        "clusters": [
            (1, 3, 2, 1, ref("t1"), ref("t2"), money(130), money(100)),
            (2, 2, 1, 1, ref("t2"), ref("t3"), money(70), money(70)),
            (3, 2, 1, 0, ref("t3"), ref("t3"), money(30), money(0)),
        ],
        "address_relations": [
            ("a1", "a3", 1, money(30)),
            ("a1", "b1", 1, money(70)),
            ("b1", "s1", 1, money(40)),
            ("b1", "e1", 1, money(30)),
            ("b2", "a1", 2, money(8)),
        ],
        "cluster_relations": [(1, 2, 1), (2, 3, 1)],
        "tags": [
            ("a1", "Market", None, None, "shop", "curated-one.example", None, None),
            ("e1", "Exch", None, None, "exchange", "curated-one.example", None, None),
            ("e2", "Exch", None, None, "exchange", "curated-two.example", None, None),
            ("e2", "Dice", None, None, "gambling", "curated-two.example", None, None),
            ("e1", "Rumour", None, None, "mixer", "forum", None, None),
            ("b2", None, None, None, None, "curated-two.example", None, None),
            ("s1", "Solo", None, None, "shop", "curated-two.example", None, None),
            ("a3", "Lost", None, None, "shop", None, None, None),
        ],
    }
    declared = {**schemas.LEDGER_TABLES, **schemas.WATCHLIST_TABLES}
    for name, rows in tables.items():
        spark.createDataFrame(rows, declared[name]).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
