"""A hot address holding a third of all legs: exact results, and the hot partition is split."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgertrace import schemas
from ledgertrace.operators import flows
from ledgertrace.operators.joins import lookup_clusters

FORCE_SKEW_SPLIT = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in FORCE_SKEW_SPLIT}
    for k, v in FORCE_SKEW_SPLIT.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def hot_ledger(spark, n=30_000):
    """Made-up ledger: about a third of all output legs pay one address."""
    rng = random.Random(1)
    rows = []
    for i in range(n):
        outs = [("hot" if rng.random() < 0.34 else f"a{rng.randint(0, 5000)}", rng.randint(1, 100)) for _ in range(2)]
        rows.append((i.to_bytes(4, "big"), i, i, [], outs))
    return rows, spark.createDataFrame(rows, schemas.LEDGER_TXS)


def final_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payments_to_a_hot_address_split_and_stay_exact(spark, skew_settings):
    rows, txs = hot_ledger(spark)
    watched = {"hot"} | {f"a{i}" for i in range(0, 5000, 3)}
    members = spark.createDataFrame([(a, "F", 1) for a in sorted(watched)], schemas.MEMBERS)
    df = flows.incoming_payments(members, txs)
    got = Counter((r["address"], r["value_satoshi"]) for r in df.collect())
    assert got == Counter((a, v) for r in rows for a, v in r[4] if a in watched)
    assert "skew=true" in final_plan(df)


def test_cluster_lookup_of_a_hot_address_split_and_stay_exact(spark, skew_settings):
    rows, txs = hot_ledger(spark)
    legs = txs.selectExpr("inline(outputs)")
    clusters = spark.createDataFrame([("hot", 0)] + [(f"a{i}", i % 7) for i in range(0, 5000, 2)], schemas.ADDRESS_CLUSTERS)
    df = lookup_clusters(legs, "address", clusters, "cluster")
    mapping = {"hot": 0, **{f"a{i}": i % 7 for i in range(0, 5000, 2)}}
    got = Counter((r["address"], r["cluster"]) for r in df.collect())
    assert got == Counter((a, mapping.get(a)) for r in rows for a, _ in r[4])
    assert "skew=true" in final_plan(df)
