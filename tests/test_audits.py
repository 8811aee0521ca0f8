"""Audits report every kind they check, with zeros where nothing refers."""

from __future__ import annotations

from ledgertrace.operators import ledger


def test_every_reference_kind_gets_a_row(spark):
    addresses = spark.createDataFrame([("a",), ("b",)], "address string")
    clusters = spark.createDataFrame([(1,)], "cluster bigint")
    both = [("seen", "a"), ("seen", "a"), ("seen", "x"), ("seen", "x"), ("seen", "y"), ("seen", None), ("only_null", None)]
    address_refs = {
        ("seen", "only_null"): spark.createDataFrame(both, "reference string, value string"),
        ("empty",): spark.createDataFrame([], "reference string, value string"),
    }
    cluster_refs = {("cluster_ref",): spark.createDataFrame([("cluster_ref", v) for v in (1, 2, None)], "reference string, value bigint")}
    got = {r["reference"]: tuple(r)[1:] for r in ledger.dangling_references(address_refs, cluster_refs, addresses, clusters).collect()}
    assert got == {"seen": (5, 3, 2), "empty": (0, 0, 0), "only_null": (0, 0, 0), "cluster_ref": (2, 1, 1)}
