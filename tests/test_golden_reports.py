"""Reports on the hand-written ledger equal the rows worked out by hand."""

from __future__ import annotations

from collections import Counter

import pytest
from hand_ledger import TRUSTED, write_hand_ledger

from ledgertrace import schemas
from ledgertrace.plans.extraction import Extraction
from ledgertrace.sources.ledger import Ledger

G1 = (1, 1, "Market", "shop")
G2 = (2, 0, "", "")
G3 = (3, 3, "Dice|Exch", "exchange|gambling")

BOTH = ("Alpha", "Beta")

EXPECTED = {
    "expanded_addresses_stats": [
        *[("a1", f, 1, 1, 1, 1000, 2000, 100, 50.0) for f in BOTH],
        *[("a3", f, 1, 1, 0, 2000, 2000, 30, 15.0) for f in BOTH],
        ("s1", "Alpha", None, 1, 1, 3000, 4000, 40, 20.0),
    ],
    "expanded_txs_incoming": [
        *[("a1", "00ab", 1000, 50, f, 1) for f in BOTH for _ in range(2)],
        *[("a3", "0c02", 2000, 30, f, 1) for f in BOTH],
        ("s1", "ff03", 3000, 40, "Alpha", None),
    ],
    "expanded_txs_outgoing": [
        *[("a1", "0c02", 2000, 50, f, 1) for f in BOTH for _ in range(2)],
        ("s1", "0d04", 4000, None, "Alpha", None),
    ],
    "expanded_rel_outgoing": [
        *[("a3", "a1", f, 1, 15.0, 30, 1, 1) for f in BOTH],
        *[("b1", "a1", f, 1, 35.0, 70, 1, 2) for f in BOTH],
    ],
    "expanded_rel_outgoing_cluster_tags": [G1, G2],
    "expanded_addresses_cluster_tags": [G1],
    "expanded_addresses_cluster_stats": [(1, 3, 2, 1, 1000, 2000, 130, 65.0)],
    "collector_addresses_w_cluster": [("b1", "Unknown", 2), ("s1", "Alpha", None), ("ghost", None, None)],
    "collector_addresses_stats": [
        ("b1", "Unknown", 2, 1, 1, 2000, 3000, 70, 35.0),
        ("s1", "Alpha", None, 1, 1, 3000, 4000, 40, 20.0),
    ],
    "collector_cluster_tags": [G2],
    "collector_cluster_stats": [(2, 2, 1, 1, 2000, 3000, 70, 35.0)],
    "collector_rel_outgoing": [("s1", "b1", "Unknown", 2, 20.0, 40, 1, None), ("e1", "b1", "Unknown", 2, 15.0, 30, 1, 3)],
    "collector_rel_outgoing_cluster_tags": [G3],
    "blockchain_stats": [(15, 4, 4, 3, 5, 2)],
}

REPORT_SCHEMA = {
    "expanded_addresses_stats": schemas.ADDRESS_STATS,
    "expanded_txs_incoming": schemas.PAYMENTS,
    "expanded_txs_outgoing": schemas.PAYMENTS,
    "expanded_rel_outgoing": schemas.RELATIONS,
    "collector_addresses_w_cluster": schemas.MEMBERS,
    "collector_addresses_stats": schemas.ADDRESS_STATS,
    "collector_rel_outgoing": schemas.RELATIONS,
    "expanded_addresses_cluster_stats": schemas.CLUSTER_STATS,
    "collector_cluster_stats": schemas.CLUSTER_STATS,
    "blockchain_stats": schemas.LEDGER_SUMMARY,
}


@pytest.fixture(scope="module")
def hand_root(spark, tmp_path_factory):
    return write_hand_ledger(spark, str(tmp_path_factory.mktemp("hand-ledger")))


def extraction(spark, root):
    return Extraction(Ledger(spark, root), trusted_sources=TRUSTED)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_rows(spark, hand_root, name, broadcast_limit):
    df = extraction(spark, hand_root).report(name)
    assert Counter(tuple(r) for r in df.collect()) == Counter(EXPECTED[name])
    if name in REPORT_SCHEMA:
        assert [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in REPORT_SCHEMA[name].fields
        ]
    else:
        assert df.columns == schemas.CLUSTER_TAGS.fieldNames()


def test_expansion_and_cluster_tags(spark, hand_root):
    ex = extraction(spark, hand_root)
    members = Counter(tuple(r) for r in ex.members.collect())
    assert members == Counter(
        [(a, f, 1) for a in ("a1", "a2", "a3") for f in BOTH] + [("s1", "Alpha", None), ("ghost", "Gamma", None)]
    )
    assert Counter(tuple(r) for r in ex.tags_by_cluster.collect()) == Counter([G1, G2, G3])


def test_family_totals_count_shared_clusters_for_both_families(spark, hand_root):
    from ledgertrace.operators import family

    ex = extraction(spark, hand_root)
    inflow = {r["family"]: tuple(r)[1:] for r in family.payment_totals(ex.report("expanded_txs_incoming")).collect()}
    assert inflow == {"Alpha": (4, 3, 3, 170, 1000, 3000), "Beta": (3, 2, 2, 130, 1000, 2000)}
    outflow = {r["family"]: tuple(r)[1:] for r in family.payment_totals(ex.report("expanded_txs_outgoing")).collect()}
    assert outflow == {"Alpha": (3, 2, 2, 100, 2000, 4000), "Beta": (2, 1, 1, 100, 2000, 2000)}
