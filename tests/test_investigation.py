"""Actor names, money destinations, tag histories over long times and release comparison on small rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ledgertrace.operators.actors import actor_name, tag_history
from ledgertrace.operators import income
from ledgertrace.operators.income import money_destinations
from ledgertrace.plans.job import extraction_job
from ledgertrace.schemas import MEMBERS
from ledgertrace.session import materialize


def test_spellings_of_an_actor_share_a_name():
    assert {actor_name(t) for t in ("Café  Coin", " CAFÉ COIN", "cafe\tcoin ")} == {"cafe coin"}
    assert actor_name(" ́ ") == ""


EDGES = [
    ("seed", "mate", 30), ("seed", "shop", 10), ("seed", "seed", 99), ("seed", "idle", 0), ("mate", "pot", 5), ("mate", "seed", 5),
    ("pot", "shop", 1), ("pot", "far", 3), ("far", "pot", 1), ("shop", "pot", 7), ("seed", "other", None), ("mate", "hoard", 10),
]


def split_by_hand(starts, k):
    """Money by (state, cluster) of one family; "shop" is an actor of cluster 7, "mate" a tagged address of the family."""
    edges = defaultdict(list)
    for src, dst, value in EDGES:
        if src != dst and value:
            edges[src].append((dst, value))
    at, actor = dict(starts), {"shop": 7, "mate": 8}
    stops = lambda a: (a in actor and a not in starts) or not edges[a]
    for _ in range(k):
        after = defaultdict(float)
        for a, amount in at.items():
            for dst, value in [(a, 1)] if stops(a) else edges[a]:
                after[dst] += amount * value / (1 if stops(a) else sum(v for _, v in edges[a]))
        at = after
    out = defaultdict(float)
    for a, amount in at.items():
        tagged = a in actor and a not in starts
        out[("actor", actor[a]) if tagged else ("moving" if edges[a] else "unspent", None)] += amount
    return {key: amount for key, amount in out.items() if amount > 0}


@pytest.mark.parametrize("k", [0, 1, 2, 5])
def test_money_is_split_along_edges_and_none_is_lost(spark, k):
    starts = {"seed": 1000, "mate": 0, "hoard": 40}
    rows = spark.createDataFrame([("f", a, s) for a, s in starts.items()] + [("f", "gone", None), ("f", None, 5)], "family string, address string, satoshi long")
    edges = spark.createDataFrame([(s, d, (v,)) for s, d, v in EDGES], "src_address string, dst_address string, estimated_value struct<satoshi: long>")
    actors = spark.createDataFrame([("shop", 7), ("mate", 8)], "address string, cluster long")
    found = {(r.state, r.cluster): r.satoshi for r in money_destinations(rows, edges, actors, k).collect()}
    assert found == pytest.approx(split_by_hand(starts, k))
    assert sum(found.values()) == pytest.approx(1040)


def test_each_payment_of_money_stores_one_frame(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(income, "materialize", lambda df: stored.append(df.columns) or materialize(df))
    rows = spark.createDataFrame([("f", "a0", 8)], "family string, address string, satoshi long")
    edges = spark.createDataFrame([(f"a{i}", f"a{i + 1}", (1,)) for i in range(9)], "src_address string, dst_address string, estimated_value struct<satoshi: long>")
    counts = []
    for k in (1, 4):
        stored.clear()
        assert [tuple(r) for r in money_destinations(rows, edges, spark.createDataFrame([], "address string, cluster long"), k).collect()] == [("f", "moving", None, 8.0)]
        counts.append(len(stored))
    assert counts[1] - counts[0] == 3


def test_tag_periods_run_on_over_years(spark):
    year = 31_536_000
    said = ["a", "a", "b", "b", "b", "a"]
    tags = [("x", None, i * year, tag, None) for i, tag in enumerate(said)] * 2 + [("x", None, None, "c", None), ("x", "s", 5, None, None)]
    rows = tag_history(spark.createDataFrame(tags, "address string, source string, timestamp int, tag string, actor_category string"))
    assert sorted(rows.where("source IS NULL").select("valid_from", "valid_to", "tags", "statements").collect()) == [
        (0, 2 * year, "a", 2), (2 * year, 5 * year, "b", 3), (5 * year, None, "a", 1),
    ]
    assert [tuple(r) for r in rows.where("source = 's'").collect()] == [("x", "s", 5, None, "", "", 1)]
