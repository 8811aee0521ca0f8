"""Graph jobs against brute-force versions on small built graphs and ledgers."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest

from ledgertrace import schemas
from ledgertrace.operators import graph, ledger


def bfs_reach(starts, edges, k):
    """(group, node) -> fewest hops in 1..k, start nodes excluded."""
    out = {}
    adjacency = defaultdict(set)
    for s, d in edges:
        if s is not None and d is not None:
            adjacency[s].add(d)
    by_group = defaultdict(set)
    for g, n in starts:
        if n is not None:
            by_group[g].add(n)
    for g, nodes in by_group.items():
        seen = {n: 0 for n in nodes}
        queue = deque(nodes)
        while queue:
            n = queue.popleft()
            if seen[n] == k:
                continue
            for d in adjacency[n]:
                if d not in seen:
                    seen[d] = seen[n] + 1
                    queue.append(d)
        for n, h in seen.items():
            if h >= 1:
                out[(g, n)] = h
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reach_within_matches_bfs(spark, seed, broadcast_limit):
    rng = random.Random(seed)
    nodes = [f"n{i}" for i in range(40)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [("n1", "n1"), (None, "n2"), ("n3", None)]
    starts = [("F", rng.choice(nodes)) for _ in range(3)] + [("G", rng.choice(nodes)), ("G", None), ("H", "lonely")]
    e = spark.createDataFrame(edges, "src string, dst string")
    s = spark.createDataFrame(starts, "group string, node string")
    for k in (1, 3):
        got = graph.reach_within(s, e, k)
        assert {(r["group"], r["node"]): r["hop"] for r in got.collect()} == bfs_reach(starts, edges, k)


def test_reach_within_keeps_one_row_per_node_for_all_groups(spark, monkeypatch):
    stored = []
    keep = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df: stored.append(keep(df)) or stored[-1])
    starts = spark.createDataFrame([(f"F{i}", "hub") for i in range(30)], "group string, node string")
    edges = spark.createDataFrame([("hub", f"n{i}") for i in range(50)], "src string, dst string")
    assert graph.reach_within(starts, edges, 2).count() == 30 * 50
    assert max(frame.count() for frame in stored) == 50


def union_find_components(txs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, inputs in txs:
        addresses = [a for a, _ in (inputs or []) if a is not None]
        for a in addresses:
            parent.setdefault(a, a)
        for a in addresses[1:]:
            ra, rb = find(a), find(addresses[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    return {a: (min(g), len(g)) for g in groups.values() for a in g}


def test_co_spend_components_match_union_find(spark):
    rng = random.Random(5)
    addresses = [f"addr{i:03d}" for i in range(120)]
    txs = []
    for i in range(150):
        inputs = [(rng.choice(addresses), rng.randint(1, 9)) for _ in range(rng.choice([1, 1, 2, 3]))]
        txs.append((f"{i:04x}", inputs))
    chain = [f"chain{i:03d}" for i in range(30)]
    txs += [(f"c{i:03d}", [(chain[i + 1], 1), (chain[i], 1)]) for i in range(len(chain) - 1)]
    txs += [("e1", []), ("e2", None), ("e3", [(None, 4), ("solo", 2)]), ("0001", txs[1][1])]
    rows = [(bytes.fromhex(h.ljust(4, "0")[:4]) if all(c in "0123456789abcdef" for c in h) else h.encode(), 1, 1, ins, [])
            for h, ins in txs]
    df = spark.createDataFrame(rows, schemas.LEDGER_TXS)
    got = {r["address"]: (r["representative"], r["size"]) for r in graph.co_spend_components(df).collect()}
    assert got == union_find_components(txs)


def brute_force_relations(txs):
    sums = defaultdict(float)
    counts = defaultdict(int)
    for inputs, outputs in txs:
        ins = defaultdict(int)
        outs = defaultdict(int)
        for a, v in inputs or []:
            if a is not None:
                ins[a] += v or 0
        for a, v in outputs or []:
            if a is not None:
                outs[a] += v or 0
        total = sum(ins.values())
        for s, iv in ins.items():
            share = iv / total if total > 0 else 1 / len(ins)
            for d, ov in outs.items():
                sums[(s, d)] += ov * share
                counts[(s, d)] += 1
    return {k: (counts[k], round(v)) for k, v in sums.items()}


def test_derived_relations_match_brute_force(spark):
    txs = [
        ([("a", 30), ("b", 10)], [("c", 20), ("d", 20)]),
        ([("a", 5), ("a", 5)], [("c", 7), (None, 3)]),
        ([], [("a", 50)]),
        ([("e", None), ("f", None)], [("a", 8)]),
        (None, [("b", 1)]),
        ([("c", 1)], None),
    ]
    rows = [(bytes([i]), i, i, ins, outs) for i, (ins, outs) in enumerate(txs)]
    df = spark.createDataFrame(rows, schemas.LEDGER_TXS)
    got = {
        (r["src_address"], r["dst_address"]): (r["no_transactions"], r["estimated_satoshi"])
        for r in ledger.derive_address_relations(df).collect()
    }
    assert got == brute_force_relations(txs)
