"""Coin-by-coin tracing against plain queues and searches on small made-up ledgers."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest

from ledgertrace.operators import matching
from ledgertrace.operators.change import change_addresses, change_clusters
from ledgertrace.operators.ledger import replay_dedup
from ledgertrace.operators.matching import match_spends
from ledgertrace.operators.peeling import peeling_chains

LEGS = "array<struct<address:string,value:bigint>>"
TXS = f"tx_hash binary, height int, timestamp int, inputs {LEGS}, outputs {LEGS}"


def ledger(spark, rows):
    """Transactions (name, height, inputs, outputs); the name is the hash."""
    return spark.createDataFrame([(name.encode(), height, height, inputs, outputs) for name, height, inputs, outputs in rows], TXS)


def random_ledger(seed, count, addresses, heights):
    """Made-up transactions, with NULL sides, addresses and values among them."""
    rng = random.Random(seed)

    def legs():
        return [(rng.choice([None, *addresses]), rng.choice([None, 0, -1, 1, 2, 3, 5, 8, 400])) for _ in range(rng.randrange(4))]

    return [(f"t{i:04}", rng.randrange(heights), rng.choice([None, *[legs()] * 9]), rng.choice([None, *[legs()] * 9])) for i in range(count)]


@pytest.mark.parametrize("reverse", [False, True])
def test_versions_that_differ_are_picked_by_their_legs(spark, reverse):
    a, b = ("a", 1), ("b", 1)
    groups = {
        b"in": [([b, a], [a]), ([a, b], [b]), ([(None, 9), b], [b])],
        b"value": [([("a", 2)], [a]), ([("a", None)], [b]), ([a], [b])],
        b"out": [([a], [("b", 2)]), ([a], [("a", 9)]), ([a], [b])],
        b"null": [([a, b], None), (None, [b, b])],
        b"address": [([a], [("é", 1)]), ([a], [("z", 1)]), ([a], [("Z", 5)])],
    }
    rows = [(h, 5, 5, i, o) for h, versions in groups.items() for i, o in versions]
    got = replay_dedup(spark.createDataFrame(rows[::-1] if reverse else rows, TXS)).collect()
    legs = lambda x: x and [tuple(leg) for leg in x]
    assert {bytes(r.tx_hash): (legs(r.inputs), legs(r.outputs)) for r in got} == {h: v[0] for h, v in groups.items()}


def queued(rows):
    """Spends matched with receipts by a queue per address."""
    events = defaultdict(list)
    for name, height, inputs, outputs in rows:
        for spend, legs in ((0, outputs), (1, inputs)):
            for i, (address, value) in enumerate(legs or []):
                if address is not None and (value or 0) > 0:
                    events[address].append((height, spend, name, i, value))
    found = set()
    for address, own in events.items():
        left = deque()
        for _, spend, name, i, value in sorted(own):
            if not spend:
                left.append([name, i, value])
                continue
            while value and left:
                part = min(value, left[0][2])
                found.add((address, left[0][0], left[0][1], name, i, part))
                value -= part
                left[0][2] -= part
                if not left[0][2]:
                    left.popleft()
            if value:
                found.add((address, None, None, name, i, value))
        found |= {(address, name, i, None, None, rest) for name, i, rest in left}
    return found


@pytest.mark.parametrize(("span", "heights"), [(2000, 40), (3, 40), (1, 6)])
def test_spends_are_matched_as_by_a_queue(spark, span, heights, monkeypatch):
    monkeypatch.setattr(matching, "SPAN", span)
    rows = random_ledger(heights + span, 400, "abcde", heights)
    decoded = lambda h: h and bytes.fromhex(h).decode()
    got = [(r[0], decoded(r[1]), r[2], decoded(r[3]), r[4], r[5]) for r in match_spends(ledger(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == queued(rows)


def joined_one_by_one(rows, actors):
    """Clusters of addresses, with the joins by change made in order."""
    sides = {name: tuple({a for a, _ in legs or [] if a is not None} for legs in (inputs, outputs)) for name, _, inputs, outputs in rows}
    heights = {name: height for name, height, _, _ in rows}
    cluster = {a: {a} for both in sides.values() for side in both for a in side}

    def join(a, b):
        if cluster[a] is not cluster[b]:
            cluster[a] |= cluster[b]
            for member in cluster[b]:
                cluster[member] = cluster[a]

    for payers, _ in sides.values():
        for a in payers:
            join(min(payers), a)
    before = {a: min(c) for a, c in cluster.items()}
    changes = {}
    for name in sorted(heights, key=lambda n: (heights[n], n)):
        payers, payees = sides[name]
        earlier = set().union(*(a | b for n, (a, b) in sides.items() if n != name and heights[n] <= heights[name]))
        if payers and len(payees) > 1 and not payers & payees and len(payees - earlier) == 1:
            (changes[name],) = payees - earlier
            a, b = cluster[min(payers)], cluster[changes[name]]
            held = [{actor for x in c for actor in actors.get(x, ())} for c in (a, b)]
            if not (held[0] and held[1] and len(held[0] | held[1]) > 1):
                join(min(payers), changes[name])
    return changes, {(a, before[a], min(c), len(c)) for a, c in cluster.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_change_joins_clusters_as_one_by_one(spark, seed):
    rng = random.Random(seed)
    rows, known = [], ["a0"]
    for i in range(300):
        payees = [rng.choice(known) for _ in range(rng.randrange(3))]
        if rng.random() < 0.8:
            known.append(f"a{len(known)}")
            payees.append(known[-1])
        payers = rng.sample(known[-60:], min(len(known[-60:]), rng.choice([0, 1, 1, 1, 1, 2])))
        rows.append((f"t{rng.randrange(10**6):06}", i // 3, [(a, 1) for a in [*payers, None]], [(a, 1) for a in payees] or None))
    actors = {a: {rng.choice("XYZ") for _ in range(rng.choice([1, 1, 1, 2]))} for a in rng.sample(known, 25)}
    changes, expected = joined_one_by_one(rows, actors)
    txs = ledger(spark, rows)
    assert {bytes(r.tx_hash).decode(): r.change for r in change_addresses(txs).collect()} == changes and len(changes) > 50
    tagged = spark.createDataFrame([(a, x) for a, names in actors.items() for x in names], "address string, actor string")
    got = {tuple(r) for r in change_clusters(txs, tagged).collect()}
    assert got == expected
    assert {r[2] for r in got} < {r[1] for r in got}
    assert len({tuple(r) for r in change_clusters(txs, tagged.limit(0)).collect()}) == len(expected)


def test_peeling_chains_are_followed_to_their_ends(spark):
    def step(name, height, payer, rest, value):
        return (name, height, [(payer, value + 1)] * 2, [(f"out-{name}", 1), (rest, value)])

    rows = [step(f"a{i:03}", 5 + i // 4, f"x{i}", f"x{i + 1}", 900 - i) for i in range(300)]
    # A ring, a step back in time, a rest that is paid twice and one that is spent twice.
    rows += [step("r1", 1, "r1", "r2", 5), step("r2", 1, "r2", "r1", 5)]
    rows += [step("b1", 9, "b1", "b2", 5), step("b2", 8, "b2", "b3", 5), step("b3", 8, "b3", "b4", 5)]
    rows += [step("c1", 1, "c1", "c2", 5), step("c2", 2, "c2", "c3", 5), ("c3", 3, [], [("c2", 1)])]
    rows += [step("d1", 1, "d1", "d2", 5), step("d2", 2, "d2", "d3", 5), ("d3", 3, [("d2", 1), (None, 1)], None)]
    members = spark.createDataFrame([("x3", "B"), ("x3", "A"), ("x299", "B"), ("x300", "C"), (None, "D")], "address string, family string")
    got = {tuple(r) for r in peeling_chains(ledger(spark, rows), members).collect()}
    in_hex = lambda name: name.encode().hex()
    assert got == {(in_hex("a000"), in_hex("a299"), 300, 300, 601, "A|B"), (in_hex("b2"), in_hex("b3"), 2, 2, 5, "")}
