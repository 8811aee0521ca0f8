"""Dated trails, payment campaigns and address corrections against plain searches on made-up input."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from test_tracing import ledger, random_ledger

from ledgertrace.operators import trails
from ledgertrace.operators.campaigns import campaign_periods, steady_periods, typical_amounts
from ledgertrace.operators.corrections import has_right_checksum, propose_corrections
from ledgertrace.operators.trails import earliest_arrivals
from ledgertrace.session import materialize


def followed(rows, members, ends):
    """Arrivals found by following payments until nothing changes."""
    moving = lambda legs: {a for a, v in legs or [] if a is not None and (v or 0) > 0}
    payments = [(height, name, moving(i), moving(o)) for name, height, i, o in rows]
    found = {}
    for family in {f for f, _ in members}:
        own = {a for f, a in members if f == family}
        reached = dict.fromkeys(own, -1)
        changed = True
        while changed:
            changed = False
            for height, name, payers, payees in payments:
                if any(reached.get(a, math.inf) <= height and (a in own or a not in ends) for a in payers):
                    for a in payees - own:
                        if (height, name) < found.get((family, a), (math.inf, "")):
                            found[family, a] = (height, name)
                            reached[a] = height
                            changed = True
    return found


@pytest.mark.parametrize("apart", [8, 1])
def test_trails_are_the_earliest_and_never_go_back(spark, apart, monkeypatch):
    monkeypatch.setattr(trails, "ROUNDS_APART", apart)
    addresses = [f"a{i}" for i in range(60)]
    rows = random_ledger(apart, 600, addresses, 30)
    members = [("A", "a0"), ("A", "a1"), ("B", "a1"), ("B", "a2"), ("B", "a2"), ("C", "nowhere")]
    ends = {"a1", "a3", "a4", "a5"}
    own = spark.createDataFrame([*members, ("A", None)], "family string, address string")
    got = earliest_arrivals(own, ledger(spark, rows), spark.createDataFrame([(a,) for a in ends], "address string")).collect()
    expected = followed(rows, members, ends)
    assert len(expected) > 50 and len(got) == len(expected)
    assert {(r.family, r.address): (r.height, bytes(r.tx_hash).decode()) for r in got} == expected


def test_later_payments_change_no_earlier_arrival(spark):
    rows = [("t1", 5, [("a", 1)], [("b", 1)]), ("t0", 3, [("b", 1)], [("c", 1)]), ("t2", 5, [("b", 1)], [("d", 1)])]
    own, ends = spark.createDataFrame([("F", "a")], "family string, address string"), spark.createDataFrame([], "address string")
    for more in ([], [("t3", 9, [("d", 1)], [("b", 1), ("d", 1)])]):
        got = earliest_arrivals(own, ledger(spark, rows + more), ends).collect()
        assert {(r.address, r.height) for r in got} == {("b", 5), ("d", 5)}


def test_families_on_one_trail_are_followed_together(spark, monkeypatch):
    stored = []

    def counted(df):
        kept = materialize(df)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(trails, "materialize", counted)
    monkeypatch.setattr(trails, "SET_BITS", 40)
    rows = [(f"t{i}", i, [(f"a{i}", 1)], [(f"a{i + 1}", 1)]) for i in range(6)]
    ends = spark.createDataFrame([], "address string")
    about = spark.createDataFrame([("a3", "shop")], "address string, kind string")
    sizes = []
    for families in (1, 50):
        stored.clear()
        own = spark.createDataFrame([(f"F{i}", "a0") for i in range(families)], "family string, address string")
        got = earliest_arrivals(own, ledger(spark, rows), ends, about).collect()
        expected = {(f"F{i}", f"a{n + 1}", n, "shop" if n == 2 else None) for i in range(families) for n in range(6)}
        assert len(got) == len(expected) and {(r.family, r.address, r.height, r.kind) for r in got} == expected
        sizes.append(sum(stored) - families)
    assert sizes[1] <= 2 * sizes[0]


def test_periods_have_the_lowest_cost():
    rng = random.Random(4)
    for _ in range(60):
        counts = [rng.choice([0, 0, 1, 2, 9]) for _ in range(rng.randrange(1, 10))]
        days = len(counts)

        def cost(starts):
            total = 0.0
            for a, b in zip(starts, [*starts[1:], days], strict=True):
                events = sum(counts[a:b])
                total += 3 * math.log(days) + (2 * events * math.log((b - a) / events) if events else 0)
            return round(total, 7)

        divisions = [[0, *more] for n in range(days) for more in combinations(range(1, days), n)]
        assert steady_periods(np.array(counts)) == min(divisions, key=lambda d: (cost(d), len(d), d))


def test_planted_campaigns_are_found_to_the_day(spark):
    day = 86_400
    rows = [("F", f"{d}-{i}".encode(), d * day + i) for d in range(100) for i in range(20 if 30 <= d < 50 else 1)]
    rows += [*rows[:5], ("G", b"x", 7 * day)]
    got = campaign_periods(spark.createDataFrame(rows, "family string, tx_hash binary, timestamp int")).orderBy("family", "from_day").collect()
    assert [(r.family, r.from_day.toordinal() - 719163, r.to_day.toordinal() - 719163, r.transactions, r.per_day) for r in got] == [
        ("F", 0, 29, 30, 1.0), ("F", 30, 49, 400, 20.0), ("F", 50, 99, 50, 1.0), ("G", 7, 7, 1, 1.0),
    ]


def test_amounts_are_rounded_and_counted_exactly(spark):
    values = [*[100] * 3, *[149] * 3, 150, 150, 151, 49, 0, -200, None, 900]
    got = typical_amounts(spark.createDataFrame([("F", v) for v in values], "family string, value long"), unit=100, least_share=0.2).collect()
    assert {tuple(r) for r in got} == {("F", 100, 6, 0.6, 100), ("F", 200, 3, 0.3, 150)}
    assert not typical_amounts(spark.createDataFrame([], "family string, value long")).collect()


def test_every_single_typing_error_finds_its_address(spark):
    rng = random.Random(5)
    letters = "abcdé1"
    known = {"".join(rng.choice(letters) for _ in range(n)) for n in [0, 1, 2, 3, *[8] * 30, *[9] * 30]} | {"bc1xyz"}
    typed = [None, "", " bc1XYZ\n", "BC1xyy", "nothing near", "nothing near", *known]
    for a in sorted(known):
        at = rng.randrange(len(a) + 1)
        typed += [a[:at] + a[at + 1 :], a[:at] + "c" + a[at:], a[:at] + "d" + a[at + 1 :]]

    def edits(a, b):
        if a == b:
            return 0
        (a, b), same = sorted((a, b), key=len), 0
        while same < len(a) and a[same] == b[same]:
            same += 1
        return 1 if a[same + 1 :] == b[same + 1 :] and len(a) == len(b) or a[same:] == b[same + 1 :] else None

    expected = set()
    for text in set(typed) - known - {None}:
        clean = text.strip()
        clean = clean.lower() if clean.lower().startswith("bc1") else clean
        near = {(text, a, edits(clean, a)) for a in known if edits(clean, a) is not None}
        expected |= near or {(text, None, None)}
    frame = lambda column, rows: spark.createDataFrame([(r,) for r in rows], f"{column} string")
    got = propose_corrections(frame("typed", typed), frame("address", known)).collect()
    assert len(got) == len(expected) and {(r.typed, r.address, r.edits) for r in got} == expected
    assert not any(r.valid for r in got)


def test_checksums(spark):
    # The first is the address of the first block; the second is an example of the standard for bech32 addresses.
    right = ["1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa", "bc1qw508d6qejxtdg4y5r3zarvary0c5xw7kv8f3t4"]
    assert all(map(has_right_checksum, right))
    assert not any(has_right_checksum(a[:12] + ("3" if a[12] != "3" else "4") + a[13:]) for a in right)
    got = propose_corrections(spark.createDataFrame([(a,) for a in right], "typed string"), spark.createDataFrame([], "address string")).collect()
    assert [r.valid for r in got] == [True, True]
