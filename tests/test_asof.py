"""The bucketed as-of lookup equals a brute-force search, across bucket sizes."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgertrace.operators.asof import first_at_or_after


@pytest.mark.parametrize("bucket_seconds", [1, 7, 100, 10_000])
def test_first_event_at_or_after(spark, bucket_seconds):
    rng = random.Random(bucket_seconds)
    keys = ["hot"] * 6 + ["k1", "k2", None]
    rows = [(rng.choice(keys), rng.randint(0, 300), i) for i in range(200)]
    rows += rows[:5]
    events = [(rng.choice(keys), rng.randint(0, 300)) for _ in range(150)] + [("k1", None), (None, 5)]

    def brute(key, t):
        later = [e for k, e in events if k is not None and e is not None and k == key and e >= t]
        return min(later) if later else None

    left = spark.createDataFrame(rows, "key string, t int, payload int")
    right = spark.createDataFrame(events, "key string, t int")
    got = first_at_or_after(left, right, "key", "t", "next_t", bucket_seconds)
    assert got.columns == ["key", "t", "payload", "next_t"]
    assert Counter(tuple(r) for r in got.collect()) == Counter((k, t, p, brute(k, t)) for k, t, p in rows)
