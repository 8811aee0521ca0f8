"""Neighbour search, hard negatives and vector codes against plain versions over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgertrace.llm import permutation_search, vector_blocks
from ledgertrace.llm.hard_negatives import bit_planes, inner_products, mine_hard_negatives, subset_sums
from ledgertrace.llm.permutation_search import nearest_vectors
from ledgertrace.llm.vector_codes import PartState, encode_vectors, squared_distances

# Extra columns are named like those that the operators make.
VECTORS = "vec_id long, embedding array<double>, label int, block string, part string, score string, codes string"
ODD = [None, [], [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0] * 3]


def clustered(seed, count=600, size=16):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((20, size))[rng.integers(0, 20, count)] + 0.4 * rng.standard_normal((count, size))
    x[10] = x[11] = x[12]
    return x


def table(spark, x, labels):
    """The vectors with odd rows, repeated rows and a null id among them."""
    rows = [(i, [float(v) for v in e], int(k)) for i, (e, k) in enumerate(zip(x, labels, strict=True))]
    rows += [(len(x) + i, e, 0) for i, e in enumerate(ODD)] + [rows[20], rows[0], (None, rows[1][1], 1)]
    return spark.createDataFrame([(*r, "b", "p", "s", None) for r in rows], VECTORS)


def test_neighbours_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "LEAST_BLOCKS", 2)
    monkeypatch.setattr(permutation_search, "LEAST_STEP", 20)
    x = clustered(1, 3000)
    x[200:1200] = x[200] + 1e-3 * np.random.default_rng(2).standard_normal((1000, 16))
    x[7] = 0
    x[30:60] *= 3
    got = {}
    for r in nearest_vectors(table(spark, x, np.zeros(3000)), F.col("vec_id") % 20 == 0, 10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        scores = x @ x[q]
        scores[[q, 7]] = -np.inf
        assert [r for r, _, _ in sorted(found)] == list(range(1, 11))
        assert all(s == pytest.approx(scores[i]) for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert hits / (10 * len(got)) >= 0.9


def test_few_vectors_have_all_others_as_neighbours(spark):
    few = spark.createDataFrame([*enumerate([[1.0, 0.0], [1.0, 0.0], [2.0, 1.0], [1.0, 0.0]])], "vec_id long, embedding array<double>")
    found = nearest_vectors(few, F.col("vec_id") <= 1).orderBy("query_id", "rank")
    assert [tuple(r) for r in found.collect()] == [(0, 1, 2, 2.0), (0, 2, 1, 1.0), (0, 3, 3, 1.0), (1, 1, 2, 2.0), (1, 2, 0, 1.0), (1, 3, 3, 1.0)]


def test_looked_up_products_are_exact():
    rng = np.random.default_rng(3)
    for size in (1, 8, 13, 64):
        x, a = rng.integers(-700, 700, (50, size)), rng.integers(-700, 700, (7, size))
        assert (inner_products(bit_planes(x), subset_sums(a)) == x @ a.T).all()
    assert (inner_products(bit_planes(np.zeros((3, 4), int)), subset_sums(a[:, :4])) == 0).all()


def test_hard_negatives_match_all_pairs(spark):
    x = clustered(4)
    labels = np.arange(600) % 3
    df = table(spark, x, labels).withColumn("label", F.when(F.col("vec_id") == 33, None).otherwise(F.col("label")))
    got = {tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()}
    numbers, ids = np.floor(256 * x).astype(np.int64), np.arange(600)
    expected = set()
    for a in range(0, 600, 10):
        scores = numbers @ numbers[a]
        order = np.lexsort((ids, -scores))
        order = order[order != 33]
        other = order[labels[order] != labels[a]]
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = other[(30 * scores[p] <= 100 * scores[other]) & (100 * scores[other] <= 90 * scores[p])][:10]
            expected |= {(a, int(p), k, int(n), int(scores[p]), int(scores[n])) for k, n in enumerate(fits, 1)}
    assert got == expected and len(got) > 1000


def plain_codes(numbers, parts, entries, rounds):
    """Entry and squared distance of each part, with all distances computed in every round."""
    pieces = np.split(numbers, parts, axis=1)
    books = [p[:entries].copy() for p in pieces]
    for last in [False] * rounds + [True]:
        distances = [((p[:, None] - b[None]) ** 2).sum(2) for p, b in zip(pieces, books, strict=True)]
        codes = [d.argmin(1) for d in distances]
        if last:
            return np.stack(codes, 1), np.stack([d.min(1) for d in distances], 1), books
        for p, b, c in zip(pieces, books, codes, strict=True):
            for entry in np.unique(c):
                b[entry] = p[c == entry].sum(0) // (c == entry).sum()


@pytest.mark.parametrize(("entries", "rounds"), [(60, 6), (7, 3), (256, 1)])
def test_codes_match_full_searches(spark, entries, rounds):
    x = clustered(5)
    codes, books = encode_vectors(table(spark, x, np.arange(600) % 4), 4, entries, rounds)
    got = {r.vec_id: (r.codes, r.errors, r.error) for r in codes.collect()}
    expected, errors, plain_books = plain_codes(np.floor(1024 * x).astype(np.int64), 4, entries, rounds)
    assert all((a == b).all() for a, b in zip(books, plain_books, strict=True))
    assert got == {i: (c, e, sum(e)) for i, (c, e) in enumerate(zip(expected.tolist(), errors.tolist(), strict=True))}


def test_bounds_stay_true_while_entries_move():
    rng = np.random.default_rng(6)
    x, book = rng.integers(-50, 50, (400, 3)), rng.integers(-50, 50, (40, 3))
    state = PartState.unknown(400, 12)
    moved, looked_at = np.zeros(40, np.int64), []
    for kept in (12, 9, 9, 5, 3, 3, 3):
        state.assign(x, book, moved)
        distances = squared_distances(x, book)
        assert (state.code == distances.argmin(1)).all() and (state.error == distances.min(1)).all()
        assert (state.low**2 <= np.take_along_axis(distances, state.near, 1)).all()
        outside = np.ones(distances.shape, bool)
        np.put_along_axis(outside, state.near, False, 1)
        outside[np.arange(400), state.code] = False
        assert (np.where(outside, distances, 1 << 40).min(1) >= state.outer**2).all()
        looked_at.append(state.needed.mean())
        state.shorten(kept)
        step = rng.integers(-2, 3, book.shape)
        book, moved = book + step, np.ceil(np.sqrt((step**2).sum(1))).astype(np.int64)
    assert 0 < max(looked_at) < 12


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], VECTORS)
    for df in (empty, spark.createDataFrame([(1, None, 1, "", "", "", "")], VECTORS)):
        assert nearest_vectors(df, F.lit(True)).count() == 0
        assert mine_hard_negatives(df, F.lit(True)).count() == 0
        codes, books = encode_vectors(df)
        assert (codes.count(), books) == (0, [])
