"""Short codes for vectors: each part of a vector is replaced by the nearest entry of that part's codebook.

Codebooks are fitted to all vectors by rounds of assignment and averaging in whole numbers.  Between rounds
each part of a vector keeps the entries that were closest to it, with a lower bound on the distance to each
in ascending order, and one bound for all entries outside the list.  Bounds shrink by what entries moved, and only parts whose
bounds leave a doubt have exact distances computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.llm.vector_blocks import matrix, usable_vectors
from ledgertrace.session import materialize

# Closest entries kept per part at first, and at the least.
MOST_KEPT = 32
LEAST_KEPT = 4
# The lists are cut to what this share of the vectors needed in the last round.
SETTLED = 0.99
FAR = 1 << 31
# Rows worked on at once, which bounds the memory of a task.
ROWS_AT_ONCE = 4096


def floor_root(squares: np.ndarray) -> np.ndarray:
    """The whole part of each square root."""
    root = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    return root - (root * root > squares)


def squared_distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two matrices of whole numbers."""
    largest = max(np.abs(x).max(initial=0), np.abs(book).max(initial=0))
    # Doubles hold whole numbers up to 2 ** 53 and multiply faster.
    kind = np.float64 if 4 * x.shape[1] * float(largest) ** 2 < 2**53 else np.int64
    a, b = x.astype(kind), book.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


class PartState:
    """What is known of one part of several vectors: entry, exact squared distance, closest entries and bounds."""

    def __init__(self, code: np.ndarray, near: np.ndarray, low: np.ndarray, outer: np.ndarray):
        self.code, self.near, self.low, self.outer = code, near, low, outer
        self.error = np.zeros(len(code), np.int64)
        # Places of the list that had to be looked at.
        self.needed = np.zeros(len(code), np.int64)

    @classmethod
    def unknown(cls, rows: int, kept: int) -> PartState:
        """A state in which every entry may be the nearest."""
        return cls(np.zeros(rows, np.int64), np.zeros((rows, kept), np.int64), np.full((rows, kept), FAR), np.zeros(rows, np.int64))

    def assign(self, x: np.ndarray, book: np.ndarray, moved: np.ndarray) -> None:
        """Find each row's nearest entry (of equally near ones the first), after entries moved by up to ``moved``."""
        self.low = np.maximum(0, self.low - moved[self.near])
        self.outer = np.maximum(0, self.outer - moved.max())
        difference = x - book[self.code]
        self.error = (difference * difference).sum(1)
        inside = self.outer**2 > self.error
        doubtful = (self.low**2 <= self.error[:, None]) & (self.near != self.code[:, None]) & inside[:, None]
        self.needed = np.where(doubtful.any(1), doubtful.shape[1] - np.argmax(doubtful[:, ::-1], axis=1), 0)
        row, place = np.nonzero(doubtful)
        entry = self.near[row, place]
        difference = x[row] - book[entry]
        exact = (difference * difference).sum(1)
        self.low[row, place] = floor_root(exact)
        # Of a row's candidates the nearest comes first, then the one with the lowest index.
        order = np.lexsort((entry, exact, row))
        row, entry, exact = row[order], entry[order], exact[order]
        first = np.flatnonzero(np.diff(row, prepend=-1))
        row, entry, exact = row[first], entry[first], exact[first]
        nearer = (exact < self.error[row]) | ((exact == self.error[row]) & (entry < self.code[row]))
        # The entry that is left may be outside the list, whose bound must then hold for it.
        left = row[nearer]
        self.outer[left] = np.minimum(self.outer[left], floor_root(self.error[left]))
        self.code[left], self.error[left] = entry[nearer], exact[nearer]
        self._search_all(np.flatnonzero(~inside), x, book)
        order = np.argsort(self.low, axis=1, kind="stable")
        self.near, self.low = np.take_along_axis(self.near, order, 1), np.take_along_axis(self.low, order, 1)

    def _search_all(self, rows: np.ndarray, x: np.ndarray, book: np.ndarray) -> None:
        distances = squared_distances(x[rows], book)
        order = np.argsort(distances, axis=1, kind="stable")
        distances = np.take_along_axis(distances, order, 1)
        kept = min(self.near.shape[1], len(book))
        self.code[rows], self.error[rows] = order[:, 0], distances[:, 0]
        self.near[rows, :kept], self.low[rows, :kept] = order[:, :kept], floor_root(distances[:, :kept])
        self.near[rows, kept:], self.low[rows, kept:] = 0, FAR
        self.outer[rows] = floor_root(distances[:, kept]) if kept < len(book) else FAR

    def shorten(self, kept: int) -> None:
        """Keep ``kept`` entries of each list; the others fall under the outer bound."""
        if kept < self.near.shape[1]:
            self.outer = np.minimum(self.outer, self.low[:, kept])
            self.near, self.low = self.near[:, :kept], self.low[:, :kept]


_STATE = "codes array<long>, errors array<long>, near array<long>, low array<long>, outer array<long>, needed long"


def _lists(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as a list."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def _assigned(rows: DataFrame, books: list[np.ndarray], moved: list[np.ndarray], bounds: list[int], held: int, kept: int) -> DataFrame:
    """``rows`` with every part assigned anew; their lists have ``held`` entries now and ``kept`` afterwards."""
    first_time = "near" not in rows.columns
    spans = list(zip(bounds[:-1], bounds[1:], strict=True))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                x = matrix(batch["numbers"]).astype(np.int64)
                if not first_time:
                    shape = (len(x), len(spans), held)
                    codes, near, low, outer = (batch[c].flatten().to_numpy().copy().reshape(s) for c, s in (("codes", shape[:2]), ("near", shape), ("low", shape), ("outer", shape[:2])))
                states = []
                for p, (a, b) in enumerate(spans):
                    state = PartState.unknown(len(x), held) if first_time else PartState(codes[:, p].copy(), near[:, p], low[:, p], outer[:, p])
                    state.assign(x[:, a:b], books[p], moved[p])
                    state.shorten(kept)
                    states.append(state)
                columns = [_lists(np.stack([getattr(s, c) for s in states], axis=1).reshape(len(x), -1)) for c in ("code", "error", "near", "low", "outer")]
                needed = pa.array(np.max([s.needed for s in states], axis=0))
                yield pa.record_batch([batch["vec_id"], batch["label"], batch["numbers"], *columns, needed], names=["vec_id", "label", "numbers", "codes", "errors", "near", "low", "outer", "needed"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label", "numbers"))
    return materialize(rows.mapInArrow(assign, f"{kinds}, {_STATE}"))


def _averaged(rows: DataFrame, books: list[np.ndarray], bounds: list[int]) -> list[np.ndarray]:
    """Each entry replaced by the mean of its parts, rounded down; entries without parts stay.

    Tasks add up their own rows, so that no more than the size of the codebooks leaves each of them.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
        for batch in batches:
            x = matrix(batch["numbers"]).astype(np.int64)
            codes = batch["codes"].flatten().to_numpy().reshape(len(x), -1)
            for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                order = np.argsort(codes[:, p], kind="stable")
                used, first = np.unique(codes[order, p], return_index=True)
                if len(used):
                    sums[p][used] += np.add.reduceat(np.column_stack([x[order, a:b], np.ones(len(x), np.int64)]), first, axis=0)
        for p, total in enumerate(sums):
            used = np.flatnonzero(total[:, -1])
            yield pa.record_batch([pa.array(np.full(len(used), p)), pa.array(used), _lists(total[used])], names=["part", "entry", "sums"])

    sums = rows.select("numbers", "codes").mapInArrow(add, "part long, entry long, sums array<long>")
    totals = sums.select("part", "entry", F.posexplode("sums").alias("place", "value")).groupBy("part", "entry", "place").agg(F.sum("value").alias("value"))
    found = [np.column_stack([book, np.zeros(len(book), np.int64)]) for book in books]
    for r in totals.collect():
        found[r.part][r.entry, r.place] = r.value
    return [np.where(f[:, -1:] > 0, f[:, :-1] // np.maximum(f[:, -1:], 1), book) for f, book in zip(found, books, strict=True)]


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for the ``vectors`` (vec_id, label, embedding), and the codebooks, a matrix of whole numbers per part.

    A component x counts as floor(scale * x), and a vector is cut into ``parts`` consecutive parts (equal ones,
    if their number divides that of the components).  Each codebook starts as that part of the ``entries``
    smallest vec_ids.  Each round assigns all parts to the nearest entry (squared distance; of equally near
    ones the first) and replaces entries by the mean of their parts, rounded down; unused ones stay.

    Returns per vector: vec_id, label, codes (an entry per part), errors (squared distances to these) and
    error, their sum.  Vectors that ``usable_vectors`` leaves out have no row; zero vectors and null labels
    are no exception.  An empty table gives no rows and no codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part, so there are 1 to 256 entries")
    rows = usable_vectors(vectors, "label").select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("numbers"))
    start = np.array([r.numbers for r in rows.orderBy("vec_id").limit(entries).collect()], np.int64)
    out = ["vec_id", "label", "codes", "errors"]
    if not len(start):
        empty = vectors.sparkSession.createDataFrame([], f"codes array<long>, errors array<long>, error long")
        return rows.select("vec_id", "label").join(empty, F.lit(False)).select(*out, "error"), []
    bounds = [p * start.shape[1] // parts for p in range(parts + 1)]
    books = [start[:, a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    moved = [np.zeros(len(start), np.int64)] * parts
    held = kept = min(MOST_KEPT, len(start))
    for _ in range(rounds):
        rows = _assigned(rows, books, moved, bounds, held, kept)
        held = kept
        needed = rows.agg(F.percentile_approx("needed", SETTLED)).first()[0]
        kept = max(min(LEAST_KEPT, held), min(held, needed)) if needed else held
        before, books = books, _averaged(rows, books, bounds)
        moved = [floor_root(((new - old) ** 2).sum(1)) + (new != old).any(1) for new, old in zip(books, before, strict=True)]
    rows = _assigned(rows, books, moved, bounds, held, kept)
    return rows.select(*out, F.aggregate("errors", F.lit(0).cast("long"), lambda total, e: total + e).alias("error")), books


def codebooks_digest(books: list[np.ndarray]) -> str:
    """The SHA-256 of all components in decimal, by part, entry and place, with commas between."""
    return hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()
