"""Nearest neighbours by the order in which vectors see a set of pivots.

Near vectors have much the same pivots near them.  The index keeps for every pivot an inverted file: which
vectors have it among their nearest pivots, and at which place.  A query's files add up to the footrule
distance between its own order of pivots and that of every vector, and vectors are then compared with the
query itself in that order, until more of them bring nothing new.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertrace.llm.vector_blocks import in_blocks, matrix, usable_vectors

# The index is fitted on this many vectors at the most; a vector is posted under the nearest half of them.
PIVOTS = 256
# Pivots with a greater cosine count as copies of each other.
APART = 0.9
# Vectors are compared with a query in steps of this share of a block, and at least of so many.
STEP_SHARE = 0.05
LEAST_STEP = 200
# Queries ranked together, which bounds the memory of a task.
QUERIES_AT_ONCE = 32


def chosen_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` rows of ``sample``, cut to length 1; those far from each other come first.

    Pivots that are copies of each other would be near or far together and tell no more than one of them.
    """
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    apart: list[int] = []
    for i, vector in enumerate(unit):
        if not (unit[apart] @ vector > APART).any():
            apart.append(i)
    return unit[[*apart, *np.setdiff1d(np.arange(len(unit)), apart)][:PIVOTS]]


def closeness_to_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Per vector and pivot: half the pivots and down to 1 from the nearest on, 0 for pivots that aren't near."""
    posted = (len(pivots) + 1) // 2
    near = np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :posted]
    out = np.zeros((len(x), len(pivots)), np.uint16)
    np.put_along_axis(out, near, np.arange(posted, 0, -1, dtype=np.uint16)[None, :], axis=1)
    return out


def footrule_likeness(files: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Per query and vector, how much less than the most their orders' footrule distance is, halved.

    ``files`` has a row per pivot: the closeness of each vector to it.  A pivot that is at places i and j of
    two orders takes as much off their distance as the smaller of its two values of closeness, twice.
    """
    total = np.zeros((len(asked), files.shape[1]), np.uint16)
    shared = np.empty_like(total)
    for file, own in zip(files, asked.T, strict=True):
        asking = np.flatnonzero(own)
        if len(asking) == len(own):
            total += np.minimum(own[:, None], file[None, :], out=shared)
        elif len(asking):
            total[asking] += np.minimum(own[asking, None], file[None, :])
    return total


def products(x: np.ndarray, query: np.ndarray) -> np.ndarray:
    """The inner product of each row with ``query``; equal rows have equal products."""
    return np.einsum("ij,j->i", x, query)


def nearest_vectors(vectors: DataFrame, queries: Column, most: int = 20) -> DataFrame:
    """The ``most`` vectors with the largest inner product for each of the ``vectors`` (vec_id, embedding) that are ``queries``.

    ``queries`` is a condition on vec_id.  A query isn't its own neighbour; with fewer other vectors, all are
    returned.  Vectors that ``usable_vectors`` leaves out and zero vectors take no part, and an empty table
    gives none.  Returns query_id, rank (from 1; of equal scores the smaller vec_id comes first), vec_id and
    score (the inner product in double precision).

    Pivots come from a sample of bounded size, but every vector is indexed.  Each task indexes a block of
    vectors and searches it for a block of queries.  Vectors are compared in the order of footrule likeness,
    weighed by their length, until twice as many were compared as when the nearest last changed.  So a large
    group of near copies, which pivots can't tell apart, is compared as far as it takes.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))
    kind = usable.schema["vec_id"].dataType.simpleString()
    schema = f"query_id {kind}, vec_id {kind}, score double"
    sample = [tuple(r.embedding) for r in usable.orderBy(F.xxhash64("vec_id", F.lit(3)), "vec_id").select("embedding").limit(4 * PIVOTS).collect()]
    if not sample:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    pivots = chosen_pivots(np.array(list(dict.fromkeys(sample)), np.float64))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        x, ids = matrix(rows["embedding"]), rows["vec_id"].combine_chunks()
        queries, query_ids = matrix(asked["embedding"]), asked["vec_id"].combine_chunks()
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(x) and len(queries):
            lengths = np.linalg.norm(x, axis=1)
            files = np.ascontiguousarray(closeness_to_pivots(x, pivots).T)
            own = pc.index_in(query_ids, ids).fill_null(-1).to_numpy()
            step = max(LEAST_STEP, most, int(STEP_SHARE * len(x)))
            for first in range(0, len(queries), QUERIES_AT_ONCE):
                some = slice(first, first + QUERIES_AT_ONCE)
                likeness = footrule_likeness(files, closeness_to_pivots(queries[some], pivots))
                for q, alike in enumerate(likeness, first):
                    order = np.argsort(-lengths * (alike - alike.min().astype(np.float64)), kind="stable")
                    order = order[order != own[q]]
                    best, scores = np.zeros(0, np.int64), np.zeros(0)
                    enough = 0
                    for at in range(0, len(order), step):
                        more = order[at : at + step]
                        places, values = np.append(best, more), np.append(scores, products(x[more], queries[q]))
                        nearest = np.lexsort((places, -values))[:most]
                        if nearest.max() >= len(best):
                            enough = 2 * (at + step)
                        best, scores = places[nearest], values[nearest]
                        if at + step >= enough:
                            break
                    found.append((np.full(len(best), q), best, scores))
        q, best, scores = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": query_ids.take(pa.array(q)), "vec_id": ids.take(pa.array(best)), "score": scores})

    near = in_blocks(usable, usable.where(queries), search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
