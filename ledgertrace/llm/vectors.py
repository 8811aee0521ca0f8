"""Nearly equal embeddings within a label, found by counting collisions of projections.

Each vector is projected on many random lines.  Two vectors collide on a line if one lies in the window
around the other.  Near vectors collide on almost every line, so only pairs with enough collisions have
their cosine computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.llm.encoding import ragged
from ledgertrace.operators.components import connected_components
from ledgertrace.session import materialize

LINES = 32
# Half a window, in standard deviations of the projected distance of a pair at the threshold.
HALF_WINDOW = 2.0
# Share of pairs at the threshold that pass the collision count.
RECALL = 0.99999
# Vectors in a block; two blocks are compared by one task.
BLOCK = 500
# Pairs whose cosines are computed at once, which bounds the memory of a task.
PAIRS = 20_000


def least_collisions() -> int:
    """The highest count that a pair at the threshold reaches with probability ``RECALL``."""
    p = erf(HALF_WINDOW / sqrt(2))
    missed, count = 0.0, 0
    while (missed := missed + comb(LINES, count) * p**count * (1 - p) ** (LINES - count)) <= 1 - RECALL:
        count += 1
    return count


def lines(dimensions: int) -> np.ndarray:
    """The directions, as columns; a vector of length 1 is projected to values of deviation 1 / sqrt(dimensions)."""
    return np.random.default_rng(7).standard_normal((dimensions, LINES)) / sqrt(dimensions)


def colliding_pairs(a: np.ndarray, b: np.ndarray, half: float, least: int) -> np.ndarray:
    """Which rows of the projections ``a`` and ``b`` collide on at least ``least`` lines, as a matrix."""
    counts = np.zeros(len(a) * len(b), np.uint8)
    for line in range(a.shape[1]):
        order = np.argsort(b[:, line])
        sorted_b = b[order, line]
        low = np.searchsorted(sorted_b, a[:, line] - half)
        size = np.searchsorted(sorted_b, a[:, line] + half, "right") - low
        counts[np.repeat(np.arange(len(a)) * len(b), size) + order[ragged(low, size)]] += 1
    return (counts >= least).reshape(len(a), len(b))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``a`` with the same row of ``b``, all of length 1."""
    return np.einsum("ij,ij->i", a, b)


def near_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``a`` and ``b``, all of length 1, that have a cosine of ``cosine`` or more with each other.

    Only pairs that collide on enough lines have their cosine computed.
    """
    directions = lines(a.shape[1])
    half = HALF_WINDOW * sqrt(2 - 2 * cosine) / sqrt(a.shape[1])
    i, j = np.nonzero(colliding_pairs(a @ directions, b @ directions, half, least_collisions()))
    near = np.zeros(len(i), bool)
    for k in range(0, len(i), PAIRS):
        near[k : k + PAIRS] = cosines(a[i[k : k + PAIRS]], b[j[k : k + PAIRS]]) >= cosine
    return i[near], j[near]


def near_vector_groups(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is ``cosine`` or more.

    ``vectors`` has vec_id, embedding (an array of numbers) and label; of rows that share a vec_id, the
    smallest by label and embedding counts.  Vectors with a null label, of different sizes, null, empty or
    zero ones and those with null or non-finite components are linked with nothing.

    Returns one row per vec_id: n_links (other vectors linked directly), component_id (the smallest vec_id
    reachable over links) and kept (whether that is its own).

    A label's vectors are cut into cells along the first line, and cells into blocks of bounded size; only
    blocks of the same or neighbouring cells are compared, two at a time.  Tasks return a count and one
    link per vector, never the pairs.
    """
    one = vectors.select("vec_id", F.struct("label", F.col("embedding").cast("array<double>").alias("embedding")).alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))
    one = materialize(one.select("vec_id", "v.*"))
    sound = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    distance = sqrt(2 - 2 * cosine)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros(len(batch), np.int64)
            for row, vector in enumerate(batch["embedding"]):
                x = vector.values.to_numpy()
                x = x / np.abs(x).max()
                # A cell is wide enough that 5 deviations of a near pair reach no farther than the next.
                cells[row] = np.floor(x @ lines(len(x))[:, 0] / np.linalg.norm(x) / (5 * distance / sqrt(len(x))))
            yield pa.record_batch([*batch.columns, pa.array(cells)], names=[*batch.schema.names, "cell"])

    usable = one.where(sound).withColumn("size", F.size("embedding").cast("long"))
    placed = materialize(usable.mapInArrow(project, f"vec_id {one.schema['vec_id'].dataType.simpleString()}, label {one.schema['label'].dataType.simpleString()}, embedding array<double>, size long, cell long"))
    at = ["label", "size", "cell"]
    counts = materialize(placed.groupBy(at).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")))
    after = counts.select("label", "size", (F.col("cell") - 1).alias("cell"), F.col("blocks").alias("blocks_after"))
    before = counts.select("label", "size", (F.col("cell") + 1).alias("cell"), F.col("blocks").alias("blocks_before"))
    counts = materialize(counts.join(after, at, "left").join(before, at, "left").na.fill(0, ["blocks_after", "blocks_before"]))
    placed = placed.join(counts, at).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))

    # A task compares two blocks: of one cell, or of a cell and the next.  ``other`` tells which side a row is on.
    task = "named_struct('from_cell', {}, 'first', {}, 'second', {}, 'nearby', {}, 'other', {})"
    within = task.format("cell", "least(block, b)", "greatest(block, b)", "false", "false")
    following = task.format("cell", "block", "b", "true", "false")
    preceding = task.format("cell - 1", "b", "block", "true", "true")
    tasks = [f"transform(filter(sequence(0, {count}), b -> b < {count}), b -> {what})" for count, what in (("blocks", within), ("blocks_after", following), ("blocks_before", preceding))]
    dealt = placed.select("vec_id", "embedding", "label", "size", "block", F.explode(F.expr(f"concat({', '.join(tasks)})")).alias("t")).select("vec_id", "embedding", "label", "size", "block", "t.*")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["vec_id"].to_numpy()
        x = np.stack(table["embedding"].to_numpy())
        x = x / np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        nearby, first, second = (table[c][0].as_py() for c in ("nearby", "first", "second"))
        other = table["other"].to_numpy() if nearby else table["block"].to_numpy() == second
        same_block = not nearby and first == second
        a, b = (np.arange(len(ids)),) * 2 if same_block else (np.flatnonzero(~other), np.flatnonzero(other))
        root = np.arange(len(ids))
        links = np.zeros(len(ids), np.int64)
        if len(a) and len(b):
            i, j = near_pairs(x[a], x[b], cosine)
            i, j = a[i], b[j]
            i, j = i[i != j], j[i != j]
            links += np.bincount(i, minlength=len(ids))
            if not same_block:
                links += np.bincount(j, minlength=len(ids))
            rank = np.argsort(np.argsort(ids))
            root = rank.copy()
            while True:
                low = root.copy()
                np.minimum.at(low, i, root[j])
                np.minimum.at(low, j, root[i])
                if (low == root).all():
                    break
                root = low
            root = np.argsort(ids)[root]
        found = np.flatnonzero(links)
        return pa.table({"vec_id": table["vec_id"].take(pa.array(found)), "links": pa.array(links[found]), "root": table["vec_id"].take(pa.array(root[found]))})

    kind = one.schema["vec_id"].dataType.simpleString()
    found = materialize(dealt.groupBy("label", "size", "from_cell", "first", "second", "nearby").applyInArrow(compare, f"vec_id {kind}, links long, root {kind}"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select("vec_id", "root")).select(F.col("node").alias("vec_id"), "component")
    out = one.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
