"""Hard negatives for contrastive training: vectors of another label that score just below an anchor's positives.

Scores are exact inner products of whole-number vectors, made by table look-ups.  Eight dimensions of a
candidate at one binary place form a byte, and for every byte an anchor has the sum of its components
under the byte's bits in a table.  A score is the sum of the looked-up values, shifted by their places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertrace.llm.vector_blocks import in_blocks, matrix, usable_vectors
from ledgertrace.session import materialize

# Anchors scored together, which bounds the memory of a task.
ANCHORS_AT_ONCE = 64


def bit_planes(x: np.ndarray) -> np.ndarray:
    """The two's complement bits of whole numbers, packed to bytes: [place, group of eight columns, row]."""
    width = int(max(x.max(initial=0), -1 - x.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((x >> place) & 1 == 1, axis=1, bitorder="little").T for place in range(width)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight columns and each byte, the sum of the columns under its bits: [group, byte, anchor]."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(padded), 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + padded[:, bit, None]
    return sums


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The inner product of each row of the packed numbers with each anchor, from the highest place down."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    for place in range(len(planes) - 1, -1, -1):
        total <<= 1
        for group, byte in enumerate(planes[place]):
            # The highest place of a two's complement number counts negative.
            (np.subtract if place == len(planes) - 1 else np.add)(total, sums[group][byte], out=total)
    return total


def _firsts(rows: DataFrame, key: list[str], score: str, other: str, most: int) -> DataFrame:
    """The ``most`` rows of each key with the highest scores, with their rank; of equal scores the smaller id comes first."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc(score), other))
    return rows.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score ``lowest`` to ``highest`` % of the positive.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on vec_id.  A component x counts as
    floor(scale * x), and a row's score is its inner product with the anchor, an exact 64-bit whole number.
    Positives are other rows of the anchor's label, negatives rows of another label; higher scores come first,
    of equal ones the smaller vec_id.  Rows with a null label and those that ``usable_vectors`` leaves out take
    no part.  An anchor without positives, or with none that score zero or more, has no negatives.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Anchors and rows meet in blocks, once for the positives and once for the negatives, so that no label is
    gathered anywhere; a task returns no more than the best of its block.
    """
    usable = usable_vectors(vectors.where("label is not null"), "label")
    kind = usable.schema["vec_id"].dataType.simpleString()

    def sides(rows: pa.Table, asked: pa.Table) -> tuple[np.ndarray, ...]:
        """Numbers and labels (as codes) of both sides."""
        labels = pa.chunked_array([*rows["label"].chunks, *asked["label"].chunks], rows["label"].type).combine_chunks().dictionary_encode().indices.to_numpy()
        whole = [np.floor(scale * matrix(t["embedding"])).astype(np.int64) for t in (rows, asked)]
        return *whole, labels[: len(rows)], labels[len(rows) :]

    def best_positives(rows: pa.Table, asked: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        x, a, label, asked_label = sides(rows, asked)
        ids, anchor_ids = rows["vec_id"].combine_chunks(), asked["vec_id"].combine_chunks()
        own = pc.index_in(anchor_ids, ids).fill_null(-1).to_numpy()
        found = [(np.zeros(0, np.int64),) * 3]
        for value in np.intersect1d(label, asked_label):
            mine, asking = np.flatnonzero(label == value), np.flatnonzero(asked_label == value)
            planes = bit_planes(x[mine])
            for k in range(0, len(asking), ANCHORS_AT_ONCE):
                some = asking[k : k + ANCHORS_AT_ONCE]
                for anchor, scores in zip(some, inner_products(planes, subset_sums(a[some])).T, strict=True):
                    order = np.argsort(-scores, kind="stable")[: positives + 1]
                    order = order[mine[order] != own[anchor]][:positives]
                    found.append((np.full(len(order), anchor), mine[order], scores[order]))
        anchor, row, score = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table({"anchor_id": anchor_ids.take(pa.array(anchor)), "positive_id": ids.take(pa.array(row)), "positive_score": score})

    def best_negatives(rows: pa.Table, asked: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        x, a, label, asked_label = sides(rows, asked)
        ids, anchor_ids = rows["vec_id"].combine_chunks(), asked["vec_id"].combine_chunks()
        wanted = asked["positives"].combine_chunks()
        bounds, wanted = wanted.offsets.to_numpy(), wanted.flatten()
        limits, wanted_ids = wanted.field("positive_score").to_numpy(), wanted.field("positive_id")
        found = [(np.zeros(0, np.int64),) * 4]
        planes = bit_planes(x) if len(x) else None
        for k in range(0, len(a) if len(x) else 0, ANCHORS_AT_ONCE):
            for anchor, scores in enumerate(inner_products(planes, subset_sums(a[k : k + ANCHORS_AT_ONCE])).T, k):
                other = np.flatnonzero(label != asked_label[anchor])
                other = other[np.argsort(-scores[other], kind="stable")]
                falling = -100 * scores[other]
                for place in range(bounds[anchor] - bounds[0], bounds[anchor + 1] - bounds[0]):
                    first = np.searchsorted(falling, -highest * limits[place])
                    after = np.searchsorted(falling, -lowest * limits[place], "right")
                    chosen = other[first : min(after, first + negatives)]
                    found.append((np.full(len(chosen), anchor), np.full(len(chosen), place), chosen, scores[chosen]))
        anchor, place, row, score = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table(
            {
                "anchor_id": anchor_ids.take(pa.array(anchor)),
                "positive_id": wanted_ids.take(pa.array(place)),
                "negative_id": ids.take(pa.array(row)),
                "positive_score": limits[place],
                "negative_score": score,
            }
        )

    asked = usable.where(anchors)
    near = in_blocks(usable, asked, best_positives, f"anchor_id {kind}, positive_id {kind}, positive_score long")
    near = _firsts(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    schema = f"anchor_id {kind}, positive_id {kind}, negative_id {kind}, positive_score long, negative_score long"
    far = in_blocks(usable, materialize(asked.join(near, "vec_id")), best_negatives, schema)
    far = _firsts(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return far.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
