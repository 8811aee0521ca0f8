"""Bounded training samples and the fold that models never learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertrace.session import materialize


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for measuring: one in four, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each class at the most, chosen by a hash of doc_id.

    One count per class sets the share that is kept, so no class is gathered or sorted anywhere.
    """
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    keep = F.lit(False)
    for value, count in sizes.items():
        keep = keep | (F.col(label).eqNullSafe(F.lit(value)) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < min(1_000_000, round(1e6 * most / count))))
    return rows.where(keep)


def sampled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """The texts of about ``most`` documents of each class at the most: doc_id, text and ``label``, stored.

    ``labels`` has doc_id and ``label``; rows without either and held-out documents are left out, and the
    greatest label of a document counts.  The sample is chosen by doc_id before any text is read, so that
    only its own texts are moved.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out()).select("doc_id", label)
    chosen = sample_per_class(known, label, most).groupBy("doc_id").agg(F.max(label).alias(label))
    return materialize(docs.select("doc_id", "text").join(materialize(chosen), "doc_id"))
