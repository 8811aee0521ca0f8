"""What the vector operators share: usable vectors, and dealing a set of queries and all rows to tasks in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertrace.session import materialize

# Rows and queries that one task compares at the most, on average.
BLOCK_ROWS = 40_000
BLOCK_QUERIES = 4_000
# Fewer rows are dealt to this many tasks all the same.
LEAST_BLOCKS = 16
MOST_PARTITIONS = 20_000


def usable_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """One stored row per vec_id: vec_id, ``columns`` and embedding, with finite components only.

    Rows with a null vec_id and vectors that are null, empty or hold null or non-finite components are left
    out, as are those with another number of components than most vectors have (of equally common numbers
    the largest counts).  Of rows that share a vec_id, the smallest by ``columns`` and embedding stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    one = sound.select("vec_id", F.struct(*columns, "embedding").alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))
    one = materialize(one.select("vec_id", "v.*"))
    size = one.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return one.where(F.size("embedding") == (size["size"] if size else 0))


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one size as the rows of a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def in_blocks(rows: DataFrame, queries: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` all ``rows`` with all ``queries``, a block of each at a time; both have a vec_id.

    Each task gets tables of bounded size, sorted by nothing, and returns what it found between the two.
    """
    blocks = max(LEAST_BLOCKS, -(-rows.count() // BLOCK_ROWS))
    parts = max(1, -(-queries.count() // BLOCK_QUERIES))

    def place(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    tasks = min(MOST_PARTITIONS, blocks * parts)
    dealt = rows.withColumn("block", place(blocks)).withColumn("part", everywhere(parts)).repartition(tasks, "block", "part")
    asked = queries.withColumn("part", place(parts)).withColumn("block", everywhere(blocks)).repartition(tasks, "block", "part")
    return dealt.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(compare, schema)
