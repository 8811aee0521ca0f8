"""As-of lookups: for each row, the first matching event at or after its time.

Spark has no as-of join.  A plain range join (same key, later time, then the
minimum) pairs every row with every later event of its key, which is
quadratic for a busy key.  Here time is cut into buckets instead:

* within a bucket, the rows and events of one key are merged in time order
  and a window running back from the latest finds the first event;
* across buckets, the first event time per (key, bucket) is rolled forward
  over the key's buckets with a second window.

The first window's partitions are one key's events in one bucket; the
second's hold one row per bucket a key was active in, which the fixed time
span bounds whatever the data volume.  A key holding a third of all rows is
thus spread over many small partitions instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3_600


def first_at_or_after(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """``rows`` with column ``out``: the earliest ``events[time]`` with the same ``key`` at or after the row's time.

    ``events`` needs only ``key`` and ``time``.  Rows whose key has no such
    event get NULL.  Every row of ``rows`` is kept, repeats included.
    """
    columns = rows.columns
    left = rows.select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_kind"), F.struct(*columns).alias("_row")
    )
    right = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"),
        F.col(time).alias("_time"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(left.schema["_row"].dataType).alias("_row"),
    )
    merged = left.unionByName(right).withColumn("_bucket", F.floor(F.col("_time") / bucket_seconds).cast("bigint"))

    # From the latest to the earliest, so that each minimum extends the one before it.  Events come before
    # rows of the same second, so an event at the row's own time counts.
    forward = (
        Window.partitionBy("_key", "_bucket")
        .orderBy(F.col("_time").desc(), F.col("_kind").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = merged.withColumn("_same", F.min(F.when(F.col("_kind") == 1, F.col("_time"))).over(forward))

    firsts = merged.groupBy("_key", "_bucket").agg(F.min(F.when(F.col("_kind") == 1, F.col("_time"))).alias("_first"))
    later = Window.partitionBy("_key").orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rolled = firsts.withColumn("_later", F.min("_first").over(later)).select("_key", "_bucket", "_later")

    found = within.where(F.col("_kind") == 0).join(rolled, ["_key", "_bucket"], "left")
    return found.select("_row.*", F.coalesce("_same", "_later").alias(out))
