"""Approximate aggregates: sketches that stay small however large a group grows.

HyperLogLog++ distinct counts and percentile sketches aggregate partially on
every partition and merge small fixed-size states, so a family or month
holding a third of all rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.functions.columns import utc_month

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def distinct_counterparties(relations: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct payee addresses per family."""
    return relations.groupBy("family").agg(
        F.approx_count_distinct("dst_address", rsd).alias("counterparties")
    )


def payment_quantiles(payments: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per family: exact payment count and approximate median and 90th percentile of value."""
    valued = payments.where(F.col("value_satoshi").isNotNull())
    q = F.percentile_approx("value_satoshi", [0.5, 0.9], accuracy)
    per_family = valued.groupBy("family").agg(F.count(F.lit(1)).alias("payments"), q.alias("q"))
    return per_family.select(
        "family", "payments", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")
    )


def active_addresses_by_month(txs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC month: exact transaction rows and estimated distinct active addresses.

    Each row's input and output addresses are unnested in one pass; the
    first element of each row (or the single NULL of a row without legs)
    also counts the row, so both figures come from one aggregation.
    """
    addresses = F.concat(
        F.coalesce(F.col("inputs.address"), F.array().cast("array<string>")),
        F.coalesce(F.col("outputs.address"), F.array().cast("array<string>")),
    )
    legs = txs.select(utc_month("timestamp").alias("month"), F.posexplode_outer(addresses).alias("pos", "address"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return legs.groupBy("month").agg(
        F.count_if(first).alias("transactions"), F.approx_count_distinct("address", rsd).alias("active")
    )
