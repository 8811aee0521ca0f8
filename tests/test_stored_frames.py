"""Stored frames are joined by what they take in memory, not by their compressed size."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgertrace.session import MOST_BROADCAST_ROWS, materialize


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_repeated_rows_are_not_broadcast(spark):
    address = F.concat(F.lit("1Seed"), F.col("id") % 100)
    many = materialize(spark.range(MOST_BROADCAST_ROWS + 1).select(address.alias("address"), F.lit("Saltcage").alias("family")))
    legs = spark.range(1_000_000_000).select(F.concat(F.lit("1Seed"), "id").alias("address"))
    assert "Broadcast" not in plan(legs.join(many, "address"))


def test_few_rows_are_broadcast(spark):
    few = materialize(spark.range(100).select(F.concat(F.lit("1Seed"), "id").alias("address")))
    legs = spark.range(1_000_000_000).select(F.concat(F.lit("1Seed"), "id").alias("address"))
    assert "BroadcastHashJoin" in plan(legs.join(few, "address"))
