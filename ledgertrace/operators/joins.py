"""Looking up the ownership clusters of addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.session import materialize


def lookup_clusters(df: DataFrame, key: str, address_clusters: DataFrame, out: str, how: str = "left") -> DataFrame:
    """Add the cluster of ``df[key]`` as column ``out`` (NULL if unclustered for a left join).

    The address-to-cluster map holds the whole ledger's addresses, so it is first cut down to the distinct
    keys of ``df``.  Keys and cut-down map are stored: Spark knows their bytes and broadcasts whichever is
    below ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits hot addresses.
    """
    keys = materialize(df.select(F.col(key).alias("address")).where(F.col("address").isNotNull()).distinct())
    mapping = materialize(address_clusters.select("address", "cluster").join(keys, "address", "left_semi"))
    return df.join(mapping.select(F.col("address").alias(key), F.col("cluster").alias(out)), key, how)
