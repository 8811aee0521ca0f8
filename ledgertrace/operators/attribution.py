"""Attribution: public tags rolled up from addresses to ownership clusters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.functions.columns import sorted_set_text, split_list
from ledgertrace.operators.joins import lookup_clusters
from ledgertrace.session import materialize

# The two curated tag sources of the tag feed; every other source (forums,
# pastes) is community hearsay.  Matched exactly, case and spaces included.
TRUSTED_SOURCES = ("labelwiki.example", "chainlabels.example")


def trusted_tags(tags: DataFrame, sources: Iterable[str] = TRUSTED_SOURCES) -> DataFrame:
    """Tag rows whose source is exactly one of ``sources``; the filter reaches the scan."""
    return tags.where(F.col("source").isin(list(sources)))


def cluster_tags(tags: DataFrame, address_clusters: DataFrame) -> DataFrame:
    """Roll (already filtered) tags up to clusters.

    One row per cluster with at least one tag row: ``tag_count`` counts
    non-NULL tags with repeats, ``tags`` and ``categories`` are the distinct
    values in code-point order joined by '|', '' if none.  Tags on unclustered
    addresses drop.

    Heavily repeated tags (hot addresses are tagged very often) are first
    collapsed map-side to one row per (address, tag, category) with a count,
    so the join and the final aggregation see each distinct value once.
    """
    per_address = materialize(tags.groupBy("address", "tag", "actor_category").agg(F.count("tag").alias("n")))
    with_cluster = lookup_clusters(per_address, "address", address_clusters, "cluster", how="inner")
    return with_cluster.groupBy("cluster").agg(
        F.sum("n").cast("bigint").alias("tag_count"),
        sorted_set_text("tag").alias("tags"),
        sorted_set_text("actor_category").alias("categories"),
    )


def tags_of_clusters(tags_by_cluster: DataFrame, clusters: DataFrame, column: str) -> DataFrame:
    """Cluster-tag rows of the distinct non-NULL clusters in ``clusters[column]``, unchanged."""
    keys = clusters.select(F.col(column).alias("cluster")).where(F.col("cluster").isNotNull()).distinct()
    return tags_by_cluster.join(materialize(keys), "cluster", "left_semi")


def member_cluster_tags(members: DataFrame, tags_by_cluster: DataFrame) -> DataFrame:
    """Tags of the clusters that watched addresses belong to."""
    return tags_of_clusters(tags_by_cluster, members, "cluster")


def counterparty_tags(relations: DataFrame, tags_by_cluster: DataFrame) -> DataFrame:
    """Tags of the clusters that watched addresses paid."""
    return tags_of_clusters(tags_by_cluster, relations, "dst_cluster")


def cluster_tag_conflicts(tags_by_cluster: DataFrame) -> DataFrame:
    """Clusters whose tags name two or more actors or two or more categories."""
    counted = tags_by_cluster.select(
        "cluster",
        F.size(split_list("tags")).cast("bigint").alias("tag_names"),
        F.size(split_list("categories")).cast("bigint").alias("category_count"),
        "tags",
        "categories",
    )
    return counted.where((F.col("tag_names") >= 2) | (F.col("category_count") >= 2))


def tag_source_profile(tags: DataFrame, address_clusters: DataFrame) -> DataFrame:
    """Per tag source (NULL its own group): rows, addresses, clustered rows, NULL tags, distinct tags."""
    per_address = tags.groupBy("source", "address").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("tag").isNull()).alias("null_tags"),
    )
    flagged = lookup_clusters(per_address, "address", address_clusters, "cluster")
    by_source = flagged.groupBy("source").agg(
        F.sum("rows").cast("bigint").alias("tag_rows"),
        F.count("address").alias("addresses"),
        F.coalesce(F.sum(F.when(F.col("cluster").isNotNull(), F.col("rows"))), F.lit(0))
        .cast("bigint")
        .alias("clustered_rows"),
        F.sum("null_tags").cast("bigint").alias("null_tags"),
    )
    distinct_tags = (
        tags.where(F.col("tag").isNotNull())
        .select("source", "tag")
        .distinct()
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("distinct_tags"))
    )
    joined = by_source.join(distinct_tags, by_source["source"].eqNullSafe(distinct_tags["source"]), "left")
    return joined.select(
        by_source["source"],
        "tag_rows",
        "addresses",
        "clustered_rows",
        "null_tags",
        F.coalesce(F.col("distinct_tags"), F.lit(0)).cast("bigint").alias("distinct_tags"),
    )
