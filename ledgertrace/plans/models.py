"""Learned queries: actor categories of untagged clusters and likely ransom receivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertrace.models import classifiers
from ledgertrace.plans.extraction import Extraction


def cluster_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A predicted actor category for every cluster without trusted tags, learned from tagged ones."""
    ex = Extraction.open(spark, root)
    return classifiers.untagged_cluster_categories(ex.ledger.clusters, ex.tags_by_cluster)


def family_address_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A ransom-receiver score for every address not on the widened watchlist."""
    ex = Extraction.open(spark, root)
    return classifiers.receiver_scores(ex.ledger.addresses, ex.members)
