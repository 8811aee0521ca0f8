"""Who is behind addresses, and how attributions change: public tags read as statements about actors."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgertrace.functions.columns import SECONDS_PER_DAY, sorted_set_text
from ledgertrace.operators.joins import lookup_clusters
from ledgertrace.session import materialize

# Statements of one address and source are put in order within spans of this length.
SPAN_SECONDS = 30 * SECONDS_PER_DAY


def actor_name(tag: str) -> str:
    """The tag in lower case without accents or other combining marks, white space trimmed and single."""
    parts = unicodedata.normalize("NFD", tag.lower())
    bare = "".join(c for c in parts if not unicodedata.category(c).startswith("M"))
    return " ".join(unicodedata.normalize("NFC", bare).split())


@F.pandas_udf(StringType())
def _actor_names(tags: pd.Series) -> pd.Series:
    return tags.map({tag: actor_name(tag) for tag in tags.unique()})


def tagged_actors(tags: DataFrame) -> DataFrame:
    """Distinct (address, tag, actor) of ``tags`` that name an actor, stored.

    Spark has no function for Unicode normalization, so names are made in Python, from distinct tags
    of an address.
    """
    pairs = tags.where(F.col("tag").isNotNull()).select("address", "tag").distinct()
    return materialize(pairs.withColumn("actor", _actor_names("tag")).where(F.col("actor") != ""))


def actor_directory(tags: DataFrame, address_clusters: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per actor named by (already filtered) ``tags``, with its spellings, clusters and money.

    A cluster tagged with several actors counts for each of them.
    """
    named = tagged_actors(tags)
    names = named.groupBy("actor").agg(F.count_distinct("tag").alias("spellings"), F.count_distinct("address").alias("addresses"))
    located = lookup_clusters(named.select("actor", "address").distinct(), "address", address_clusters, "cluster", how="inner")
    owned = materialize(located.select("actor", "cluster").distinct())
    sizes = clusters.select("cluster", "no_addresses", F.col("total_received.satoshi").alias("satoshi"))
    figures = owned.join(sizes, "cluster", "left").groupBy("actor").agg(
        F.count("cluster").alias("clusters"), F.sum("no_addresses").alias("cluster_addresses"), F.sum("satoshi").alias("received")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("clusters", "cluster_addresses", "received")]
    return names.join(figures, "actor", "left").select("actor", "spellings", "addresses", *counts)


def tag_history(tags: DataFrame) -> DataFrame:
    """What each source said of an address over time, one row per period in which it said the same.

    All tags that a source gave an address at one time are one statement.  Heavily tagged addresses are
    put in order in spans of time, and only one row per span is then followed through an address's whole
    history, so no task has to sort all statements on a hot address.
    """
    dated = tags.where(F.col("timestamp").isNotNull())
    statements = dated.groupBy(F.struct("address", "source").alias("of"), F.col("timestamp").alias("at")).agg(
        F.struct(sorted_set_text("tag").alias("tags"), sorted_set_text("actor_category").alias("categories")).alias("said")
    )
    statements = materialize(statements.withColumn("span", F.floor(F.col("at") / SPAN_SECONDS)))

    spans = statements.groupBy("of", "span").agg(F.count(F.lit(1)).alias("n"), F.max_by("said", "at").alias("last"))
    through = Window.partitionBy("of").orderBy("span")
    spans = spans.select(
        "of",
        "span",
        F.lag("last").over(through).alias("said_before"),
        (F.sum("n").over(through) - F.col("n")).alias("n_before"),
        F.sum("n").over(Window.partitionBy("of")).alias("n_all"),
    )
    within = Window.partitionBy("of", "span").orderBy("at")
    numbered = statements.select("*", F.lag("said").over(within).alias("previous"), F.row_number().over(within).alias("number"))
    numbered = numbered.join(spans, ["of", "span"])
    news = ~F.col("said").eqNullSafe(F.coalesce("previous", "said_before"))
    changes = materialize(
        numbered.where(news).select("of", "span", "at", "said", "n_all", (F.col("n_before") + F.col("number")).alias("number"))
    )

    mark = F.struct("at", "number")
    firsts = changes.groupBy("of", "span").agg(F.min(mark).alias("first"))
    firsts = firsts.select("of", "span", F.lead("first").over(through).alias("later"))
    followed = changes.withColumn("next", F.lead(mark).over(within)).join(firsts, ["of", "span"])
    following = F.coalesce("next", "later")
    return followed.select(
        "of.address",
        "of.source",
        F.col("at").alias("valid_from"),
        following["at"].alias("valid_to"),
        "said.tags",
        "said.categories",
        (F.coalesce(following["number"], F.col("n_all") + 1) - F.col("number")).cast("bigint").alias("statements"),
    )
