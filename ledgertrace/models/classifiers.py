"""Models learned from lifetime figures with Spark ML.

Features are log-scaled lifetime figures of an address or cluster: counts
of incoming and outgoing transactions, satoshi received and spent, the
active time span and, for clusters, the address count.  Training and
scoring are distributed Spark ML stages (the optimiser aggregates gradients
across partitions), so every labelled row is used and every unlabelled row
is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertrace.functions.columns import split_list

SECONDS_PER_DAY = 86_400.0


def _log1p(c: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))


def lifetime_features(df: DataFrame, key: str, with_size: bool) -> DataFrame:
    """``key`` plus numeric feature columns ``f_*`` from the stored lifetime figures."""
    span = (F.col("last_tx.timestamp").cast("double") - F.col("first_tx.timestamp").cast("double")) / SECONDS_PER_DAY
    cols = [
        F.col(key),
        _log1p(F.col("no_incoming_txs")).alias("f_in"),
        _log1p(F.col("no_outgoing_txs")).alias("f_out"),
        _log1p(F.col("total_received.satoshi")).alias("f_received"),
        _log1p(F.col("total_spent.satoshi")).alias("f_spent"),
        _log1p(span).alias("f_span_days"),
        (
            _log1p(F.col("total_received.satoshi")) - _log1p(F.col("total_spent.satoshi"))
        ).alias("f_balance"),
    ]
    if with_size:
        cols.append(_log1p(F.col("no_addresses")).alias("f_size"))
    return df.select(*cols)


def _feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_")]


@dataclass
class CategoryModel:
    model: PipelineModel
    labels: list[str]

    def predict(self, features: DataFrame) -> DataFrame:
        scored = self.model.transform(features)
        return scored.select(
            "cluster",
            F.col("predicted_category").alias("category"),
            F.array_max(vector_to_array("probability")).alias("confidence"),
        )


def category_labels(tags_by_cluster: DataFrame) -> DataFrame:
    """The trusted categories of tagged clusters, one row each: (cluster, category).

    Spellings that differ in case or outer spaces are one category.
    """
    cats = tags_by_cluster.select("cluster", F.explode(split_list("categories")).alias("category"))
    return cats.select("cluster", F.lower(F.trim("category")).alias("category")).where("category != ''").distinct()


def train_category_model(features: DataFrame, labels: DataFrame, reg: float = 0.01) -> CategoryModel:
    """Multinomial logistic regression of category on cluster figures."""
    data = features.join(labels, "cluster")
    names = _feature_names(features)
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep").fit(data)
    pipeline = Pipeline(
        stages=[
            indexer,
            VectorAssembler(inputCols=names, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(family="multinomial", regParam=reg, maxIter=100),
            IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels),
        ]
    )
    return CategoryModel(pipeline.fit(data), list(indexer.labels))


def split_by_key(df: DataFrame, key: str, test_share: float = 0.25, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """A deterministic train/test split on a hash of ``key``."""
    bucket = F.abs(F.xxhash64(F.col(key), F.lit(seed))) % 1000
    is_test = bucket < int(test_share * 1000)
    return df.where(~is_test), df.where(is_test)


def held_out_accuracy(model: CategoryModel, features: DataFrame, labels: DataFrame) -> float:
    """Share of ``labels`` whose predicted category is right."""
    scored = model.predict(features.join(labels.select("cluster"), "cluster", "left_semi"))
    actual = labels.select("cluster", F.col("category").alias("actual"))
    hits = scored.join(actual, "cluster").agg(F.avg((F.col("category") == F.col("actual")).cast("double")))
    return hits.first()[0] or 0.0


def untagged_cluster_categories(clusters: DataFrame, tags_by_cluster: DataFrame) -> DataFrame:
    """A predicted category, with its probability, for every cluster without trusted tags."""
    features = lifetime_features(clusters, "cluster", with_size=True)
    model = train_category_model(features, category_labels(tags_by_cluster))
    untagged = features.join(tags_by_cluster.select("cluster"), "cluster", "left_anti")
    return model.predict(untagged)


def receiver_scores(addresses: DataFrame, members: DataFrame, reg: float = 0.01) -> DataFrame:
    """Probability that an address not on the watchlist receives ransom.

    Positives are the widened seed addresses with lifetime figures; every
    other address is a negative.  Each cluster of positives weighs as much as
    one unclustered seed, so a large cluster doesn't decide what a receiver
    looks like, and both classes weigh the same.  No row is dropped or
    sampled.  Returns (address, score) for every address that is not a member.
    """
    features = lifetime_features(addresses, "address", with_size=False)
    positive = members.where(F.col("address").isNotNull()).groupBy("address").agg(F.min("cluster").alias("cluster"))
    sizes = positive.where(F.col("cluster").isNotNull()).groupBy("cluster").agg((1 / F.count(F.lit(1))).alias("share"))
    positive = positive.join(sizes, "cluster", "left").select("address", F.coalesce("share", F.lit(1.0)).alias("share"))
    labelled = features.join(positive, "address", "left").withColumn("label", F.col("share").isNotNull().cast("double"))
    counts = labelled.agg(F.sum("share").alias("pos"), F.count_if(F.col("label") == 0.0).alias("neg"), F.count(F.lit(1)).alias("n"))
    pos, neg, n = (float(x or 0.0) for x in counts.first())
    if pos == 0 or neg == 0:
        raise ValueError("need both watchlist and other addresses with figures to learn from")
    weighted = labelled.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.col("share") * (n / (2 * pos))).otherwise(F.lit(n / (2 * neg)))
    )
    names = _feature_names(features)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(weightCol="weight", regParam=reg, maxIter=100),
        ]
    )
    model = pipeline.fit(weighted)
    scored = model.transform(weighted.where(F.col("label") == 0.0))
    return scored.select("address", vector_to_array("probability")[1].alias("score"))
