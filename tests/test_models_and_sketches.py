"""Learned models on built rows with a known signal; sketches within their error bounds."""

from __future__ import annotations

import random

from table_folders import tables_dir
from oracle import rows_of_sql
from pyspark.sql import functions as F

from ledgertrace import schemas
from ledgertrace.models import classifiers
from ledgertrace.plans import analytics
from ledgertrace.plans.extraction import Extraction


def built_clusters(spark, n=600):
    """Made-up clusters whose category follows their size and activity."""
    rng = random.Random(3)
    categories = ["exchange", "gambling", "mixer"]
    rows, tagged = [], []
    for i in range(n):
        cat = categories[i % 3]
        size = {"exchange": 5000, "gambling": 50, "mixer": 400}[cat] * rng.uniform(0.7, 1.3)
        inc = {"exchange": 90000, "gambling": 900, "mixer": 300}[cat] * rng.uniform(0.7, 1.3)
        ref = (b"\x00", 1, 1_300_000_000)
        last = (b"\x01", 2, 1_300_000_000 + int(rng.uniform(1, 1000) * 86400))
        money = (int(inc * 1000), None, None)
        rows.append((i, int(size), int(inc), int(inc / 2), ref, last, money, money))
        if i % 5 != 0:
            tagged.append((i, 1, "", cat))
    clusters = spark.createDataFrame(rows, schemas.CLUSTERS)
    tags = spark.createDataFrame(tagged, schemas.CLUSTER_TAGS)
    return clusters, tags


def test_category_model_beats_chance_on_held_out_clusters(spark):
    clusters, tags = built_clusters(spark)
    features = classifiers.lifetime_features(clusters, "cluster", with_size=True)
    labels = classifiers.category_labels(tags)
    train, test = classifiers.split_by_key(labels, "cluster")
    model = classifiers.train_category_model(features, train)
    assert classifiers.held_out_accuracy(model, features, test) > 0.9
    predicted = classifiers.untagged_cluster_categories(clusters, tags)
    assert predicted.count() == clusters.count() - tags.count()


def built_addresses(spark, n=800):
    """Made-up addresses: ransom receivers take in far more than they spend, quickly, over few payments."""
    rng = random.Random(11)
    rows, receivers = [], []
    for i in range(n):
        receiver = i % 8 == 0
        received = int(rng.uniform(5e7, 9e7) if receiver else rng.uniform(1e5, 5e6))
        spent = int(received * (rng.uniform(0.9, 1.0) if receiver else rng.uniform(0.0, 0.5)))
        span = rng.uniform(1, 5) if receiver else rng.uniform(100, 1000)
        first = (b"\x00", 1, 1_400_000_000)
        last = (b"\x01", 2, 1_400_000_000 + int(span * 86400))
        n_in = rng.randint(1, 4) if receiver else rng.randint(10, 200)
        rows.append((f"a{i}", n_in, n_in, first, last, (received, None, None), (spent, None, None)))
        if receiver:
            receivers.append(f"a{i}")
    return spark.createDataFrame(rows, schemas.ADDRESSES), receivers


def test_receiver_scores_rank_hidden_receivers_high(spark):
    addresses, receivers = built_addresses(spark)
    known, hidden = receivers[::2], set(receivers[1::2])
    members = spark.createDataFrame([(a, "Made", 1) for a in known], schemas.MEMBERS)
    scores = {r["address"]: r["score"] for r in classifiers.receiver_scores(addresses, members).collect()}
    assert set(scores) == {f"a{i}" for i in range(800)} - set(known)
    positives = [scores[a] for a in hidden]
    negatives = [s for a, s in scores.items() if a not in hidden]
    wins = sum(p > q for p in positives for q in negatives)
    assert wins / (len(positives) * len(negatives)) > 0.9


def test_receiver_scores_cover_every_other_address(spark):
    root = tables_dir("sf0.01")
    ex = Extraction.open(spark, root)
    scores = classifiers.receiver_scores(ex.ledger.addresses, ex.members)
    others = ex.ledger.addresses.join(ex.members.select("address"), "address", "left_anti")
    assert scores.count() == others.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_sketches_within_bounds(spark):
    root = tables_dir("sf0.01")
    _, exact = rows_of_sql(
        root,
        """WITH a AS (
            SELECT strftime(epoch_ms(CAST("timestamp" AS BIGINT) * 1000), '%Y-%m') AS month,
                   struct_extract(unnest(list_concat(coalesce(inputs, []), coalesce(outputs, []))), 'address') AS address
            FROM ledger_txs),
        t AS (SELECT strftime(epoch_ms(CAST("timestamp" AS BIGINT) * 1000), '%Y-%m') AS month, count(*) AS n
              FROM ledger_txs GROUP BY 1)
        SELECT t.month, t.n, (SELECT count(DISTINCT address) FROM a WHERE a.month = t.month) FROM t""",
    )
    truth = {m: (n, d) for (m, n, d) in exact}
    got = {r["month"]: (r["transactions"], r["active"]) for r in analytics.approx_active_addresses_by_month(spark, root).collect()}
    assert set(got) == set(truth)
    for month, (n, d) in truth.items():
        assert got[month][0] == n
        assert abs(got[month][1] - d) <= 0.05 * d + 2

    payments = analytics.family_inflow_totals(spark, root).select("family", "payments").collect()
    quantiles = {r["family"]: r for r in analytics.approx_payment_quantiles(spark, root).collect()}
    values = Extraction.open(spark, root).report("expanded_txs_incoming").where(F.col("value_satoshi").isNotNull())
    by_family = {}
    for r in values.select("family", "value_satoshi").collect():
        by_family.setdefault(r[0], []).append(r[1])
    assert {r["family"] for r in payments} >= set(quantiles)
    for fam, vals in by_family.items():
        vals.sort()
        n = len(vals)
        q = quantiles[fam]
        assert q["payments"] == n
        for value, share in ((q["median"], 0.5), (q["p90"], 0.9)):
            ranks = [i for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(i + 1 - share * n) for i in ranks) <= max(1, 0.01 * n) + 1

    counterparties = {r["family"]: r["counterparties"] for r in analytics.approx_distinct_counterparties(spark, root).collect()}
    rel = Extraction.open(spark, root).seed_relations
    exact_cp = {r["family"]: r["n"] for r in rel.groupBy("family").agg(F.count_distinct("dst_address").alias("n")).collect()}
    assert set(counterparties) == set(exact_cp)
    for fam, n in exact_cp.items():
        assert abs(counterparties[fam] - n) <= 0.05 * n + 2
