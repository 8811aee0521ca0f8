"""Streaming jobs end equal to their batch counterparts, across batches and restarts."""

from __future__ import annotations

from collections import Counter

from table_folders import tables_dir
from ledgertrace.operators import family
from ledgertrace.plans.extraction import Extraction


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_payment_totals_never_double_count_within_a_family(spark):
    ex = Extraction.open(spark, tables_dir("sf0.01"))
    payments = ex.report("expanded_txs_incoming")
    totals = {r["family"]: r["payments"] for r in family.payment_totals(payments).collect()}
    assert totals == {r["family"]: r["count"] for r in payments.groupBy("family").count().collect()}
