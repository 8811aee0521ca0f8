"""Scans, watchlist files, report files, compaction, snapshots and the restartable job."""

from __future__ import annotations

from collections import Counter

import pytest
from hand_ledger import TRUSTED, write_hand_ledger
from pyspark.sql import types as T

from ledgertrace import schemas
from ledgertrace.plans import job
from ledgertrace.plans.extraction import WATCHLIST_REPORTS, Extraction
from ledgertrace.sinks import versioned
from ledgertrace.sources.ledger import Ledger
from ledgertrace.sources.tables import SchemaMismatch, read_table
from ledgertrace.sources.watchlists import MissingWatchlistColumn, read_watchlist_csv

# Made-up text chosen to stress CSV quoting: quotes, commas, padding, line breaks, empty text.
AWKWARD = [
    ("a,b", 'say "hi"', 1, 1.5),
    ("  padded  ", "", 2, None),
    (None, "line\nbreak", None, 1e300),
    ("plain", None, 3, -0.0),
]
AWKWARD_SCHEMA = T.StructType(
    [
        T.StructField("a", T.StringType()),
        T.StructField("b", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("x", T.DoubleType()),
    ]
)


def test_watchlist_csv_by_header_name(spark, scratch):
    path = f"{scratch}/list.csv"
    # Made-up watchlist rows: columns out of order, an extra column, padding kept, empty read as NULL.
    lines = [
        "note,family,address,extra",
        '"x","Alpha","1abc","e"',
        '"y","Alpha","1abc","e"',
        '"z","","  1pad ","e"',
        '"w","unknown","3def",""',
    ]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    got = Counter(tuple(r) for r in read_watchlist_csv(spark, path).collect())
    assert got == Counter([("1abc", "Alpha"), ("  1pad ", None), ("3def", "unknown")])
    bad = f"{scratch}/bad.csv"
    spark.createDataFrame([("address,kind",), ("1abc,x",)], "value string").coalesce(1).write.text(bad)
    with pytest.raises(MissingWatchlistColumn):
        read_watchlist_csv(spark, bad)


def test_table_scan_checks_declared_schema(spark, scratch):
    spark.createDataFrame([("a", 1)], "address string, cluster int").write.parquet(f"{scratch}/narrow.parquet")
    widened = read_table(spark, "address_clusters", path=f"{scratch}/narrow.parquet")
    assert widened.schema == schemas.ADDRESS_CLUSTERS
    spark.createDataFrame([("a",)], "address string").write.parquet(f"{scratch}/missing.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, "address_clusters", path=f"{scratch}/missing.parquet")
    spark.createDataFrame([("a", "x")], "address string, cluster string").write.parquet(f"{scratch}/wrong.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, "address_clusters", path=f"{scratch}/wrong.parquet")
    only = read_table(spark, "address_clusters", path=f"{scratch}/narrow.parquet", columns=["cluster"])
    assert only.columns == ["cluster"]


def test_versioned_table_publishes_atomically(spark, scratch):
    root = f"{scratch}/wl"
    with pytest.raises(FileNotFoundError):
        versioned.read_current(spark, root)
    assert versioned.publish(spark.createDataFrame([(1,)], "v int"), root) == 1
    assert versioned.publish(spark.createDataFrame([(2,), (3,)], "v int"), root) == 2
    assert sorted(r["v"] for r in versioned.read_current(spark, root).collect()) == [2, 3]


@pytest.fixture(scope="module")
def hand_root(spark, tmp_path_factory):
    return write_hand_ledger(spark, str(tmp_path_factory.mktemp("hand-ledger-io")))


def expected_counts(spark, root):
    ex = Extraction(Ledger(spark, root), trusted_sources=TRUSTED)
    return {name: ex.report(name).count() for name in WATCHLIST_REPORTS}


def test_report_columns_match_declared_schemas(spark, hand_root):
    ex = Extraction(Ledger(spark, hand_root), trusted_sources=TRUSTED)
    for name, schema in job.REPORT_SCHEMAS.items():
        assert ex.report(name).columns == schema.fieldNames(), name
