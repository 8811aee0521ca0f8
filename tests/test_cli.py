"""The command line runs a query by name and the job with its options."""

from __future__ import annotations

from table_folders import tables_dir

from ledgertrace import cli
from ledgertrace.plans.catalog import QUERIES


def test_catalogue_names_are_queries():
    assert len(QUERIES) >= 60
    assert all(callable(q) for q in QUERIES.values())


def test_query_command_writes_parquet(spark, scratch):
    cli.main(["query", "watchlist_counts", "--tables", tables_dir("sf0.001"), "--out", f"{scratch}/counts"])
    rows = {r["watchlist"]: r["rows"] for r in spark.read.parquet(f"{scratch}/counts").collect()}
    assert set(rows) == {"seed", "collector"}


def test_extract_command_parses_options():
    args = cli.parse(["extract", "--tables", "t", "--out", "o", "--resume", "--trusted", "a.example"])
    assert args.resume and args.trusted == ["a.example"] and args.denied == ["Unknown", "Ransomware"]


def test_extract_compact_and_snapshot_commands(spark, scratch, capsys):
    from hand_ledger import TRUSTED, write_hand_ledger

    from ledgertrace.plans.extraction import WATCHLIST_REPORTS

    tables = write_hand_ledger(spark, f"{scratch}/tables")
    reports, merged, published = f"{scratch}/reports", f"{scratch}/merged", f"{scratch}/published"
    cli.main(["extract", "--tables", tables, "--out", reports, "--trusted", *TRUSTED])
    cli.main(["compact", "--src", reports, "--dst", merged, "--files", "1"])
    cli.main(["snapshot", "--src", reports, "--dst", published, "--date", "2027-01-09"])
    printed = capsys.readouterr().out
    assert all(name in printed for name in WATCHLIST_REPORTS)
    incoming = spark.read.option("header", "true").csv(f"{merged}/expanded_txs_incoming")
    assert incoming.columns == ["address", "tx_hash", "timestamp", "value_satoshi", "family", "cluster"]
    assert incoming.count() == 7
    snapshot = spark.read.option("header", "true").csv(f"{published}/expanded_txs_incoming/snapshot_date=2027-01-09")
    assert snapshot.count() == 7
