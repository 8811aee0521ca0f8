"""Tables in other stores, streams over table folders, and runs that were stopped midway."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest
from hand_ledger import write_hand_ledger

from ledgertrace import schemas
from ledgertrace.operators.components import connected_components
from ledgertrace.plans import job
from ledgertrace.sources.ledger import Ledger


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def hand_root(spark, tmp_path_factory):
    return write_hand_ledger(spark, str(tmp_path_factory.mktemp("stores")))


@pytest.mark.parametrize("order", ["ascending", "descending", "random"])
def test_components_of_long_chains(spark, order):
    nodes = list(range(1000))
    if order == "descending":
        nodes.reverse()
    elif order == "random":
        random.Random(4).shuffle(nodes)
    edges = [*zip(nodes, nodes[1:]), (2000, 2001), (2001, 2000), (3000, 3000), (4000, None)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(nodes, 0), 2000: 2000, 2001: 2000, 3000: 3000}


def test_job_reads_orc_tables_and_csv_watchlists(spark, hand_root, scratch):
    for name in schemas.LEDGER_TABLES:
        spark.read.parquet(f"{hand_root}/{name}.parquet").write.orc(f"{scratch}/{name}.orc")
    sources = {}
    for name in schemas.WATCHLIST_TABLES:
        spark.read.parquet(f"{hand_root}/{name}.parquet").coalesce(1).write.option("header", "true").csv(f"{scratch}/{name}.csv")
        sources[name] = {"path": f"{scratch}/{name}.csv", "format": "csv"}
    ledger = Ledger(spark, scratch, format="orc", sources=sources)
    only = ["expanded_txs_incoming", "collector_rel_outgoing", "expanded_addresses_stats"]
    got = job.extraction_job(spark, ledger, f"{scratch}/out", only=only)
    assert rows(got) == rows(job.extraction_job(spark, hand_root, f"{scratch}/expected", only=only))
    assert rows(job.ledger_table_scan(spark, ledger)) == rows(job.ledger_table_scan(spark, hand_root))


def test_header_sidecars_need_the_tables(spark, hand_root):
    assert job.report_header_sidecar(spark, hand_root).count() == 14
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        job.report_header_sidecar(spark, f"{hand_root}/missing")
