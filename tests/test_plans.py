"""Physical plans have the intended shape: pruned scans, pushed filters, no ledger shuffle."""

from __future__ import annotations

import re

import pytest
from table_folders import tables_dir

from ledgertrace.operators import attribution, flows
from ledgertrace.plans import analytics, reports
from ledgertrace.plans.extraction import Extraction
from ledgertrace.sources.ledger import Ledger


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_lines(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


@pytest.mark.parametrize("side, other", [("outputs", "inputs"), ("inputs", "outputs")])
def test_broadcast_payments_do_not_shuffle_the_ledger(spark, side, other):
    ex = Extraction(Ledger(spark, tables_dir("sf0.01")))
    plan = plan_of(flows.member_payments(ex.members, ex.ledger.txs, side))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    (scan,) = scan_lines(plan, "ledger_txs")
    read_schema = re.search(r"ReadSchema: (struct<.*>)", scan).group(1)
    assert side in read_schema and other not in read_schema and "height" not in read_schema


def test_oversized_members_fall_back_to_a_shuffle_join(spark):
    ex = Extraction(Ledger(spark, tables_dir("sf0.01")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(flows.incoming_payments(ex.members, ex.ledger.txs))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange hashpartitioning(address" in plan


def test_trusted_source_filter_reaches_the_scan(spark):
    plan = plan_of(attribution.trusted_tags(Ledger(spark, tables_dir("sf0.01")).tags))
    (scan,) = scan_lines(plan, "tags")
    assert "PushedFilters: [In(source" in scan


@pytest.mark.parametrize(
    "query",
    [
        reports.expanded_txs_incoming,
        reports.expanded_rel_outgoing_cluster_tags,
        reports.collector_rel_outgoing,
        reports.blockchain_stats,
        analytics.member_net_flow,
        analytics.address_totals_from_ledger,
        analytics.ledger_key_audit,
        analytics.top_counterparty_clusters,
    ],
)
def test_no_python_evaluation_in_plans(spark, query):
    plan = plan_of(query(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_summary_scans_each_table_once_without_joins(spark):
    plan = plan_of(reports.blockchain_stats(spark, tables_dir("sf0.001")))
    assert "Join" not in plan and "CartesianProduct" not in plan
    assert len(scan_lines(plan, "ledger_txs")) == 1


def test_top_k_is_limited_before_the_shuffle(spark):
    df = analytics.top_counterparty_clusters(spark, tables_dir("sf0.01"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan
