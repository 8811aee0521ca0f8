"""Every query with an exact definition matches its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest
from table_folders import tables_dir
from oracle import assert_matches_sql

from ledgertrace.plans import analytics, campaigns, graphs, investigation, reports, tracing

CASES = {
    "expand_watchlist": (reports.expand_watchlist, reports.EXPAND_WATCHLIST_SQL),
    "expanded_addresses_stats": (reports.expanded_addresses_stats, reports.EXPANDED_ADDRESSES_STATS_SQL),
    "expanded_txs_incoming": (reports.expanded_txs_incoming, reports.EXPANDED_TXS_INCOMING_SQL),
    "expanded_txs_outgoing": (reports.expanded_txs_outgoing, reports.EXPANDED_TXS_OUTGOING_SQL),
    "expanded_rel_outgoing": (reports.expanded_rel_outgoing, reports.EXPANDED_REL_OUTGOING_SQL),
    "expanded_rel_outgoing_cluster_tags": (
        reports.expanded_rel_outgoing_cluster_tags,
        reports.EXPANDED_REL_OUTGOING_CLUSTER_TAGS_SQL,
    ),
    "expanded_addresses_cluster_tags": (
        reports.expanded_addresses_cluster_tags,
        reports.EXPANDED_ADDRESSES_CLUSTER_TAGS_SQL,
    ),
    "expanded_addresses_cluster_stats": (
        reports.expanded_addresses_cluster_stats,
        reports.EXPANDED_ADDRESSES_CLUSTER_STATS_SQL,
    ),
    "collector_addresses_w_cluster": (reports.collector_addresses_w_cluster, reports.COLLECTOR_ADDRESSES_W_CLUSTER_SQL),
    "collector_addresses_stats": (reports.collector_addresses_stats, reports.COLLECTOR_ADDRESSES_STATS_SQL),
    "collector_cluster_tags": (reports.collector_cluster_tags, reports.COLLECTOR_CLUSTER_TAGS_SQL),
    "collector_cluster_stats": (reports.collector_cluster_stats, reports.COLLECTOR_CLUSTER_STATS_SQL),
    "collector_rel_outgoing": (reports.collector_rel_outgoing, reports.COLLECTOR_REL_OUTGOING_SQL),
    "collector_rel_outgoing_cluster_tags": (
        reports.collector_rel_outgoing_cluster_tags,
        reports.COLLECTOR_REL_OUTGOING_CLUSTER_TAGS_SQL,
    ),
    "blockchain_stats": (reports.blockchain_stats, reports.BLOCKCHAIN_STATS_SQL),
    "family_inflow_totals": (analytics.family_inflow_totals, analytics.FAMILY_INFLOW_TOTALS_SQL),
    "family_outflow_totals": (analytics.family_outflow_totals, analytics.FAMILY_OUTFLOW_TOTALS_SQL),
    "family_monthly_inflow": (analytics.family_monthly_inflow, analytics.FAMILY_MONTHLY_INFLOW_SQL),
    "family_expansion_summary": (analytics.family_expansion_summary, analytics.FAMILY_EXPANSION_SUMMARY_SQL),
    "multi_family_clusters": (analytics.multi_family_clusters, analytics.MULTI_FAMILY_CLUSTERS_SQL),
    "family_counterparty_categories": (
        analytics.family_counterparty_categories,
        analytics.FAMILY_COUNTERPARTY_CATEGORIES_SQL,
    ),
    "top_counterparty_clusters": (analytics.top_counterparty_clusters, analytics.TOP_COUNTERPARTY_CLUSTERS_SQL),
    "collector_inflow_from_families": (
        analytics.collector_inflow_from_families,
        analytics.COLLECTOR_INFLOW_FROM_FAMILIES_SQL,
    ),
    "member_net_flow": (analytics.member_net_flow, analytics.MEMBER_NET_FLOW_SQL),
    "exclude_families": (analytics.exclude_families, analytics.EXCLUDE_FAMILIES_SQL),
    "seed_clusters": (analytics.seed_clusters, analytics.SEED_CLUSTERS_SQL),
    "watchlist_counts": (analytics.watchlist_counts, analytics.WATCHLIST_COUNTS_SQL),
    "trusted_tags": (analytics.trusted_tags, analytics.TRUSTED_TAGS_SQL),
    "cluster_tags": (analytics.cluster_tags, analytics.CLUSTER_TAGS_SQL),
    "cluster_tag_conflicts": (analytics.cluster_tag_conflicts, analytics.CLUSTER_TAG_CONFLICTS_SQL),
    "tag_source_profile": (analytics.tag_source_profile, analytics.TAG_SOURCE_PROFILE_SQL),
    "watchlist_validation": (analytics.watchlist_validation, analytics.WATCHLIST_VALIDATION_SQL),
    "transaction_output_legs": (analytics.transaction_output_legs, analytics.TRANSACTION_OUTPUT_LEGS_SQL),
    "transaction_input_legs": (analytics.transaction_input_legs, analytics.TRANSACTION_INPUT_LEGS_SQL),
    "ledger_replay_dedup": (analytics.ledger_replay_dedup, analytics.LEDGER_REPLAY_DEDUP_SQL),
    "address_totals_from_ledger": (analytics.address_totals_from_ledger, analytics.ADDRESS_TOTALS_FROM_LEDGER_SQL),
    "cluster_totals_from_ledger": (analytics.cluster_totals_from_ledger, analytics.CLUSTER_TOTALS_FROM_LEDGER_SQL),
    "address_stats_reconciliation": (
        analytics.address_stats_reconciliation,
        analytics.ADDRESS_STATS_RECONCILIATION_SQL,
    ),
    "cluster_size_reconciliation": (analytics.cluster_size_reconciliation, analytics.CLUSTER_SIZE_RECONCILIATION_SQL),
    "ledger_activity_by_month": (analytics.ledger_activity_by_month, analytics.LEDGER_ACTIVITY_BY_MONTH_SQL),
    "ledger_key_audit": (analytics.ledger_key_audit, analytics.LEDGER_KEY_AUDIT_SQL),
    "dangling_reference_audit": (analytics.dangling_reference_audit, analytics.DANGLING_REFERENCE_AUDIT_SQL),
    "cluster_relations_rollup": (analytics.cluster_relations_rollup, analytics.CLUSTER_RELATIONS_ROLLUP_SQL),
    "ransom_payer_clusters": (analytics.ransom_payer_clusters, analytics.RANSOM_PAYER_CLUSTERS_SQL),
    "payment_cashout_delay": (analytics.payment_cashout_delay, analytics.PAYMENT_CASHOUT_DELAY_SQL),
    "actor_directory": (investigation.actor_directory, investigation.ACTOR_DIRECTORY_SQL),
    "tag_history": (investigation.tag_history, investigation.TAG_HISTORY_SQL),
    "family_income_usd": (investigation.family_income_usd, investigation.FAMILY_INCOME_USD_SQL),
    "ledger_store_build": (investigation.ledger_store_build, investigation.LEDGER_STORE_BUILD_SQL),
    "spend_receipt_matching": (tracing.spend_receipt_matching, tracing.SPEND_RECEIPT_MATCHING_SQL),
    "peeling_chains": (tracing.peeling_chains, tracing.PEELING_CHAINS_SQL),
    "timed_money_trails": (tracing.timed_money_trails, tracing.TIMED_MONEY_TRAILS_SQL),
    "typical_ransom_amounts": (campaigns.typical_ransom_amounts, campaigns.TYPICAL_RANSOM_AMOUNTS_SQL),
    "money_trail_hops": (graphs.money_trail_hops, graphs.MONEY_TRAIL_HOPS_SQL),
    "collector_family_reach": (graphs.collector_family_reach, graphs.COLLECTOR_FAMILY_REACH_SQL),
    "cluster_trail_hops": (graphs.cluster_trail_hops, graphs.CLUSTER_TRAIL_HOPS_SQL),
    "exchange_cashout_hops": (graphs.exchange_cashout_hops, graphs.EXCHANGE_CASHOUT_HOPS_SQL),
    "multi_input_clustering": (graphs.multi_input_clustering, graphs.MULTI_INPUT_CLUSTERING_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, tables):
    query, sql = CASES[name]
    root = tables_dir(tables)
    assert_matches_sql(query(spark, root), root, sql)
