"""Every query by name, for the command line and for scheduling tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgertrace.plans import analytics, campaigns, graphs, investigation, job, models, reports, tracing

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    **{name: getattr(reports, name) for name in (
        "expand_watchlist",
        "expanded_addresses_stats",
        "expanded_txs_incoming",
        "expanded_txs_outgoing",
        "expanded_rel_outgoing",
        "expanded_rel_outgoing_cluster_tags",
        "expanded_addresses_cluster_tags",
        "expanded_addresses_cluster_stats",
        "collector_addresses_w_cluster",
        "collector_addresses_stats",
        "collector_cluster_tags",
        "collector_cluster_stats",
        "collector_rel_outgoing",
        "collector_rel_outgoing_cluster_tags",
        "blockchain_stats",
    )},
    **{name: getattr(analytics, name) for name in (
        "family_inflow_totals",
        "family_outflow_totals",
        "family_monthly_inflow",
        "family_expansion_summary",
        "multi_family_clusters",
        "family_counterparty_categories",
        "top_counterparty_clusters",
        "collector_inflow_from_families",
        "member_net_flow",
        "ransom_payer_clusters",
        "payment_cashout_delay",
        "exclude_families",
        "seed_clusters",
        "watchlist_counts",
        "trusted_tags",
        "cluster_tags",
        "cluster_tag_conflicts",
        "tag_source_profile",
        "watchlist_validation",
        "transaction_output_legs",
        "transaction_input_legs",
        "ledger_replay_dedup",
        "address_totals_from_ledger",
        "cluster_totals_from_ledger",
        "address_stats_reconciliation",
        "cluster_size_reconciliation",
        "ledger_activity_by_month",
        "ledger_key_audit",
        "dangling_reference_audit",
        "cluster_relations_rollup",
        "address_relations_derivation",
        "approx_distinct_counterparties",
        "approx_payment_quantiles",
        "approx_active_addresses_by_month",
    )},
    **{name: getattr(graphs, name) for name in (
        "money_trail_hops",
        "cluster_trail_hops",
        "exchange_cashout_hops",
        "multi_input_clustering",
        "collector_family_reach",
    )},
    **{name: getattr(investigation, name) for name in (
        "actor_directory",
        "tag_history",
        "family_income_usd",
        "ransom_destinations",
        "ledger_store_build",
    )},
    **{name: getattr(tracing, name) for name in ("spend_receipt_matching", "change_output_clustering", "peeling_chains", "timed_money_trails")},
    **{name: getattr(campaigns, name) for name in ("typical_ransom_amounts", "campaign_periods")},
    **{name: getattr(models, name) for name in ("cluster_category_classifier", "family_address_classifier")},
    "extraction_job": job.extraction_job_query,
    "report_compaction": job.report_compaction,
    "report_snapshot": job.report_snapshot,
    "report_csv_sink": job.report_csv_sink,
    "report_header_sidecar": job.report_header_sidecar,
    "ledger_table_scan": job.ledger_table_scan,
}
