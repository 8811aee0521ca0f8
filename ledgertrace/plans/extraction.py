"""The watchlist extraction: seeds widened to clusters, collectors looked up, 13 reports.

:class:`Extraction` composes the operators and owns the intermediates that
several reports share: the widened seeds, the collectors with clusters, the
cluster tags and both sets of outgoing edges.  Each is built once, on first
use, and written to the checkpoint folder, which cuts its lineage, so a lost
executor never re-scans the ledger, and tells Spark its size, from which it
picks the joins with ledger-sized tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgertrace.operators import attribution, flows, stats, watchlist
from ledgertrace.session import materialize
from ledgertrace.sources.ledger import Ledger

# The watchlist reports, in the order the job writes them.
SEED_REPORTS = (
    "expanded_addresses_stats",
    "expanded_txs_incoming",
    "expanded_txs_outgoing",
    "expanded_rel_outgoing",
    "expanded_rel_outgoing_cluster_tags",
    "expanded_addresses_cluster_tags",
    "expanded_addresses_cluster_stats",
)
COLLECTOR_REPORTS = (
    "collector_addresses_w_cluster",
    "collector_addresses_stats",
    "collector_cluster_tags",
    "collector_cluster_stats",
    "collector_rel_outgoing",
    "collector_rel_outgoing_cluster_tags",
)
WATCHLIST_REPORTS = SEED_REPORTS + COLLECTOR_REPORTS


class Extraction:
    """Shared intermediates and the reports built from them."""

    def __init__(
        self,
        ledger: Ledger,
        denied_families: Iterable[str] = watchlist.DENIED_FAMILIES,
        trusted_sources: Iterable[str] = attribution.TRUSTED_SOURCES,
    ) -> None:
        self.ledger = ledger
        self.denied_families = tuple(denied_families)
        self.trusted_sources = tuple(trusted_sources)

    @classmethod
    def open(cls, spark: SparkSession, root: str, **kwargs) -> "Extraction":
        return cls(Ledger(spark, root), **kwargs)

    # -- shared intermediates -------------------------------------------------

    @cached_property
    def filtered_seeds(self) -> DataFrame:
        return watchlist.exclude_families(self.ledger.seeds, self.denied_families)

    @cached_property
    def members(self) -> DataFrame:
        """Seeds widened to their clusters: (address, family, cluster)."""
        return materialize(watchlist.expand_watchlist(self.filtered_seeds, self.ledger.address_clusters))

    @cached_property
    def collector_members(self) -> DataFrame:
        """Collectors with their clusters, neither filtered nor widened."""
        pairs = watchlist.watchlist_pairs(self.ledger.collectors)
        return materialize(watchlist.attach_clusters(pairs, self.ledger.address_clusters))

    @cached_property
    def tags_by_cluster(self) -> DataFrame:
        trusted = attribution.trusted_tags(self.ledger.tags, self.trusted_sources)
        return materialize(attribution.cluster_tags(trusted, self.ledger.address_clusters))

    def _relations(self, members: DataFrame) -> DataFrame:
        return flows.outgoing_relations(members, self.ledger.address_relations, self.ledger.address_clusters)

    @cached_property
    def seed_relations(self) -> DataFrame:
        """One-hop edges leaving the widened seeds, with both clusters."""
        return self._relations(self.members)

    @cached_property
    def collector_relations(self) -> DataFrame:
        """One-hop edges leaving the collectors, with both clusters."""
        return self._relations(self.collector_members)

    # Intermediates each report needs, so they can be built before reports run concurrently.
    NEEDS = {
        "expanded_addresses_stats": ("members",),
        "expanded_txs_incoming": ("members",),
        "expanded_txs_outgoing": ("members",),
        "expanded_rel_outgoing": ("members", "seed_relations"),
        "expanded_rel_outgoing_cluster_tags": ("members", "seed_relations", "tags_by_cluster"),
        "expanded_addresses_cluster_tags": ("members", "tags_by_cluster"),
        "expanded_addresses_cluster_stats": ("members",),
        "collector_addresses_w_cluster": ("collector_members",),
        "collector_addresses_stats": ("collector_members",),
        "collector_cluster_tags": ("collector_members", "tags_by_cluster"),
        "collector_cluster_stats": ("collector_members",),
        "collector_rel_outgoing": ("collector_members", "collector_relations"),
        "collector_rel_outgoing_cluster_tags": ("collector_members", "collector_relations", "tags_by_cluster"),
        "blockchain_stats": (),
    }

    def prepare(self, reports: Iterable[str]) -> None:
        """Build, once and in this thread, every shared intermediate the reports need."""
        for name in reports:
            for intermediate in self.NEEDS[name]:
                getattr(self, intermediate)

    # -- reports --------------------------------------------------------------

    def report(self, name: str) -> DataFrame:
        try:
            build: Callable[[], DataFrame] = getattr(self, f"_{name}")
        except AttributeError:
            raise KeyError(f"unknown report {name!r}") from None
        return build()

    def _expanded_addresses_stats(self) -> DataFrame:
        return stats.address_stats(self.members, self.ledger.addresses)

    def _expanded_txs_incoming(self) -> DataFrame:
        return flows.incoming_payments(self.members, self.ledger.txs)

    def _expanded_txs_outgoing(self) -> DataFrame:
        return flows.outgoing_payments(self.members, self.ledger.txs)

    def _expanded_rel_outgoing(self) -> DataFrame:
        return self.seed_relations

    def _expanded_rel_outgoing_cluster_tags(self) -> DataFrame:
        return attribution.counterparty_tags(self.seed_relations, self.tags_by_cluster)

    def _expanded_addresses_cluster_tags(self) -> DataFrame:
        return attribution.member_cluster_tags(self.members, self.tags_by_cluster)

    def _expanded_addresses_cluster_stats(self) -> DataFrame:
        return stats.cluster_stats(self.members, self.ledger.clusters)

    def _collector_addresses_w_cluster(self) -> DataFrame:
        return self.collector_members

    def _collector_addresses_stats(self) -> DataFrame:
        return stats.address_stats(self.collector_members, self.ledger.addresses)

    def _collector_cluster_tags(self) -> DataFrame:
        return attribution.member_cluster_tags(self.collector_members, self.tags_by_cluster)

    def _collector_cluster_stats(self) -> DataFrame:
        return stats.cluster_stats(self.collector_members, self.ledger.clusters)

    def _collector_rel_outgoing(self) -> DataFrame:
        return self.collector_relations

    def _collector_rel_outgoing_cluster_tags(self) -> DataFrame:
        return attribution.counterparty_tags(self.collector_relations, self.tags_by_cluster)

    def _blockchain_stats(self) -> DataFrame:
        lg = self.ledger
        return stats.ledger_summary(lg.txs, lg.addresses, lg.clusters, lg.address_relations, lg.cluster_relations)
