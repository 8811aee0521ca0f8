"""The bundle of ledger tables and watchlists a job reads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertrace import schemas
from ledgertrace.sources.tables import read_table, table_path
from ledgertrace.sources.watchlists import read_watchlist_csv


@dataclass
class Ledger:
    """Lazily scanned tables under one root.

    Each property returns a fresh typed scan, conformed to the declared
    schema; Catalyst prunes columns and pushes filters into it.  ``format``
    and ``options`` are passed to every scan, so the same bundle reads Parquet
    files (the default, ``<root>/<name>.parquet``) or another connector.

    ``sources`` says where single tables differ: by table name, any of
    ``path``, ``format`` and ``options``.  A watchlist of format ``csv`` is a
    headed CSV file with the columns address and family.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    sources: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, tables: str | Ledger) -> Ledger:
        """``tables`` itself, or the Parquet tables under that folder."""
        return tables if isinstance(tables, Ledger) else cls(spark, tables)

    def location(self, name: str) -> str | None:
        """The path a table is read from; None for a connector that is told by its options."""
        source = self.sources.get(name, {})
        return source.get("path") or (table_path(self.root, name, source.get("format", self.format)) if self.root else None)

    def table(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        source = self.sources.get(name, {})
        form, options = source.get("format", self.format), source.get("options", self.options)
        if name in schemas.WATCHLIST_TABLES and form == "csv":
            pairs = read_watchlist_csv(self.spark, self.location(name), **options)
            rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.WATCHLIST_TABLES[name].fields if f.name not in pairs.columns]
            return pairs.select("*", *rest)
        return read_table(self.spark, name, path=self.location(name), format=form, options=options, columns=columns)

    @property
    def txs(self) -> DataFrame:
        return self.table("ledger_txs")

    @property
    def address_clusters(self) -> DataFrame:
        return self.table("address_clusters")

    @property
    def addresses(self) -> DataFrame:
        return self.table("addresses")

    @property
    def clusters(self) -> DataFrame:
        return self.table("clusters")

    @property
    def address_relations(self) -> DataFrame:
        return self.table("address_relations")

    @property
    def cluster_relations(self) -> DataFrame:
        return self.table("cluster_relations")

    @property
    def tags(self) -> DataFrame:
        return self.table("tags")

    @property
    def seeds(self) -> DataFrame:
        return self.table("seed_addresses")

    @property
    def collectors(self) -> DataFrame:
        return self.table("collector_addresses")
