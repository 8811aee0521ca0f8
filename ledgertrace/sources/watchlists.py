"""Watchlists kept as headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertrace.functions.columns import null_if_empty
from ledgertrace.operators.watchlist import watchlist_pairs

REQUIRED_COLUMNS = ("address", "family")

# Reader settings that keep text exactly as written: no trimming, quotes
# escaped by doubling, every column read as text.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


class MissingWatchlistColumn(ValueError):
    """The CSV header lacks a column a watchlist needs."""


def read_watchlist_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a headed CSV watchlist and reduce it to distinct (address, family) pairs.

    Columns are taken by header name, in any order, and extra columns are
    ignored.  Values keep their exact text; an empty field reads as NULL.
    """
    raw = spark.read.options(**{**CSV_READ_OPTIONS, **options}).csv(path)
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    if missing:
        raise MissingWatchlistColumn(f"{path}: header lacks {missing}")
    cleaned = raw.select(*(null_if_empty(c).alias(c) for c in REQUIRED_COLUMNS))
    return watchlist_pairs(cleaned)
