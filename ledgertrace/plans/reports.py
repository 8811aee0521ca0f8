"""The watchlist reports as queries over a folder of tables.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns the report as a lazy DataFrame.
Beside each one is a reference SQL text stating the same result flatly over
the stored tables (legs unnested in SQL, no shared structure with the Spark
path); the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertrace.plans.extraction import Extraction


def _report(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Extraction.open(spark, root).report(name)


# -- shared SQL fragments -----------------------------------------------------

FILTERED_SEEDS_CTE = """filtered_seeds AS (
    SELECT DISTINCT address, family FROM seed_addresses
    WHERE family IS NOT NULL AND family NOT IN ('Unknown', 'Ransomware'))"""

MEMBERS_CTE = FILTERED_SEEDS_CTE + """,
seeded AS (
    SELECT s.address, s.family, c.cluster
    FROM filtered_seeds s LEFT JOIN address_clusters c ON s.address = c.address),
members AS (
    SELECT address, family, cluster FROM seeded
    UNION
    SELECT c.address, k.family, c.cluster
    FROM (SELECT DISTINCT cluster, family FROM seeded WHERE cluster IS NOT NULL) k
    JOIN address_clusters c ON c.cluster = k.cluster)"""

COLLECTOR_MEMBERS_CTE = """members AS (
    SELECT w.address, w.family, c.cluster
    FROM (SELECT DISTINCT address, family FROM collector_addresses) w
    LEFT JOIN address_clusters c ON w.address = c.address)"""

CLUSTER_TAGS_CTE = """cluster_tags AS (
    SELECT c.cluster, count(t.tag) AS tag_count,
           coalesce(string_agg(DISTINCT t.tag, '|' ORDER BY t.tag), '') AS tags,
           coalesce(string_agg(DISTINCT t.actor_category, '|' ORDER BY t.actor_category), '') AS categories
    FROM tags t JOIN address_clusters c ON t.address = c.address
    WHERE t.source IN ('labelwiki.example', 'chainlabels.example')
    GROUP BY c.cluster)"""


def legs_cte(side: str, name: str = "legs", source: str = "ledger_txs") -> str:
    """Flat legs of one side: tx_hash (bytes), height, timestamp, address, value."""
    return f"""{name} AS (
    SELECT tx_hash, height, "timestamp", struct_extract(leg, 'address') AS address,
           struct_extract(leg, 'value') AS value
    FROM (SELECT tx_hash, height, "timestamp", unnest({side}) AS leg FROM {source}))"""


RELATIONS_CTE = """rel AS (
    SELECT r.dst_address, m.address, m.family, m.cluster AS src_cluster,
           struct_extract(r.estimated_value, 'usd') AS estimated_value_usd,
           struct_extract(r.estimated_value, 'satoshi') AS estimated_value_satoshi,
           r.no_transactions, c.cluster AS dst_cluster
    FROM members m JOIN address_relations r ON r.src_address = m.address
    LEFT JOIN address_clusters c ON c.address = r.dst_address)"""

_ADDRESS_STATS_SELECT = """SELECT m.address, m.family, m.cluster, a.no_incoming_txs, a.no_outgoing_txs,
       struct_extract(a.first_tx, 'timestamp') AS first_tx,
       struct_extract(a.last_tx, 'timestamp') AS last_tx,
       struct_extract(a.total_received, 'satoshi') AS total_received_satoshi,
       struct_extract(a.total_received, 'usd') AS total_received_usd
FROM members m JOIN addresses a ON m.address = a.address"""

_CLUSTER_STATS_SELECT = """SELECT k.cluster, k.no_addresses, k.no_incoming_txs, k.no_outgoing_txs,
       struct_extract(k.first_tx, 'timestamp') AS first_tx,
       struct_extract(k.last_tx, 'timestamp') AS last_tx,
       struct_extract(k.total_received, 'satoshi') AS total_received_satoshi,
       struct_extract(k.total_received, 'usd') AS total_received_usd
FROM clusters k WHERE k.cluster IN (SELECT cluster FROM members WHERE cluster IS NOT NULL)"""


def _payments_sql(side: str) -> str:
    return f"""WITH {MEMBERS_CTE},
{legs_cte(side)}
SELECT l.address, lower(hex(l.tx_hash)) AS tx_hash, l."timestamp", l.value AS value_satoshi, m.family, m.cluster
FROM legs l JOIN members m ON l.address = m.address"""


# -- seed reports -------------------------------------------------------------

EXPAND_WATCHLIST_SQL = f"WITH {MEMBERS_CTE}\nSELECT address, family, cluster FROM members"

EXPANDED_ADDRESSES_STATS_SQL = f"WITH {MEMBERS_CTE}\n{_ADDRESS_STATS_SELECT}"

EXPANDED_TXS_INCOMING_SQL = _payments_sql("outputs")

EXPANDED_TXS_OUTGOING_SQL = _payments_sql("inputs")

EXPANDED_REL_OUTGOING_SQL = f"WITH {MEMBERS_CTE},\n{RELATIONS_CTE}\nSELECT * FROM rel"

EXPANDED_REL_OUTGOING_CLUSTER_TAGS_SQL = f"""WITH {MEMBERS_CTE},
{RELATIONS_CTE},
{CLUSTER_TAGS_CTE}
SELECT * FROM cluster_tags WHERE cluster IN (SELECT dst_cluster FROM rel WHERE dst_cluster IS NOT NULL)"""

EXPANDED_ADDRESSES_CLUSTER_TAGS_SQL = f"""WITH {MEMBERS_CTE},
{CLUSTER_TAGS_CTE}
SELECT * FROM cluster_tags WHERE cluster IN (SELECT cluster FROM members WHERE cluster IS NOT NULL)"""

EXPANDED_ADDRESSES_CLUSTER_STATS_SQL = f"WITH {MEMBERS_CTE}\n{_CLUSTER_STATS_SELECT}"

# -- collector reports --------------------------------------------------------

COLLECTOR_ADDRESSES_W_CLUSTER_SQL = f"WITH {COLLECTOR_MEMBERS_CTE}\nSELECT address, family, cluster FROM members"

COLLECTOR_ADDRESSES_STATS_SQL = f"WITH {COLLECTOR_MEMBERS_CTE}\n{_ADDRESS_STATS_SELECT}"

COLLECTOR_CLUSTER_TAGS_SQL = f"""WITH {COLLECTOR_MEMBERS_CTE},
{CLUSTER_TAGS_CTE}
SELECT * FROM cluster_tags WHERE cluster IN (SELECT cluster FROM members WHERE cluster IS NOT NULL)"""

COLLECTOR_CLUSTER_STATS_SQL = f"WITH {COLLECTOR_MEMBERS_CTE}\n{_CLUSTER_STATS_SELECT}"

COLLECTOR_REL_OUTGOING_SQL = f"WITH {COLLECTOR_MEMBERS_CTE},\n{RELATIONS_CTE}\nSELECT * FROM rel"

COLLECTOR_REL_OUTGOING_CLUSTER_TAGS_SQL = f"""WITH {COLLECTOR_MEMBERS_CTE},
{RELATIONS_CTE},
{CLUSTER_TAGS_CTE}
SELECT * FROM cluster_tags WHERE cluster IN (SELECT dst_cluster FROM rel WHERE dst_cluster IS NOT NULL)"""

BLOCKCHAIN_STATS_SQL = """SELECT
    (SELECT max(height) FROM ledger_txs) AS blocks,
    (SELECT count(*) FROM ledger_txs) AS transactions,
    (SELECT count(*) FROM addresses) AS addresses,
    (SELECT count(*) FROM clusters) AS clusters,
    (SELECT count(*) FROM address_relations) AS address_rel,
    (SELECT count(*) FROM cluster_relations) AS cluster_rel"""


def expanded_addresses_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime figures of every widened seed address, per family."""
    return _report(spark, root, "expanded_addresses_stats")


def expanded_txs_incoming(spark: SparkSession, root: str) -> DataFrame:
    """Every payment received by a widened seed address: one row per output leg, per family."""
    return _report(spark, root, "expanded_txs_incoming")


def expanded_txs_outgoing(spark: SparkSession, root: str) -> DataFrame:
    """Every spend by a widened seed address: one row per input leg, per family."""
    return _report(spark, root, "expanded_txs_outgoing")


def expanded_rel_outgoing(spark: SparkSession, root: str) -> DataFrame:
    """One-hop payment edges leaving widened seed addresses, with both clusters."""
    return _report(spark, root, "expanded_rel_outgoing")


def expanded_rel_outgoing_cluster_tags(spark: SparkSession, root: str) -> DataFrame:
    """Cluster tags of the clusters that widened seed addresses paid."""
    return _report(spark, root, "expanded_rel_outgoing_cluster_tags")


def expanded_addresses_cluster_tags(spark: SparkSession, root: str) -> DataFrame:
    """Cluster tags of every cluster holding a widened seed address."""
    return _report(spark, root, "expanded_addresses_cluster_tags")


def expanded_addresses_cluster_stats(spark: SparkSession, root: str) -> DataFrame:
    """Size and lifetime figures of every cluster holding a widened seed address."""
    return _report(spark, root, "expanded_addresses_cluster_stats")


def collector_addresses_w_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Each collector pair with its cluster; nothing filtered or widened."""
    return _report(spark, root, "collector_addresses_w_cluster")


def collector_addresses_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime figures of each collector address."""
    return _report(spark, root, "collector_addresses_stats")


def collector_cluster_tags(spark: SparkSession, root: str) -> DataFrame:
    """Cluster tags of each cluster holding a collector."""
    return _report(spark, root, "collector_cluster_tags")


def collector_cluster_stats(spark: SparkSession, root: str) -> DataFrame:
    """Size and lifetime figures of every cluster holding a collector."""
    return _report(spark, root, "collector_cluster_stats")


def collector_rel_outgoing(spark: SparkSession, root: str) -> DataFrame:
    """One-hop payment edges leaving collector addresses, with both clusters."""
    return _report(spark, root, "collector_rel_outgoing")


def collector_rel_outgoing_cluster_tags(spark: SparkSession, root: str) -> DataFrame:
    """Cluster tags of the clusters that collectors paid."""
    return _report(spark, root, "collector_rel_outgoing_cluster_tags")


def blockchain_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row: highest block height and the row counts of five ledger tables."""
    return _report(spark, root, "blockchain_stats")


def expand_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Filtered seeds widened to every address of their clusters."""
    return Extraction.open(spark, root).members
