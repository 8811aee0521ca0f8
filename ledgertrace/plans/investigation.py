"""Queries that follow actors and money further than the reports, and the store built from raw transactions.

Each function takes a session and the folder holding the tables.  The ``*_SQL`` constants state the same
results in plain SQL over the stored tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertrace.operators import actors, attribution, income, ledger
from ledgertrace.operators.store import build_store
from ledgertrace.plans.analytics import DEDUP_CTE
from ledgertrace.plans.extraction import Extraction
from ledgertrace.plans.graphs import MULTI_INPUT_CLUSTERING_SQL
from ledgertrace.plans.reports import MEMBERS_CTE, legs_cte
from ledgertrace.session import materialize, work_dir
from ledgertrace.sources.ledger import Ledger

DESTINATION_PAYMENTS = 6

ACTOR_DIRECTORY_SQL = r"""WITH named AS (
    SELECT address, tag, trim(regexp_replace(strip_accents(lower(tag)), '\s+', ' ', 'g')) AS actor
    FROM tags WHERE source IN ('labelwiki.example', 'chainlabels.example') AND tag IS NOT NULL),
owned AS (SELECT DISTINCT n.actor, c.cluster FROM named n JOIN address_clusters c ON c.address = n.address),
figures AS (
    SELECT o.actor, count(DISTINCT o.cluster) AS clusters, sum(k.no_addresses) AS cluster_addresses,
           sum(struct_extract(k.total_received, 'satoshi')) AS received
    FROM owned o LEFT JOIN clusters k ON k.cluster = o.cluster GROUP BY o.actor)
SELECT n.actor, count(DISTINCT n.tag) AS spellings, count(DISTINCT n.address) AS addresses,
       coalesce(any_value(f.clusters), 0) AS clusters,
       CAST(coalesce(any_value(f.cluster_addresses), 0) AS BIGINT) AS cluster_addresses,
       CAST(coalesce(any_value(f.received), 0) AS BIGINT) AS received
FROM named n LEFT JOIN figures f ON f.actor = n.actor WHERE n.actor <> '' GROUP BY n.actor"""


def actor_directory(spark: SparkSession, root: str) -> DataFrame:
    """The actors named by trusted tags, with their spellings, addresses, clusters and lifetime money."""
    lg = Ledger(spark, root)
    return actors.actor_directory(attribution.trusted_tags(lg.tags), lg.address_clusters, lg.clusters)


TAG_HISTORY_SQL = """WITH said AS (
    SELECT address, source, "timestamp" AS said_at,
           coalesce(string_agg(DISTINCT tag, '|' ORDER BY tag), '') AS tags,
           coalesce(string_agg(DISTINCT actor_category, '|' ORDER BY actor_category), '') AS categories
    FROM tags WHERE "timestamp" IS NOT NULL GROUP BY ALL),
flagged AS (
    SELECT *, CAST(lag((tags, categories)) OVER w IS DISTINCT FROM (tags, categories) AS INTEGER) AS news
    FROM said WINDOW w AS (PARTITION BY address, source ORDER BY said_at)),
periods AS (SELECT *, sum(news) OVER (PARTITION BY address, source ORDER BY said_at) AS period FROM flagged),
joined AS (
    SELECT address, source, period, min(said_at) AS valid_from, any_value(tags) AS tags, any_value(categories) AS categories,
           count(*) AS statements
    FROM periods GROUP BY address, source, period)
SELECT address, source, valid_from, lead(valid_from) OVER (PARTITION BY address, source ORDER BY period) AS valid_to,
       tags, categories, statements FROM joined"""


def tag_history(spark: SparkSession, root: str) -> DataFrame:
    """How each source's attribution of an address changed over time."""
    return actors.tag_history(Ledger(spark, root).tags)


FAMILY_INCOME_USD_SQL = f"""WITH {MEMBERS_CTE},
{DEDUP_CTE},
{legs_cte('outputs', 'outs', 'dedup')},
{legs_cte('inputs', 'ins', 'dedup')},
own AS (SELECT DISTINCT m.family, i.tx_hash FROM ins i JOIN members m ON m.address = i.address),
paid AS (
    SELECT m.family, o."timestamp" // 86400 AS day, coalesce(o.value, 0) AS value
    FROM outs o JOIN (SELECT DISTINCT family, address FROM members) m ON m.address = o.address
    WHERE NOT EXISTS (SELECT 1 FROM own WHERE own.family = m.family AND own.tx_hash = o.tx_hash)),
rates AS (
    SELECT first_tx."timestamp" // 86400 AS rate_day, sum(total_received.usd) / sum(total_received.satoshi) AS rate
    FROM addresses
    WHERE no_incoming_txs = 1 AND no_outgoing_txs = 0 AND total_received.usd IS NOT NULL AND total_received.satoshi > 0
    GROUP BY rate_day)
SELECT family, count(*) AS payments, CAST(sum(value) AS BIGINT) AS satoshi, sum(value * rate) AS usd,
       count(*) FILTER (WHERE rate IS NULL) AS unpriced
FROM paid ASOF LEFT JOIN rates ON paid.day >= rates.rate_day GROUP BY family"""


def family_income_usd(spark: SparkSession, root: str) -> DataFrame:
    """What each family received from outside, in US dollars at the time of payment."""
    ex = Extraction.open(spark, root)
    return income.family_income(ex.members, ledger.replay_dedup(ex.ledger.txs), income.daily_rates(ex.ledger.addresses))


def ransom_destinations(spark: SparkSession, root: str, k: int = DESTINATION_PAYMENTS) -> DataFrame:
    """Where each family's money ended up within ``k`` payments: at tagged actors, unspent or still moving."""
    ex = Extraction.open(spark, root)
    tagged = ex.tags_by_cluster.where(F.col("categories") != "").select("cluster")
    at_actors = materialize(ex.ledger.address_clusters.join(tagged, "cluster").select("address", "cluster"))
    members = ex.members.select("family", "address").distinct()
    received = ex.ledger.addresses.select("address", F.col("total_received.satoshi").alias("satoshi"))
    return income.money_destinations(members.join(received, "address", "left"), ex.ledger.address_relations, at_actors, k)


LEDGER_STORE_BUILD_SQL = f"""WITH {DEDUP_CTE},
owners AS ({MULTI_INPUT_CLUSTERING_SQL.replace("ledger_txs", "dedup")}),
{legs_cte('outputs', 'outs', 'dedup')},
{legs_cte('inputs', 'ins', 'dedup')},
payers AS (SELECT DISTINCT i.tx_hash, i.address, o.representative FROM ins i JOIN owners o ON o.address = i.address),
payees AS (
    SELECT DISTINCT p.tx_hash, p.address, o.representative FROM outs p LEFT JOIN owners o ON o.address = p.address
    WHERE p.address IS NOT NULL),
sides AS (SELECT *, 'in' AS side FROM payers UNION ALL SELECT *, 'out' FROM payees),
pairs AS (
    SELECT i.tx_hash, i.address AS src, o.address AS dst, i.representative AS src_owner, o.representative AS dst_owner
    FROM payers i JOIN payees o ON o.tx_hash = i.tx_hash)
SELECT 'address_clusters' AS "table", count(*) AS rows, CAST(NULL AS BIGINT) AS transactions FROM owners
UNION ALL SELECT 'addresses', count(DISTINCT address), count(*) FROM sides
UNION ALL SELECT 'clusters', count(DISTINCT representative), count(DISTINCT (representative, side, tx_hash))
FROM sides WHERE representative IS NOT NULL
UNION ALL SELECT 'address_relations', count(DISTINCT (src, dst)), count(DISTINCT (src, dst, tx_hash)) FROM pairs
UNION ALL SELECT 'cluster_relations', count(DISTINCT (src_owner, dst_owner)), count(DISTINCT (src_owner, dst_owner, tx_hash))
FROM pairs WHERE dst_owner IS NOT NULL"""


def ledger_store_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the precomputed tables from the transactions alone; the size of each and the sum of its counts."""
    tables = build_store(ledger.replay_dedup(Ledger(spark, root).txs), work_dir(spark, "store"))
    both_ways = F.col("no_incoming_txs").cast("bigint") + F.col("no_outgoing_txs")
    counts = {"address_clusters": F.lit(None).cast("bigint"), "addresses": both_ways, "clusters": both_ways}
    parts = [
        table.agg(
            F.lit(name).alias("table"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(counts.get(name, F.col("no_transactions"))).cast("bigint").alias("transactions"),
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
