"""Queries that trace money through transactions and owners, coin by coin and in the order of the ledger.

Each function takes a session and the folder holding the tables.  The ``*_SQL`` constants state the same
results in plain SQL over the stored tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertrace.functions.columns import hash_hex
from ledgertrace.operators import peeling
from ledgertrace.operators.actors import tagged_actors
from ledgertrace.operators.attribution import trusted_tags
from ledgertrace.operators.change import change_clusters
from ledgertrace.operators.ledger import replay_dedup
from ledgertrace.operators.matching import match_spends
from ledgertrace.operators.trails import earliest_arrivals
from ledgertrace.plans.analytics import DEDUP_CTE
from ledgertrace.plans.extraction import Extraction
from ledgertrace.plans.reports import CLUSTER_TAGS_CTE, MEMBERS_CTE, legs_cte
from ledgertrace.session import materialize
from ledgertrace.sources.ledger import Ledger

SPEND_RECEIPT_MATCHING_SQL = f"""WITH {DEDUP_CTE},
legs AS (
    SELECT height, tx_hash, 0 AS spend, unnest(outputs) AS l, generate_subscripts(outputs, 1) - 1 AS leg FROM dedup
    UNION ALL
    SELECT height, tx_hash, 1, unnest(inputs), generate_subscripts(inputs, 1) - 1 FROM dedup),
events AS (SELECT height, tx_hash, spend, leg, l.address AS address, l.value AS value FROM legs WHERE l.address IS NOT NULL AND l.value > 0),
sums AS (
    SELECT *, sum(value * (1 - spend)) OVER w AS received, sum(value * spend) OVER w AS spent
    FROM events WINDOW w AS (PARTITION BY address ORDER BY height, spend, tx_hash, leg)),
lacks AS (
    SELECT *, greatest(0, max(spent - received) OVER w) AS lack,
           greatest(0, max(spent - received) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS lack_before
    FROM sums WINDOW w AS (PARTITION BY address ORDER BY height, spend, tx_hash, leg)),
receipts AS (SELECT address, tx_hash, leg, received - value AS a, received AS b FROM lacks WHERE spend = 0),
spends AS (SELECT address, tx_hash, leg, value, spent - value - coalesce(lack_before, 0) AS a, spent - lack AS b FROM lacks WHERE spend = 1),
used AS (SELECT address, max(b) AS b FROM spends GROUP BY address),
matched AS (
    SELECT r.address, r.tx_hash AS received_tx, r.leg AS received_leg, s.tx_hash AS spent_tx, s.leg AS spent_leg,
           least(r.b, s.b) - greatest(r.a, s.a) AS satoshi
    FROM receipts r JOIN spends s ON s.address = r.address AND s.a < r.b AND s.b > r.a AND s.b > s.a
    UNION ALL
    SELECT r.address, r.tx_hash, r.leg, NULL, NULL, r.b - greatest(r.a, coalesce(u.b, 0))
    FROM receipts r LEFT JOIN used u ON u.address = r.address WHERE r.b > coalesce(u.b, 0)
    UNION ALL
    SELECT address, NULL, NULL, tx_hash, leg, value - (b - a) FROM spends WHERE value > b - a)
SELECT address, lower(hex(received_tx)) AS received_tx, CAST(received_leg AS INTEGER) AS received_leg,
       lower(hex(spent_tx)) AS spent_tx, CAST(spent_leg AS INTEGER) AS spent_leg, CAST(satoshi AS BIGINT) AS satoshi
FROM matched"""


def spend_receipt_matching(spark: SparkSession, root: str) -> DataFrame:
    """Which received money each spend of an address used up, oldest first."""
    return match_spends(replay_dedup(Ledger(spark, root).txs))


def change_output_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Ownership clusters widened by change outputs, without joining two known actors."""
    lg = Ledger(spark, root)
    return change_clusters(replay_dedup(lg.txs), tagged_actors(trusted_tags(lg.tags)).select("address", "actor"))


PEELING_CHAINS_SQL = f"""WITH RECURSIVE {DEDUP_CTE},
{MEMBERS_CTE},
{legs_cte('outputs', 'outs', 'dedup')},
{legs_cte('inputs', 'ins', 'dedup')},
payers AS (
    SELECT tx_hash, min(address) AS payer FROM ins GROUP BY tx_hash
    HAVING count(address) = count(*) AND count(DISTINCT address) = 1),
payees AS (
    SELECT tx_hash, any_value(height) AS height, arg_max(address, value) AS rest, max(value) AS remainder, min(value) AS peeled
    FROM outs GROUP BY tx_hash HAVING count(*) = 2 AND count(address) = 2 AND count(value) = 2 AND min(value) > 0 AND min(value) < max(value)),
steps AS (SELECT * FROM payers JOIN payees USING (tx_hash)),
fresh AS (
    SELECT address FROM outs GROUP BY address HAVING count(*) = 1
    INTERSECT SELECT address FROM ins GROUP BY address HAVING count(DISTINCT tx_hash) = 1),
links AS (
    SELECT a.tx_hash AS before, b.tx_hash AS node FROM steps a JOIN steps b ON b.payer = a.rest AND b.height >= a.height
    WHERE a.rest IN (SELECT address FROM fresh)),
walk(first, node, place) AS (
    SELECT before, before, 0 FROM links WHERE before NOT IN (SELECT node FROM links)
    UNION ALL
    SELECT w.first, l.node, w.place + 1 FROM walk w JOIN links l ON l.before = w.node)
SELECT lower(hex(w.first)) AS first_tx, lower(hex(arg_max(s.tx_hash, w.place))) AS last_tx, count(*) AS steps,
       CAST(sum(s.peeled) AS BIGINT) AS peeled, arg_max(s.remainder, w.place) AS remainder,
       coalesce((SELECT string_agg(DISTINCT m.family, '|' ORDER BY m.family) FROM walk v JOIN steps p ON p.tx_hash = v.node
                 JOIN members m ON m.address = p.payer WHERE v.first = w.first), '') AS families
FROM walk w JOIN steps s ON s.tx_hash = w.node GROUP BY w.first"""


def peeling_chains(spark: SparkSession, root: str) -> DataFrame:
    """Chains of transactions that each pay out a small part and pass the rest on to a fresh address."""
    ex = Extraction.open(spark, root)
    return peeling.peeling_chains(replay_dedup(ex.ledger.txs), ex.members)


TIMED_MONEY_TRAILS_SQL = f"""WITH RECURSIVE {DEDUP_CTE},
{MEMBERS_CTE},
{CLUSTER_TAGS_CTE},
{legs_cte('outputs', 'outs', 'dedup')},
{legs_cte('inputs', 'ins', 'dedup')},
own AS (SELECT DISTINCT family, address FROM members WHERE address IS NOT NULL),
places AS (SELECT c.address, t.categories FROM address_clusters c JOIN cluster_tags t ON t.cluster = c.cluster),
payments AS (
    SELECT DISTINCT i.address AS payer, o.address AS payee, o.height, o.tx_hash
    FROM ins i JOIN outs o ON o.tx_hash = i.tx_hash
    WHERE i.address IS NOT NULL AND i.value > 0 AND o.address IS NOT NULL AND o.value > 0),
walk(family, address, height, tx_hash) AS (
    SELECT family, address, -1, CAST(NULL AS BLOB) FROM own
    UNION
    SELECT w.family, p.payee, p.height, p.tx_hash
    FROM walk w JOIN payments p ON p.payer = w.address AND p.height >= w.height
    WHERE (w.height = -1 OR w.address NOT IN (SELECT address FROM places WHERE categories <> ''))
      AND NOT EXISTS (SELECT 1 FROM own WHERE own.family = w.family AND own.address = p.payee))
SELECT w.family, w.address, CAST(w.height AS INTEGER) AS height, lower(hex(min(w.tx_hash))) AS tx_hash, any_value(p.categories) AS categories
FROM walk w LEFT JOIN places p ON p.address = w.address
WHERE w.height >= 0 AND w.height = (SELECT min(v.height) FROM walk v WHERE v.family = w.family AND v.address = w.address)
GROUP BY w.family, w.address, w.height"""


def timed_money_trails(spark: SparkSession, root: str) -> DataFrame:
    """When each family's money first could reach each address, with the categories of the actor behind it."""
    ex = Extraction.open(spark, root)
    categories = ex.tags_by_cluster.select("cluster", "categories")
    places = materialize(ex.ledger.address_clusters.join(categories, "cluster").select("address", "categories"))
    reached = earliest_arrivals(ex.members, replay_dedup(ex.ledger.txs), places.where(F.col("categories") != ""), about=places)
    return reached.select("family", "address", "height", hash_hex("tx_hash").alias("tx_hash"), "categories")
