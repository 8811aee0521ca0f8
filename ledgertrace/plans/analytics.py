"""Analytic queries over the widened watchlist, the tags and the ledger.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over the stored tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertrace.operators import approx, asof, attribution, family, ledger, watchlist
from ledgertrace.plans.extraction import Extraction
from ledgertrace.plans.reports import (
    CLUSTER_TAGS_CTE,
    FILTERED_SEEDS_CTE,
    MEMBERS_CTE,
    RELATIONS_CTE,
    legs_cte,
)
from ledgertrace.session import work_dir
from ledgertrace.sources.ledger import Ledger

_MONTH_SQL = """strftime(epoch_ms(CAST("timestamp" AS BIGINT) * 1000), '%Y-%m')"""

_PAYMENTS_CTE = f"""{legs_cte('outputs')},
pay AS (
    SELECT l.address, lower(hex(l.tx_hash)) AS tx_hash, l."timestamp", l.value AS value_satoshi, m.family
    FROM legs l JOIN members m ON l.address = m.address)"""

def _comparable_sql(side: str) -> str:
    """Legs that sort by address and then value, NULL lowest."""
    known = "{'has_address': l.address IS NOT NULL, 'address': coalesce(l.address, ''), 'has_value': l.value IS NOT NULL, 'value': coalesce(l.value, 0)}"
    return f"list_transform({side}, lambda l: {known}) DESC NULLS LAST"


DEDUP_CTE = f"""dedup AS (
    SELECT tx_hash, height, "timestamp", inputs, outputs FROM (
        SELECT *, row_number() OVER (
            PARTITION BY tx_hash
            ORDER BY height DESC,
                     CAST(inputs IS NOT NULL AS INTEGER) + CAST(outputs IS NOT NULL AS INTEGER) DESC,
                     coalesce(len(inputs), 0) + coalesce(len(outputs), 0) DESC,
                     "timestamp" DESC, {_comparable_sql("inputs")}, {_comparable_sql("outputs")}) AS rn
        FROM ledger_txs)
    WHERE rn = 1)"""

_DEDUP_LEGS_CTE = f"""{DEDUP_CTE},
{legs_cte('outputs', 'outs', 'dedup')},
{legs_cte('inputs', 'ins', 'dedup')},
all_legs AS (
    SELECT tx_hash, "timestamp", address, value, 'out' AS side FROM outs WHERE address IS NOT NULL
    UNION ALL
    SELECT tx_hash, "timestamp", address, value, 'in' AS side FROM ins WHERE address IS NOT NULL)"""


# -- family analytics -----------------------------------------------------------

FAMILY_INFLOW_TOTALS_SQL = f"""WITH {MEMBERS_CTE},
{_PAYMENTS_CTE}
SELECT family, count(*) AS payments, count(DISTINCT tx_hash) AS transactions,
       count(DISTINCT address) AS addresses, CAST(sum(value_satoshi) AS BIGINT) AS satoshi,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM pay GROUP BY family"""

FAMILY_OUTFLOW_TOTALS_SQL = FAMILY_INFLOW_TOTALS_SQL.replace("unnest(outputs)", "unnest(inputs)")

FAMILY_MONTHLY_INFLOW_SQL = f"""WITH {MEMBERS_CTE},
{_PAYMENTS_CTE}
SELECT family, {_MONTH_SQL} AS month, count(*) AS payments, count(DISTINCT tx_hash) AS transactions,
       CAST(coalesce(sum(value_satoshi), 0) AS BIGINT) AS satoshi
FROM pay GROUP BY family, month"""

FAMILY_EXPANSION_SUMMARY_SQL = f"""WITH {MEMBERS_CTE},
s AS (SELECT family, count(*) AS seeds, count(cluster) AS clustered_seeds FROM seeded GROUP BY family),
w AS (SELECT family, count(DISTINCT cluster) AS clusters, count(*) AS members FROM members GROUP BY family)
SELECT s.family, s.seeds, s.clustered_seeds, coalesce(w.clusters, 0) AS clusters,
       coalesce(w.members, 0) AS members, CAST(coalesce(w.members, 0) AS DOUBLE) / s.seeds AS factor
FROM s LEFT JOIN w ON s.family = w.family"""

MULTI_FAMILY_CLUSTERS_SQL = f"""WITH {MEMBERS_CTE}
SELECT cluster, count(DISTINCT family) AS family_count,
       string_agg(DISTINCT family, '|' ORDER BY family) AS families, count(DISTINCT address) AS members
FROM members WHERE cluster IS NOT NULL
GROUP BY cluster HAVING count(DISTINCT family) >= 2"""

FAMILY_COUNTERPARTY_CATEGORIES_SQL = f"""WITH {MEMBERS_CTE},
{RELATIONS_CTE},
{CLUSTER_TAGS_CTE},
j AS (SELECT r.family, r.estimated_value_satoshi, r.estimated_value_usd, g.categories
      FROM rel r LEFT JOIN cluster_tags g ON g.cluster = r.dst_cluster),
e AS (SELECT family, estimated_value_satoshi, estimated_value_usd,
             unnest(CASE WHEN categories IS NULL OR categories = '' THEN [NULL::VARCHAR]
                         ELSE string_split(categories, '|') END) AS category
      FROM j)
SELECT family, category, count(*) AS edges, CAST(sum(estimated_value_satoshi) AS BIGINT) AS satoshi,
       sum(estimated_value_usd) AS usd
FROM e GROUP BY family, category"""

TOP_COUNTERPARTY_CLUSTERS_SQL = f"""WITH {MEMBERS_CTE},
{RELATIONS_CTE},
agg AS (SELECT family, dst_cluster, CAST(sum(estimated_value_satoshi) AS BIGINT) AS satoshi, count(*) AS edges
        FROM rel WHERE dst_cluster IS NOT NULL GROUP BY family, dst_cluster),
ranked AS (SELECT *, row_number() OVER (PARTITION BY family ORDER BY satoshi DESC NULLS LAST, dst_cluster) AS rk
           FROM agg)
SELECT family, CAST(rk AS INTEGER) AS rank, dst_cluster, satoshi, edges FROM ranked WHERE rk <= 10"""

COLLECTOR_INFLOW_FROM_FAMILIES_SQL = f"""WITH {MEMBERS_CTE},
{RELATIONS_CTE}
SELECT family, dst_address, count(*) AS edges, CAST(sum(no_transactions) AS BIGINT) AS no_transactions,
       CAST(sum(estimated_value_satoshi) AS BIGINT) AS satoshi
FROM rel WHERE dst_address IN (SELECT address FROM collector_addresses WHERE address IS NOT NULL)
GROUP BY family, dst_address"""

MEMBER_NET_FLOW_SQL = f"""WITH {MEMBERS_CTE},
{legs_cte('outputs', 'outs')},
{legs_cte('inputs', 'ins')},
r AS (SELECT m.address, m.family, sum(o.value) AS v FROM members m JOIN outs o ON o.address = m.address GROUP BY 1, 2),
s AS (SELECT m.address, m.family, sum(i.value) AS v FROM members m JOIN ins i ON i.address = m.address GROUP BY 1, 2)
SELECT m.address, m.family, m.cluster, CAST(coalesce(r.v, 0) AS BIGINT) AS received,
       CAST(coalesce(s.v, 0) AS BIGINT) AS spent, CAST(coalesce(r.v, 0) - coalesce(s.v, 0) AS BIGINT) AS net
FROM members m
LEFT JOIN r ON r.address = m.address AND r.family = m.family
LEFT JOIN s ON s.address = m.address AND s.family = m.family
WHERE m.address IS NOT NULL"""


def _extraction(spark: SparkSession, root: str) -> Extraction:
    return Extraction.open(spark, root)


def family_inflow_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per family: payments received by its widened addresses, transactions, addresses, satoshi, time range."""
    ex = _extraction(spark, root)
    return family.payment_totals(ex.report("expanded_txs_incoming"))


def family_outflow_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per family: spends by its widened addresses, transactions, addresses, satoshi, time range."""
    ex = _extraction(spark, root)
    return family.payment_totals(ex.report("expanded_txs_outgoing"))


def family_monthly_inflow(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payments received per family."""
    ex = _extraction(spark, root)
    return family.monthly_payments(ex.report("expanded_txs_incoming"))


def family_expansion_summary(spark: SparkSession, root: str) -> DataFrame:
    """How far clustering widened each family: seeds, clustered seeds, clusters, members, factor."""
    ex = _extraction(spark, root)
    seeded = watchlist.attach_clusters(ex.filtered_seeds, ex.ledger.address_clusters)
    return family.expansion_summary(seeded, ex.members)


def multi_family_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters seeded by more than one family."""
    return family.multi_family_clusters(_extraction(spark, root).members)


def family_counterparty_categories(spark: SparkSession, root: str) -> DataFrame:
    """Value each family paid to clusters of each tagged actor category."""
    ex = _extraction(spark, root)
    return family.counterparty_categories(ex.seed_relations, ex.tags_by_cluster)


def top_counterparty_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per family, the ten destination clusters that received the most satoshi."""
    return family.top_counterparty_clusters(_extraction(spark, root).seed_relations, 10)


def collector_inflow_from_families(spark: SparkSession, root: str) -> DataFrame:
    """Direct payments from widened seed addresses into collector addresses."""
    ex = _extraction(spark, root)
    return family.inflow_to_addresses(ex.seed_relations, ex.ledger.collectors)


def member_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per widened seed address and family: satoshi received, spent and the balance."""
    ex = _extraction(spark, root)
    return family.member_net_flow(ex.members, ex.ledger.txs)


# -- watchlists and tags --------------------------------------------------------

EXCLUDE_FAMILIES_SQL = f"WITH {FILTERED_SEEDS_CTE}\nSELECT address, family FROM filtered_seeds"

SEED_CLUSTERS_SQL = f"WITH {MEMBERS_CTE}\nSELECT address, family, cluster FROM seeded"

WATCHLIST_COUNTS_SQL = """SELECT 'seed' AS watchlist,
       (SELECT count(*) FROM (SELECT DISTINCT address, family FROM seed_addresses)) AS pairs,
       (SELECT count(*) FROM seed_addresses) AS rows
UNION ALL
SELECT 'collector',
       (SELECT count(*) FROM (SELECT DISTINCT address, family FROM collector_addresses)),
       (SELECT count(*) FROM collector_addresses)"""

TRUSTED_TAGS_SQL = """SELECT * FROM tags WHERE source IN ('labelwiki.example', 'chainlabels.example')"""

CLUSTER_TAGS_SQL = f"WITH {CLUSTER_TAGS_CTE}\nSELECT * FROM cluster_tags"

CLUSTER_TAG_CONFLICTS_SQL = f"""WITH {CLUSTER_TAGS_CTE},
c AS (SELECT cluster,
             CAST(CASE WHEN tags = '' THEN 0 ELSE len(string_split(tags, '|')) END AS BIGINT) AS tag_names,
             CAST(CASE WHEN categories = '' THEN 0 ELSE len(string_split(categories, '|')) END AS BIGINT)
                 AS category_count,
             tags, categories
      FROM cluster_tags)
SELECT * FROM c WHERE tag_names >= 2 OR category_count >= 2"""

TAG_SOURCE_PROFILE_SQL = """SELECT t.source, count(*) AS tag_rows, count(DISTINCT t.address) AS addresses,
       count(c.cluster) AS clustered_rows, count(*) FILTER (WHERE t.tag IS NULL) AS null_tags,
       count(DISTINCT t.tag) AS distinct_tags
FROM tags t LEFT JOIN address_clusters c ON c.address = t.address
GROUP BY t.source"""

BASE58_ADDRESS = watchlist.BASE58_ADDRESS
BECH32_ADDRESS = watchlist.BECH32_ADDRESS

WATCHLIST_VALIDATION_SQL = f"""WITH w AS (
    SELECT 'seed' AS watchlist, address, family FROM seed_addresses
    UNION ALL
    SELECT 'collector', address, family FROM collector_addresses)
SELECT watchlist, address, family,
       CASE WHEN address IS NULL THEN 'null_address'
            WHEN regexp_matches(address, '^\\s|\\s$') THEN 'padded'
            WHEN NOT (regexp_full_match(address, '{BASE58_ADDRESS}')
                      OR regexp_full_match(address, '{BECH32_ADDRESS}')) THEN 'malformed'
            WHEN family IS NULL THEN 'null_family'
       END AS problem
FROM w"""


def exclude_families(spark: SparkSession, root: str) -> DataFrame:
    """Seed watchlist as distinct pairs, without placeholder or missing families."""
    return watchlist.exclude_families(Ledger(spark, root).seeds)


def seed_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of each filtered seed, before widening."""
    ex = _extraction(spark, root)
    return watchlist.attach_clusters(ex.filtered_seeds, ex.ledger.address_clusters)


def watchlist_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pairs and raw rows of both watchlists, before any filter."""
    lg = Ledger(spark, root)
    return watchlist.watchlist_counts(lg.seeds, lg.collectors)


def trusted_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags from the two curated sources, all columns, repeats kept."""
    return attribution.trusted_tags(Ledger(spark, root).tags)


def cluster_tags(spark: SparkSession, root: str) -> DataFrame:
    """Trusted tags rolled up to clusters."""
    return _extraction(spark, root).tags_by_cluster


def cluster_tag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Clusters whose trusted tags name several actors or categories."""
    return attribution.cluster_tag_conflicts(_extraction(spark, root).tags_by_cluster)


def tag_source_profile(spark: SparkSession, root: str) -> DataFrame:
    """Tag rows, addresses, clustered rows, NULL tags and distinct tags per source."""
    lg = Ledger(spark, root)
    return attribution.tag_source_profile(lg.tags, lg.address_clusters)


def watchlist_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every watchlist row with the first problem that keeps it from matching the ledger."""
    lg = Ledger(spark, root)
    checked = watchlist.validate_watchlists({"seed": lg.seeds, "collector": lg.collectors})
    return watchlist.quarantine(checked, work_dir(spark, "watchlist-validation"))


# -- the ledger itself ------------------------------------------------------------

TRANSACTION_OUTPUT_LEGS_SQL = f"""WITH {legs_cte('outputs')}
SELECT lower(hex(tx_hash)) AS tx_hash, height, "timestamp", address, value FROM legs"""

TRANSACTION_INPUT_LEGS_SQL = f"""WITH {legs_cte('inputs')}
SELECT lower(hex(tx_hash)) AS tx_hash, height, "timestamp", address, value FROM legs"""

LEDGER_REPLAY_DEDUP_SQL = f"WITH {DEDUP_CTE}\nSELECT * FROM dedup"

ADDRESS_TOTALS_FROM_LEDGER_SQL = f"""WITH {_DEDUP_LEGS_CTE}
SELECT address,
       count(DISTINCT tx_hash) FILTER (WHERE side = 'out') AS no_incoming_txs,
       count(DISTINCT tx_hash) FILTER (WHERE side = 'in') AS no_outgoing_txs,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       CAST(coalesce(sum(value) FILTER (WHERE side = 'out'), 0) AS BIGINT) AS received,
       CAST(coalesce(sum(value) FILTER (WHERE side = 'in'), 0) AS BIGINT) AS spent
FROM all_legs GROUP BY address"""

CLUSTER_TOTALS_FROM_LEDGER_SQL = f"""WITH {_DEDUP_LEGS_CTE}
SELECT c.cluster, count(DISTINCT l.address) AS active_addresses,
       count(DISTINCT l.tx_hash) FILTER (WHERE side = 'out') AS no_incoming_txs,
       count(DISTINCT l.tx_hash) FILTER (WHERE side = 'in') AS no_outgoing_txs,
       min(l."timestamp") AS first_ts, max(l."timestamp") AS last_ts,
       CAST(sum(l.value) FILTER (WHERE side = 'out') AS BIGINT) AS received,
       CAST(sum(l.value) FILTER (WHERE side = 'in') AS BIGINT) AS spent
FROM all_legs l JOIN address_clusters c ON c.address = l.address
GROUP BY c.cluster"""

ADDRESS_STATS_RECONCILIATION_SQL = f"""WITH {_DEDUP_LEGS_CTE},
t AS (SELECT address,
             count(DISTINCT tx_hash) FILTER (WHERE side = 'out') AS ledger_in,
             count(DISTINCT tx_hash) FILTER (WHERE side = 'in') AS ledger_out,
             CAST(coalesce(sum(value) FILTER (WHERE side = 'out'), 0) AS BIGINT) AS ledger_received
      FROM all_legs GROUP BY address)
SELECT coalesce(a.address, t.address) AS address, a.no_incoming_txs, t.ledger_in, a.no_outgoing_txs, t.ledger_out,
       struct_extract(a.total_received, 'satoshi') AS total_received_satoshi, t.ledger_received
FROM addresses a FULL OUTER JOIN t ON a.address = t.address
WHERE a.no_incoming_txs IS DISTINCT FROM t.ledger_in
   OR a.no_outgoing_txs IS DISTINCT FROM t.ledger_out
   OR struct_extract(a.total_received, 'satoshi') IS DISTINCT FROM t.ledger_received"""

CLUSTER_SIZE_RECONCILIATION_SQL = """WITH m AS (
    SELECT cluster, count(*) AS mapped FROM address_clusters GROUP BY cluster)
SELECT coalesce(c.cluster, m.cluster) AS cluster, c.no_addresses AS stored, coalesce(m.mapped, 0) AS mapped,
       coalesce(m.mapped, 0) - c.no_addresses AS diff
FROM clusters c FULL OUTER JOIN m ON c.cluster = m.cluster"""

LEDGER_ACTIVITY_BY_MONTH_SQL = f"""WITH {DEDUP_CTE},
m AS (SELECT {_MONTH_SQL} AS month, count(*) AS transactions,
             CAST(sum(coalesce(len(inputs), 0)) AS BIGINT) AS inputs,
             CAST(sum(coalesce(len(outputs), 0)) AS BIGINT) AS outputs, max(height) AS max_height
      FROM dedup GROUP BY 1),
o AS (SELECT {_MONTH_SQL} AS month, CAST(sum(struct_extract(leg, 'value')) AS BIGINT) AS output_satoshi
      FROM (SELECT "timestamp", unnest(outputs) AS leg FROM dedup) GROUP BY 1)
SELECT m.month, m.transactions, m.inputs, m.outputs, o.output_satoshi, m.max_height
FROM m LEFT JOIN o ON m.month = o.month"""


def _key_audit_part(table: str, key_text: str, keys: str) -> str:
    return f"""SELECT '{table}' AS "table", {key_text} AS key_text, c.copies, count(*) AS versions
FROM (SELECT DISTINCT * FROM {table}) v
JOIN (SELECT {keys}, count(*) AS copies FROM {table} GROUP BY {keys} HAVING count(*) > 1) c USING ({keys})
GROUP BY ALL"""


LEDGER_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _key_audit_part("ledger_txs", "lower(hex(tx_hash))", "tx_hash"),
        _key_audit_part("address_clusters", "address", "address"),
        _key_audit_part("addresses", "address", "address"),
        _key_audit_part("clusters", "CAST(cluster AS VARCHAR)", "cluster"),
        _key_audit_part("address_relations", "src_address || '|' || dst_address", "src_address, dst_address"),
        _key_audit_part(
            "cluster_relations",
            "CAST(src_cluster AS VARCHAR) || '|' || CAST(dst_cluster AS VARCHAR)",
            "src_cluster, dst_cluster",
        ),
    ]
)

DANGLING_REFERENCE_AUDIT_SQL = """WITH refs AS (
    SELECT 'output_leg' AS reference, struct_extract(leg, 'address') AS value
    FROM (SELECT unnest(outputs) AS leg FROM ledger_txs)
    UNION ALL SELECT 'input_leg', struct_extract(leg, 'address') FROM (SELECT unnest(inputs) AS leg FROM ledger_txs)
    UNION ALL SELECT 'relation_src', src_address FROM address_relations
    UNION ALL SELECT 'relation_dst', dst_address FROM address_relations
    UNION ALL SELECT 'tag', address FROM tags
    UNION ALL SELECT 'seed', address FROM seed_addresses
    UNION ALL SELECT 'collector', address FROM collector_addresses),
a AS (SELECT r.reference, r.value, x.address IS NULL AS missing
      FROM refs r LEFT JOIN (SELECT DISTINCT address FROM addresses) x ON x.address = r.value
      WHERE r.value IS NOT NULL),
crefs AS (
    SELECT 'address_cluster' AS reference, cluster AS value FROM address_clusters
    UNION ALL SELECT 'cluster_relation_src', src_cluster FROM cluster_relations
    UNION ALL SELECT 'cluster_relation_dst', dst_cluster FROM cluster_relations),
c AS (SELECT r.reference, r.value, x.cluster IS NULL AS missing
      FROM crefs r LEFT JOIN (SELECT DISTINCT cluster FROM clusters) x ON x.cluster = r.value
      WHERE r.value IS NOT NULL),
counted AS (
    SELECT reference, count(*) AS n, count(*) FILTER (WHERE missing) AS m,
           count(DISTINCT value) FILTER (WHERE missing) AS d
    FROM a GROUP BY reference
    UNION ALL
    SELECT reference, count(*), count(*) FILTER (WHERE missing), count(DISTINCT value) FILTER (WHERE missing)
    FROM c GROUP BY reference),
kinds(reference) AS (VALUES ('output_leg'), ('input_leg'), ('relation_src'), ('relation_dst'), ('tag'), ('seed'),
    ('collector'), ('address_cluster'), ('cluster_relation_src'), ('cluster_relation_dst'))
SELECT k.reference, coalesce(c.n, 0) AS "references", coalesce(c.m, 0) AS missing,
       coalesce(c.d, 0) AS distinct_missing
FROM kinds k LEFT JOIN counted c ON c.reference = k.reference"""

CLUSTER_RELATIONS_ROLLUP_SQL = """SELECT s.cluster AS src_cluster, d.cluster AS dst_cluster, count(*) AS edges,
       CAST(sum(r.no_transactions) AS BIGINT) AS no_transactions,
       CAST(sum(struct_extract(r.estimated_value, 'satoshi')) AS BIGINT) AS satoshi,
       sum(struct_extract(r.estimated_value, 'usd')) AS usd
FROM address_relations r
JOIN address_clusters s ON s.address = r.src_address
JOIN address_clusters d ON d.address = r.dst_address
GROUP BY s.cluster, d.cluster"""


def transaction_output_legs(spark: SparkSession, root: str) -> DataFrame:
    """The ledger flattened to one row per output leg."""
    from ledgertrace.operators.flows import transaction_legs

    return transaction_legs(Ledger(spark, root).txs, "outputs")


def transaction_input_legs(spark: SparkSession, root: str) -> DataFrame:
    """The ledger flattened to one row per input leg."""
    from ledgertrace.operators.flows import transaction_legs

    return transaction_legs(Ledger(spark, root).txs, "inputs")


def ledger_replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with replays removed and re-org copies reduced to the latest version."""
    return ledger.replay_dedup(Ledger(spark, root).txs)


def address_totals_from_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per-address lifetime figures recomputed from the de-duplicated ledger."""
    return ledger.address_totals(ledger.replay_dedup(Ledger(spark, root).txs))


def cluster_totals_from_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per-cluster lifetime figures recomputed from the de-duplicated ledger."""
    lg = Ledger(spark, root)
    return ledger.cluster_totals(ledger.replay_dedup(lg.txs), lg.address_clusters)


def address_stats_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Addresses whose stored figures disagree with the ledger's legs."""
    lg = Ledger(spark, root)
    totals = ledger.address_totals(ledger.replay_dedup(lg.txs))
    return ledger.address_stats_reconciliation(lg.addresses, totals)


def cluster_size_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored cluster sizes next to the address-to-cluster map's counts."""
    lg = Ledger(spark, root)
    return ledger.cluster_size_reconciliation(lg.clusters, lg.address_clusters)


def ledger_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transactions, legs, output satoshi and highest height of the de-duplicated ledger."""
    return ledger.activity_by_month(ledger.replay_dedup(Ledger(spark, root).txs))


def ledger_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys of the ledger tables: copies and distinct versions."""
    lg = Ledger(spark, root)
    tables = {
        "ledger_txs": (lg.txs, ["tx_hash"]),
        "address_clusters": (lg.address_clusters, ["address"]),
        "addresses": (lg.addresses, ["address"]),
        "clusters": (lg.clusters, ["cluster"]),
        "address_relations": (lg.address_relations, ["src_address", "dst_address"]),
        "cluster_relations": (lg.cluster_relations, ["src_cluster", "dst_cluster"]),
    }
    return ledger.key_audit(tables)


def dangling_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """References to addresses or clusters that have no entity row."""
    lg = Ledger(spark, root)

    def references(table: DataFrame, **columns: str) -> dict[tuple[str, ...], DataFrame]:
        """The values of each column under the name of its kind of reference, from one scan."""
        values = [F.struct(F.lit(kind).alias("reference"), F.col(c).alias("value")) for kind, c in columns.items()]
        return {tuple(columns): table.select(F.inline(F.array(*values)))}

    kind = F.when(F.col("side") == "out", "output_leg").otherwise("input_leg").alias("reference")
    address_refs = {
        ("output_leg", "input_leg"): ledger.both_sides(lg.txs).select(kind, F.col("address").alias("value")),
        **references(lg.address_relations, relation_src="src_address", relation_dst="dst_address"),
        **references(lg.tags, tag="address"),
        **references(lg.seeds, seed="address"),
        **references(lg.collectors, collector="address"),
    }
    cluster_refs = {
        **references(lg.address_clusters, address_cluster="cluster"),
        **references(lg.cluster_relations, cluster_relation_src="src_cluster", cluster_relation_dst="dst_cluster"),
    }
    return ledger.dangling_references(address_refs, cluster_refs, lg.addresses, lg.clusters)


def cluster_relations_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Address payment edges rolled up to cluster pairs."""
    lg = Ledger(spark, root)
    return ledger.cluster_relations_rollup(lg.address_relations, lg.address_clusters)


def address_relations_derivation(spark: SparkSession, root: str) -> DataFrame:
    """Address-to-address payment edges estimated from the de-duplicated ledger."""
    return ledger.derive_address_relations(ledger.replay_dedup(Ledger(spark, root).txs))


# -- approximate figures ------------------------------------------------------------


def approx_distinct_counterparties(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct payee addresses per family, from its outgoing edges."""
    return approx.distinct_counterparties(_extraction(spark, root).seed_relations)


def approx_payment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of payment size received per family."""
    return approx.payment_quantiles(_extraction(spark, root).report("expanded_txs_incoming"))


def approx_active_addresses_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active addresses and exact transaction rows per month."""
    return approx.active_addresses_by_month(Ledger(spark, root).txs)


# -- who paid -----------------------------------------------------------------------

RANSOM_PAYER_CLUSTERS_SQL = f"""WITH {MEMBERS_CTE},
{DEDUP_CTE},
{legs_cte('outputs', 'outs', 'dedup')},
paid AS (
    SELECT o.tx_hash, m.family, sum(o.value) AS received
    FROM outs o JOIN members m ON o.address = m.address
    GROUP BY o.tx_hash, m.family),
payers AS (
    SELECT DISTINCT p.tx_hash, p.family, p.received, struct_extract(leg, 'address') AS address
    FROM paid p JOIN (SELECT tx_hash, unnest(inputs) AS leg FROM dedup) i ON i.tx_hash = p.tx_hash
    WHERE struct_extract(leg, 'address') IS NOT NULL),
outside AS (
    SELECT p.*, c.cluster FROM payers p
    LEFT JOIN address_clusters c ON c.address = p.address
    WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.address = p.address AND m.family = p.family)),
per_tx AS (SELECT family, cluster, tx_hash, any_value(received) AS received FROM outside GROUP BY ALL)
SELECT t.family, t.cluster, t.transactions, p.payers, t.satoshi
FROM (SELECT family, cluster, count(*) AS transactions, CAST(sum(received) AS BIGINT) AS satoshi
      FROM per_tx GROUP BY ALL) t
JOIN (SELECT family, cluster, count(DISTINCT address) AS payers FROM outside GROUP BY ALL) p
  ON t.family = p.family AND t.cluster IS NOT DISTINCT FROM p.cluster"""


def ransom_payer_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per family, the clusters whose addresses paid ransom into its widened addresses."""
    ex = _extraction(spark, root)
    txs = ledger.replay_dedup(ex.ledger.txs.select("tx_hash", "height", "timestamp", "inputs", "outputs"))
    return family.payer_clusters(ex.members, txs, ex.ledger.address_clusters)


# -- how fast ransom moves on ----------------------------------------------------

PAYMENT_CASHOUT_DELAY_SQL = f"""WITH {MEMBERS_CTE},
{legs_cte('outputs', 'outs')},
{legs_cte('inputs', 'ins')},
received AS (
    SELECT o.address, m.family, lower(hex(o.tx_hash)) AS tx_hash, o."timestamp", o.value AS value_satoshi,
           o."timestamp" AS ts
    FROM outs o JOIN members m ON o.address = m.address),
spends AS (
    SELECT DISTINCT i.address, i."timestamp" AS t
    FROM ins i WHERE i.address IN (SELECT address FROM members))
SELECT r.address, r.family, r.tx_hash, r."timestamp", r.value_satoshi, s.t AS first_spend_ts,
       CAST(s.t AS BIGINT) - r."timestamp" AS delay_seconds
FROM received r ASOF LEFT JOIN spends s ON r.address = s.address AND s.t >= r.ts"""


def payment_cashout_delay(spark: SparkSession, root: str) -> DataFrame:
    """Every payment to a widened seed address with the first later spend from that address and the delay."""
    ex = _extraction(spark, root)
    received = ex.report("expanded_txs_incoming").select("address", "family", "tx_hash", "timestamp", "value_satoshi")
    spends = ex.report("expanded_txs_outgoing").select("address", "timestamp")
    timed = asof.first_at_or_after(received, spends, "address", "timestamp", "first_spend_ts")
    return timed.withColumn("delay_seconds", F.col("first_spend_ts").cast("bigint") - F.col("timestamp"))
