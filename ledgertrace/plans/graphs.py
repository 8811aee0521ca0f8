"""Graph queries: following money several hops and deriving co-spend clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertrace.functions.columns import sorted_set_text, split_list
from ledgertrace.operators import graph
from ledgertrace.operators.joins import lookup_clusters
from ledgertrace.plans.extraction import Extraction
from ledgertrace.plans.reports import CLUSTER_TAGS_CTE, MEMBERS_CTE
from ledgertrace.sources.ledger import Ledger

DEFAULT_HOPS = 3
CASHOUT_HOPS = 4
EXCHANGE_CATEGORY = "exchange"


def money_trail(ex: Extraction, k: int) -> DataFrame:
    """(family, address, hop): addresses reached from each family's widened addresses in 1..k edges."""
    starts = ex.members.select(F.col("family").alias("group"), F.col("address").alias("node"))
    edges = ex.ledger.address_relations.select(F.col("src_address").alias("src"), F.col("dst_address").alias("dst"))
    reached = graph.reach_within(starts, edges, k)
    return reached.select(F.col("group").alias("family"), F.col("node").alias("address"), F.col("hop").cast("int"))


def money_trail_hops(spark: SparkSession, root: str, k: int = DEFAULT_HOPS) -> DataFrame:
    """Every address each family's money reached within ``k`` payment hops, with its fewest hops."""
    return money_trail(Extraction.open(spark, root), k)


def cluster_trail_hops(spark: SparkSession, root: str, k: int = DEFAULT_HOPS) -> DataFrame:
    """Every cluster each family's money reached within ``k`` cluster-to-cluster hops."""
    ex = Extraction.open(spark, root)
    starts = ex.members.select(F.col("family").alias("group"), F.col("cluster").alias("node"))
    edges = ex.ledger.cluster_relations.select(F.col("src_cluster").alias("src"), F.col("dst_cluster").alias("dst"))
    reached = graph.reach_within(starts, edges, k)
    return reached.select(F.col("group").alias("family"), F.col("node").alias("cluster"), F.col("hop").cast("int"))


def exchange_cashout_hops(spark: SparkSession, root: str, k: int = CASHOUT_HOPS) -> DataFrame:
    """Per family and exchange cluster reached: the fewest hops and the addresses reached at that hop.

    Exchange clusters are those whose trusted tag categories include
    exactly 'exchange'.
    """
    ex = Extraction.open(spark, root)
    trail = money_trail(ex, k)
    is_exchange = F.array_contains(split_list("categories"), EXCHANGE_CATEGORY)
    exchanges = ex.tags_by_cluster.where(is_exchange).select("cluster")
    located = lookup_clusters(trail, "address", ex.ledger.address_clusters, "cluster", how="inner")
    hits = located.join(exchanges, "cluster", "left_semi")
    per_hop = hits.groupBy("family", "cluster", "hop").agg(F.count(F.lit(1)).alias("addresses"))
    nearest = per_hop.groupBy("family", "cluster").agg(F.min(F.struct("hop", "addresses")).alias("best"))
    return nearest.select(
        "family", "cluster", F.col("best.hop").alias("hop"), F.col("best.addresses").alias("addresses")
    )


def collector_family_reach(spark: SparkSession, root: str, k: int = DEFAULT_HOPS) -> DataFrame:
    """Per collector address reached by family money within ``k`` hops: the families, their count and the fewest hops.

    A collector that gathers money from several families points to one
    operator behind them.  Collector addresses that are themselves widened
    seed addresses of a family count for that family at hop 0.
    """
    ex = Extraction.open(spark, root)
    trail = money_trail(ex, k)
    own = ex.members.where(F.col("address").isNotNull()).select("family", "address", F.lit(0).alias("hop"))
    collectors = ex.ledger.collectors.select("address").where(F.col("address").isNotNull()).distinct()
    reached = trail.unionByName(own).join(collectors, "address", "left_semi")
    return reached.groupBy("address").agg(
        F.count_distinct("family").alias("family_count"),
        sorted_set_text("family").alias("families"),
        F.min("hop").alias("min_hop"),
    )


def multi_input_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Ownership clusters derived from the ledger by the multi-input rule."""
    return graph.co_spend_components(Ledger(spark, root).txs)


def _trail_sql(k: int) -> str:
    return f"""WITH RECURSIVE {MEMBERS_CTE},
starts AS (SELECT DISTINCT family, address FROM members WHERE address IS NOT NULL),
walk(family, address, hop) AS (
    SELECT family, address, 0 FROM starts
    UNION
    SELECT w.family, r.dst_address, w.hop + 1
    FROM walk w JOIN address_relations r ON r.src_address = w.address
    WHERE w.hop < {k}),
best AS (SELECT family, address, min(hop) AS hop FROM walk GROUP BY family, address)"""


MONEY_TRAIL_HOPS_SQL = _trail_sql(DEFAULT_HOPS) + """
SELECT family, address, CAST(hop AS INTEGER) AS hop FROM best WHERE hop >= 1"""

CLUSTER_TRAIL_HOPS_SQL = f"""WITH RECURSIVE {MEMBERS_CTE},
starts AS (SELECT DISTINCT family, cluster FROM members WHERE cluster IS NOT NULL),
walk(family, cluster, hop) AS (
    SELECT family, cluster, 0 FROM starts
    UNION
    SELECT w.family, r.dst_cluster, w.hop + 1
    FROM walk w JOIN cluster_relations r ON r.src_cluster = w.cluster
    WHERE w.hop < {DEFAULT_HOPS}),
best AS (SELECT family, cluster, min(hop) AS hop FROM walk GROUP BY family, cluster)
SELECT family, cluster, CAST(hop AS INTEGER) AS hop FROM best WHERE hop >= 1"""

EXCHANGE_CASHOUT_HOPS_SQL = _trail_sql(CASHOUT_HOPS) + f""",
{CLUSTER_TAGS_CTE},
hits AS (SELECT b.family, c.cluster, b.hop
         FROM best b JOIN address_clusters c ON c.address = b.address
         WHERE b.hop >= 1 AND c.cluster IN (
             SELECT cluster FROM cluster_tags WHERE list_contains(string_split(categories, '|'), 'exchange')))
SELECT family, cluster, CAST(min(hop) AS INTEGER) AS hop,
       count(*) FILTER (WHERE hop = (
           SELECT min(h.hop) FROM hits h WHERE h.family = hits.family AND h.cluster = hits.cluster)) AS addresses
FROM hits GROUP BY family, cluster"""

MULTI_INPUT_CLUSTERING_SQL = """WITH RECURSIVE numbered AS (
    SELECT row_number() OVER () AS row_id, inputs FROM ledger_txs),
spent AS (
    SELECT DISTINCT row_id, struct_extract(leg, 'address') AS address
    FROM (SELECT row_id, unnest(inputs) AS leg FROM numbered)
    WHERE struct_extract(leg, 'address') IS NOT NULL),
links AS (
    SELECT a.address AS src, b.address AS dst FROM spent a JOIN spent b ON a.row_id = b.row_id),
reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst)
SELECT src AS address, min(dst) AS representative, count(DISTINCT dst) AS size
FROM reach GROUP BY src"""


COLLECTOR_FAMILY_REACH_SQL = _trail_sql(DEFAULT_HOPS) + """
SELECT b.address, count(DISTINCT b.family) AS family_count,
       string_agg(DISTINCT b.family, '|' ORDER BY b.family) AS families, CAST(min(b.hop) AS INTEGER) AS min_hop
FROM best b
WHERE b.address IN (SELECT address FROM collector_addresses WHERE address IS NOT NULL)
GROUP BY b.address"""
