"""Queries about how families collect ransom: typical amounts and periods of payment.

Each function takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertrace.operators import campaigns
from ledgertrace.operators.income import payments_from_outside
from ledgertrace.operators.ledger import replay_dedup
from ledgertrace.plans.analytics import DEDUP_CTE
from ledgertrace.plans.extraction import Extraction
from ledgertrace.plans.reports import MEMBERS_CTE, legs_cte

TYPICAL_RANSOM_AMOUNTS_SQL = f"""WITH {MEMBERS_CTE},
{DEDUP_CTE},
{legs_cte('outputs', 'outs', 'dedup')},
{legs_cte('inputs', 'ins', 'dedup')},
own AS (SELECT DISTINCT m.family, i.tx_hash FROM ins i JOIN members m ON m.address = i.address),
paid AS (
    SELECT m.family, o.value, (o.value + 500000) // 1000000 * 1000000 AS amount
    FROM outs o JOIN (SELECT DISTINCT family, address FROM members) m ON m.address = o.address
    WHERE o.value >= 500000 AND NOT EXISTS (SELECT 1 FROM own WHERE own.family = m.family AND own.tx_hash = o.tx_hash)),
exact AS (SELECT family, amount, value, count(*) AS n FROM paid GROUP BY ALL)
SELECT family, amount, CAST(sum(n) AS BIGINT) AS payments,
       sum(n) / (SELECT count(*) FROM paid p WHERE p.family = exact.family) AS share,
       first(value ORDER BY n DESC, value) AS exact_amount
FROM exact GROUP BY family, amount HAVING sum(n) > 1 AND share >= 0.01"""


def _payments(spark: SparkSession, root: str) -> DataFrame:
    ex = Extraction.open(spark, root)
    return payments_from_outside(ex.members, replay_dedup(ex.ledger.txs))


def typical_ransom_amounts(spark: SparkSession, root: str) -> DataFrame:
    """The amounts that victims of each family typically paid."""
    return campaigns.typical_amounts(_payments(spark, root))


def campaign_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each family's payment campaigns began, changed pace and ended."""
    return campaigns.campaign_periods(_payments(spark, root))
