"""How families collect: the amounts that they ask for and the periods in which victims pay."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrace.functions.columns import utc_day
from ledgertrace.session import materialize

UNIT = 1_000_000
LEAST_SHARE = 0.01
PERIOD_COST = 3.0


def typical_amounts(payments: DataFrame, unit: int = UNIT, least_share: float = LEAST_SHARE) -> DataFrame:
    """Amounts that make up ``least_share`` or more of a family's payments and occur at least twice.

    ``payments`` has (family, value).  Values are rounded to the nearest multiple of ``unit`` satoshi, halves up,
    so that small fees don't matter; those without a value or rounded to 0 or less take no part.  Returns family,
    amount, payments, share and exact_amount, the most frequent value before rounding (the smallest if several).

    Equal payments are counted before they are shuffled, so a very common amount is a few rows.
    """
    raised = F.col("value") + unit // 2
    amount = raised - raised % unit
    exact = payments.select("family", "value", amount.alias("amount")).where("amount > 0").groupBy("family", "amount", "value").agg(F.count(F.lit(1)).alias("n"))
    amounts = materialize(
        exact.groupBy("family", "amount").agg(F.sum("n").alias("payments"), F.max_by("value", F.struct("n", -F.col("value"))).alias("exact_amount"))
    )
    totals = amounts.groupBy("family").agg(F.sum("payments").alias("total"))
    shares = amounts.join(totals, "family").withColumn("share", F.col("payments") / F.col("total"))
    return shares.where((F.col("share") >= least_share) & (F.col("payments") > 1)).select("family", "amount", "payments", "share", "exact_amount")


def steady_periods(counts: np.ndarray, period_cost: float = PERIOD_COST) -> list[int]:
    """Where the periods of the cheapest division of ``counts`` (one per day) begin.

    A period of n days with p events costs 2 p ln(n / p), or 0 without events, and ``period_cost`` times the
    logarithm of all days.  Among equal costs, the fewest periods win, then the earliest first boundary that differs.
    """
    days = len(counts)
    before = np.append(0, np.cumsum(counts))
    length = np.arange(1, days + 1)
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days, int)
    for day in range(days - 1, -1, -1):
        events = before[day + 1 :] - before[day]
        own = 2 * events * np.log(length[: days - day] / np.maximum(events, 1))
        total = own + period_cost * np.log(days) + cost[day + 1 :]
        # Costs that differ by rounding alone are equal.
        equal = np.flatnonzero(total <= total.min() + 1e-9 * max(1.0, abs(total.min())))
        best = equal[periods[day + 1 :][equal].argmin()]
        cost[day], periods[day], following[day] = total[best], periods[day + 1 + best] + 1, day + 1 + best
    starts, day = [], 0
    while day < days:
        starts.append(day)
        day = int(following[day])
    return starts


def campaign_periods(payments: DataFrame, period_cost: float = PERIOD_COST) -> DataFrame:
    """Periods of steady pace in which each family was paid: family, from_day, to_day, transactions and per_day.

    ``payments`` has (family, tx_hash, timestamp).  Transactions are counted per UTC day from the family's first
    to its last, so a task holds one number per calendar day of a family, however many payments there are.
    """
    daily = payments.groupBy("family", utc_day("timestamp").alias("day")).agg(F.count_distinct("tx_hash").alias("transactions"))

    def divide(family: pd.DataFrame) -> pd.DataFrame:
        day = pd.to_datetime(family["day"])
        counts = pd.Series(family["transactions"].to_numpy(), day).sort_index().asfreq("D", fill_value=0)
        starts = np.array(steady_periods(counts.to_numpy(), period_cost))
        ends = np.append(starts[1:], len(counts))
        events = np.add.reduceat(counts.to_numpy(), starts)
        return pd.DataFrame(
            {
                "family": family["family"].iloc[0],
                "from_day": counts.index[starts].date,
                "to_day": counts.index[ends - 1].date,
                "transactions": events,
                "per_day": events / (ends - starts),
            }
        )

    return daily.groupBy("family").applyInPandas(divide, "family string, from_day date, to_day date, transactions long, per_day double")
