"""Column expressions shared by the operators.

All of them are Spark built-ins, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_hex(c: str | Column) -> Column:
    """A transaction hash as lower-case hex in stored byte order, leading zeros kept."""
    return F.lower(F.hex(col(c)))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a Unix-seconds timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """The UTC calendar month of a Unix-seconds timestamp as 'YYYY-MM'."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def sorted_set_text(c: str | Column, sep: str = "|") -> Column:
    """Aggregate: distinct non-NULL values in code-point order joined by ``sep``; '' if none."""
    return F.array_join(F.array_sort(F.collect_set(col(c))), sep)


def split_list(c: str | Column, sep: str = "|") -> Column:
    """The parts of a ``sep``-joined list; an empty text gives an empty array."""
    text = col(c)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, _regex_quote(sep)))


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def null_if_empty(c: str | Column) -> Column:
    """NULL in place of the empty text."""
    return F.when(col(c) == "", F.lit(None)).otherwise(col(c))
