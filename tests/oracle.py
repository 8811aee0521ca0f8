"""Run reference SQL in DuckDB over a folder of tables and compare with Spark results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "ledger_txs",
    "address_clusters",
    "addresses",
    "clusters",
    "address_relations",
    "cluster_relations",
    "tags",
    "seed_addresses",
    "collector_addresses",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(root: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def assert_matches_sql(df, root: str, sql: str) -> None:
    cols, expected = rows_of_sql(root, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = rows_of_spark(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
