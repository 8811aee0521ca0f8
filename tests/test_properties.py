"""Laws of the watchlist widening, on generated watchlists and cluster maps."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgertrace.operators import watchlist

ADDRESSES = [f"1addr{i}" for i in range(12)] + [" 1addr0", None]
FAMILIES = ["Alpha", "Beta", "Unknown", "Ransomware", "unknown", None]

seed_rows = st.lists(st.tuples(st.sampled_from(ADDRESSES), st.sampled_from(FAMILIES)), min_size=1, max_size=10)
cluster_map = st.dictionaries(st.sampled_from(ADDRESSES[:12]), st.integers(0, 3), max_size=12)


def widen(spark, seeds, clusters):
    s = spark.createDataFrame(seeds, "address string, family string")
    m = spark.createDataFrame(list(clusters.items()), "address string, cluster bigint")
    filtered = watchlist.exclude_families(s)
    return Counter(tuple(r) for r in watchlist.expand_watchlist(filtered, m).collect())


def brute_force(seeds, clusters):
    kept = {(a, f) for a, f in seeds if f is not None and f not in watchlist.DENIED_FAMILIES}
    out = set()
    for a, f in kept:
        c = clusters.get(a)
        out.add((a, f, c))
        if c is not None:
            out |= {(b, f, c) for b, cb in clusters.items() if cb == c}
    return Counter(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seeds=seed_rows, clusters=cluster_map)
def test_widening_laws(spark, broadcast_limit, seeds, clusters):
    widened = widen(spark, seeds, clusters)
    assert widened == brute_force(seeds, clusters)
    assert widened == widen(spark, seeds + seeds, clusters)
    again = widen(spark, [(a, f) for a, f, _ in widened], clusters)
    assert again == widened
    assert all(c == 1 for c in widened.values())


def test_reports_do_not_depend_on_partitioning(spark):
    from table_folders import tables_dir

    from ledgertrace.plans import analytics, reports

    root = tables_dir("odd")
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(
                [
                    Counter(tuple(r) for r in query(spark, root).collect())
                    for query in (reports.expanded_rel_outgoing, analytics.cluster_tags, analytics.member_net_flow)
                ]
            )
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
