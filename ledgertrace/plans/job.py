"""The batch extraction job and the report file queries around it.

:func:`extraction_job` writes the thirteen watchlist reports, each as a
directory of headerless CSV parts with a header sidecar, and returns each
report's row count, read back from what was written.  It keeps a small
manifest beside the reports: a fresh run clears it first, and each report,
once its parts and sidecar are written, gets a 'done' entry with its row
count and a fingerprint of the inputs and settings.  A rerun with
``resume=True`` keeps reports marked done under the same fingerprint and
rewrites every other one in full (a Spark overwrite replaces the whole
directory), so a stopped run leaves no stray parts and no row twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgertrace import schemas
from ledgertrace.operators import attribution, watchlist
from ledgertrace.plans.extraction import WATCHLIST_REPORTS, Extraction
from ledgertrace.session import work_dir
from ledgertrace.sinks import reports as sink
from ledgertrace.sources.ledger import Ledger

# Emitted columns of every report.
REPORT_SCHEMAS: dict[str, T.StructType] = {
    "expanded_addresses_stats": schemas.ADDRESS_STATS,
    "expanded_txs_incoming": schemas.PAYMENTS,
    "expanded_txs_outgoing": schemas.PAYMENTS,
    "expanded_rel_outgoing": schemas.RELATIONS,
    "expanded_rel_outgoing_cluster_tags": schemas.CLUSTER_TAGS,
    "expanded_addresses_cluster_tags": schemas.CLUSTER_TAGS,
    "expanded_addresses_cluster_stats": schemas.CLUSTER_STATS,
    "collector_addresses_w_cluster": schemas.MEMBERS,
    "collector_addresses_stats": schemas.ADDRESS_STATS,
    "collector_cluster_tags": schemas.CLUSTER_TAGS,
    "collector_cluster_stats": schemas.CLUSTER_STATS,
    "collector_rel_outgoing": schemas.RELATIONS,
    "collector_rel_outgoing_cluster_tags": schemas.CLUSTER_TAGS,
    "blockchain_stats": schemas.LEDGER_SUMMARY,
}

JOB_INPUTS = (
    "seed_addresses",
    "collector_addresses",
    "ledger_txs",
    "address_clusters",
    "addresses",
    "clusters",
    "address_relations",
    "tags",
)

T_ = TypeVar("T_")

# Spark setting: how many reports the job writes at the same time.
PARALLEL_REPORTS_KEY = "ledgertrace.job.parallelReports"
DEFAULT_PARALLEL_REPORTS = 8

_MANIFEST = "_job/manifest"
_COUNTS = "_job/watchlist_counts"


def _input_fingerprint(ledger: Ledger) -> str:
    """Path, size and modification time of every input file, hashed on the executors.

    The per-file hashes are combined by an order-independent sum, so however
    many files the inputs have, one row comes back to the driver.  File
    contents are never read.  Tables of a connector without files count by
    their settings alone.
    """
    paths = [p for p in map(ledger.location, JOB_INPUTS) if p]
    settings = f"{ledger.format} {sorted(ledger.options.items())} {sorted((k, sorted(map(str, v.items()))) for k, v in ledger.sources.items())}"
    if not paths:
        return settings
    listing = ledger.spark.read.format("binaryFile").load(paths)
    per_file = F.xxhash64("path", "length", F.col("modificationTime").cast("long")).cast("decimal(38,0)")
    row = listing.agg(F.count(F.lit(1)).alias("files"), F.sum(per_file).alias("digest")).first()
    return f"{row['files']}:{row['digest']}:{settings}"


def run_fingerprint(ledger: Ledger, denied: Iterable[str], trusted: Iterable[str]) -> str:
    text = "\n".join([_input_fingerprint(ledger), "denied=" + "|".join(denied), "trusted=" + "|".join(trusted)])
    return hashlib.sha256(text.encode()).hexdigest()


_MANIFEST_SCHEMA = "report string, state string, rows bigint, fingerprint string"


def _clear_manifest(spark: SparkSession, out_root: str) -> None:
    empty = spark.createDataFrame([], _MANIFEST_SCHEMA)
    empty.coalesce(1).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{_MANIFEST}")


def _mark_done(spark: SparkSession, out_root: str, report: str, rows: int, fingerprint: str) -> None:
    """Record one finished report in its own manifest folder (no two writers share a folder)."""
    entry = spark.createDataFrame([(report, "done", rows, fingerprint)], _MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{_MANIFEST}/entry={report}")


def finished_reports(spark: SparkSession, out_root: str, fingerprint: str) -> dict[str, int]:
    """Reports a previous run marked done under the same fingerprint, with their row counts."""
    try:
        manifest = spark.read.parquet(f"{out_root.rstrip('/')}/{_MANIFEST}/entry=*")
    except AnalysisException:
        return {}
    done = manifest.where((F.col("state") == "done") & (F.col("fingerprint") == fingerprint))
    return {r["report"]: r["rows"] for r in done.select("report", "rows").collect()}


def for_each_report(
    spark: SparkSession, work: Callable[[str], T_], names: Iterable[str], parallel: int | None = None
) -> list[T_]:
    """``work(name)`` for every report, as concurrent Spark jobs from a few driver threads.

    Results come back in the order of ``names``; the first failure is raised.
    """
    workers = max(1, parallel or int(spark.conf.get(PARALLEL_REPORTS_KEY, str(DEFAULT_PARALLEL_REPORTS))))
    with ThreadPoolExecutor(max_workers=workers, thread_name_prefix="report") as pool:
        return list(pool.map(work, names))


def extraction_job(
    spark: SparkSession,
    root: str | Ledger,
    out_root: str,
    *,
    denied_families: Iterable[str] = watchlist.DENIED_FAMILIES,
    trusted_sources: Iterable[str] = attribution.TRUSTED_SOURCES,
    resume: bool = False,
    only: Iterable[str] | None = None,
    parallel: int | None = None,
) -> DataFrame:
    """Write the watchlist reports under ``out_root`` and return (report, rows).

    ``root`` is a folder of Parquet tables, or a ``Ledger`` that says where and
    in what format each table is, CSV watchlists among them.

    Shared intermediates (widened seeds, collectors with clusters, cluster
    tags, both edge sets) are built once, before any report, and reused by
    every report.  The reports are then independent Spark jobs, submitted
    from ``parallel`` driver threads at a time (default from the
    ``ledgertrace.job.parallelReports`` setting), so small reports do not
    leave the cluster idle while one large report runs.  Both
    watchlists' distinct-pair counts, taken before any filter, are written to
    ``<out_root>/_job/watchlist_counts``.  ``only`` restricts the run to some
    reports.
    """
    denied = tuple(denied_families)
    trusted = tuple(trusted_sources)
    wanted = [r for r in WATCHLIST_REPORTS if only is None or r in set(only)]
    ledger = Ledger.of(spark, root)
    fingerprint = run_fingerprint(ledger, denied, trusted)
    done = finished_reports(spark, out_root, fingerprint) if resume else {}
    if not resume:
        _clear_manifest(spark, out_root)

    counts = watchlist.watchlist_counts(ledger.seeds, ledger.collectors)
    counts.coalesce(1).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{_COUNTS}")

    extraction = Extraction(ledger, denied_families=denied, trusted_sources=trusted)
    pending = [name for name in wanted if name not in done]
    extraction.prepare(pending)

    def write(name: str) -> int:
        sink.write_report(extraction.report(name), out_root, name)
        rows = sink.read_report(spark, out_root, name, REPORT_SCHEMAS[name]).count()
        _mark_done(spark, out_root, name, rows, fingerprint)
        return rows

    written = dict(zip(pending, for_each_report(spark, write, pending, parallel)))
    rows = {**done, **written}
    return spark.createDataFrame([(name, rows[name]) for name in wanted], "report string, rows bigint")


def extraction_job_query(spark: SparkSession, root: str) -> DataFrame:
    """The whole job into a fresh folder under the shared checkpoint folder."""
    return extraction_job(spark, root, work_dir(spark, "extraction"))


def report_compaction(spark: SparkSession, root: str, num_files: int = 1) -> DataFrame:
    """Run the job, then merge each report's parts into at most ``num_files`` headed files."""
    src = work_dir(spark, "extraction")
    dst = work_dir(spark, "compacted")
    extraction_job(spark, root, src)
    compacted = for_each_report(
        spark, lambda name: sink.compact_report(spark, src, dst, name, num_files), WATCHLIST_REPORTS
    )
    rows = [(name, files, count) for name, (files, count) in zip(WATCHLIST_REPORTS, compacted)]
    return spark.createDataFrame(rows, "report string, files int, rows bigint")


def publish_snapshots(spark: SparkSession, reports_root: str, snapshot_root: str, date: str) -> DataFrame:
    """Dated, gzip-compressed copies of all reports; existing ones for the date are kept."""

    def publish(name: str) -> tuple[str, str, int, bool]:
        path, reused = sink.snapshot_report(spark, reports_root, snapshot_root, name, date)
        return (name, date, sink.read_snapshot(spark, path).count(), reused)

    rows = for_each_report(spark, publish, WATCHLIST_REPORTS)
    return spark.createDataFrame(rows, "report string, snapshot_date string, rows bigint, reused boolean")


def report_snapshot(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    """Run the job, then publish a snapshot of its reports for ``date`` (today, UTC, by default)."""
    date = date or dt.datetime.now(dt.timezone.utc).date().isoformat()
    src = work_dir(spark, "extraction")
    extraction_job(spark, root, src)
    return publish_snapshots(spark, src, work_dir(spark, "snapshots"), date)


def report_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the collector edges report as CSV and read back what is there."""
    out = work_dir(spark, "csv-sink")
    rel = Extraction.open(spark, root).report("collector_rel_outgoing")
    sink.write_report(rel, out, "collector_rel_outgoing")
    return sink.read_report(spark, out, "collector_rel_outgoing", schemas.RELATIONS)


def report_header_sidecar(spark: SparkSession, root: str) -> DataFrame:
    """Build and write every report with its sidecar, and read the header lines back."""
    out = work_dir(spark, "sidecars")
    extraction = Extraction.open(spark, root)
    extraction.prepare(WATCHLIST_REPORTS)

    def write(name: str) -> tuple[str, str]:
        sink.write_report(extraction.report(name), out, name)
        return (name, ",".join(sink.read_header_sidecar(spark, out, name)))

    rows = for_each_report(spark, write, list(REPORT_SCHEMAS))
    return spark.createDataFrame(rows, "report string, header string")


def ledger_table_scan(
    spark: SparkSession,
    root: str | Ledger,
    columns: dict[str, list[str] | None] | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan each ledger table with its declared schema: (table, stored rows, columns read)."""
    wanted = columns or {name: None for name in schemas.LEDGER_TABLES}
    ledger = root if isinstance(root, Ledger) else Ledger(spark, root, format, options or {})
    parts = []
    for name, cols in wanted.items():
        scan = ledger.table(name, cols)
        parts.append(
            scan.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), "rows", F.lit(len(scan.columns)).alias("columns")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _report_sql() -> dict[str, str]:
    from ledgertrace.plans import reports

    return {name: getattr(reports, f"{name.upper()}_SQL") for name in WATCHLIST_REPORTS}


def _counts_sql(extra: str = "") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report,{extra} CAST((SELECT count(*) FROM ({sql}) q) AS BIGINT) AS rows"
        for name, sql in _report_sql().items()
    )


EXTRACTION_JOB_SQL = _counts_sql()

REPORT_COMPACTION_SQL = _counts_sql(" CAST(1 AS INTEGER) AS files,")

REPORT_HEADER_SIDECAR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, '{','.join(schema.fieldNames())}' AS header" for name, schema in REPORT_SCHEMAS.items()
)

LEDGER_TABLE_SCAN_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS "table", count(*) AS rows, CAST({len(schema.fields)} AS INTEGER) AS columns FROM {name}"""
    for name, schema in schemas.LEDGER_TABLES.items()
)


def _csv_sink_sql() -> str:
    from ledgertrace.plans import reports

    return reports.COLLECTOR_REL_OUTGOING_SQL


REPORT_CSV_SINK_SQL = _csv_sink_sql()
