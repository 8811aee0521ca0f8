"""Command line: run the extraction job, compact or snapshot its reports, or any query.

    spark-submit --py-files ledgertrace.zip ledgertrace/cli.py extract --tables /data/ledger --out /data/reports
    python -m ledgertrace.cli extract --tables /data/ledger --out /data/reports --resume
    python -m ledgertrace.cli compact --src /data/reports --dst /data/merged --files 1
    python -m ledgertrace.cli snapshot --src /data/reports --dst /data/published --date 2027-01-09
    python -m ledgertrace.cli query money_trail_hops --tables /data/ledger --out /data/trails

Settings such as ``spark.checkpoint.dir`` come from the Spark configuration.
"""

from __future__ import annotations

import argparse
import datetime as dt

from ledgertrace.operators.attribution import TRUSTED_SOURCES
from ledgertrace.operators.watchlist import DENIED_FAMILIES
from ledgertrace.plans import job
from ledgertrace.plans.catalog import QUERIES
from ledgertrace.plans.extraction import WATCHLIST_REPORTS
from ledgertrace.session import build_session
from ledgertrace.sinks import reports as sink
from ledgertrace.sources.ledger import Ledger


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="ledgertrace", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)

    extract = commands.add_parser("extract", help="write the 13 watchlist reports")
    extract.add_argument("--tables", required=True)
    extract.add_argument("--out", required=True)
    extract.add_argument("--seeds-csv", help="a headed CSV file to read the seed watchlist from")
    extract.add_argument("--collectors-csv", help="a headed CSV file to read the collector watchlist from")
    extract.add_argument("--resume", action="store_true", help="keep reports a stopped run finished")
    extract.add_argument("--denied", nargs="*", default=list(DENIED_FAMILIES))
    extract.add_argument("--trusted", nargs="*", default=list(TRUSTED_SOURCES))

    compact = commands.add_parser("compact", help="merge each report's parts into headed files")
    compact.add_argument("--src", required=True)
    compact.add_argument("--dst", required=True)
    compact.add_argument("--files", type=int, default=1)

    snapshot = commands.add_parser("snapshot", help="publish dated, compressed copies of the reports")
    snapshot.add_argument("--src", required=True)
    snapshot.add_argument("--dst", required=True)
    snapshot.add_argument("--date", default=dt.datetime.now(dt.timezone.utc).date().isoformat())

    query = commands.add_parser("query", help="run one query and write its result as Parquet")
    query.add_argument("name", choices=sorted(QUERIES))
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse(argv)
    spark = build_session("ledgertrace-" + args.command)
    if args.command == "extract":
        lists = {"seed_addresses": args.seeds_csv, "collector_addresses": args.collectors_csv}
        ledger = Ledger(spark, args.tables, sources={k: {"path": v, "format": "csv"} for k, v in lists.items() if v})
        result = job.extraction_job(
            spark, ledger, args.out, denied_families=args.denied, trusted_sources=args.trusted, resume=args.resume
        )
        result.show(len(WATCHLIST_REPORTS), truncate=False)
    elif args.command == "compact":
        for name in WATCHLIST_REPORTS:
            files, rows = sink.compact_report(spark, args.src, args.dst, name, args.files)
            print(f"{name}\t{files} files\t{rows} rows")
    elif args.command == "snapshot":
        job.publish_snapshots(spark, args.src, args.dst, args.date).show(len(WATCHLIST_REPORTS), truncate=False)
    else:
        QUERIES[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
