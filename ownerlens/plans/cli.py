"""Command line for the batch jobs, for ``spark-submit``.

    spark-submit ownerlens/plans/cli.py --state hdfs:///screening/state import --lists hdfs:///landing/lists
    spark-submit ownerlens/plans/cli.py --state ... fetch --outcomes hdfs:///runs/2025-07/outcomes.parquet --limit 55
    spark-submit ownerlens/plans/cli.py --state ... parse --landed hdfs:///data --filings hdfs:///decoded.parquet
    spark-submit ownerlens/plans/cli.py --state ... export --out hdfs:///exports
    spark-submit ownerlens/plans/cli.py --state ... stats
    spark-submit ownerlens/plans/cli.py --state ... cleanup --landed hdfs:///data --max-age-days 90 --dry-run

File inputs (``--lists``, ``--landed``) are either Parquet tables shaped like the file
table (``path, modification_time, length, content``) or folders read with Spark's
``binaryFile`` source, paths taken relative to the folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from ownerlens.plans import jobs
from ownerlens.session import build_session
from ownerlens.sources.state_store import StateStore
from ownerlens.streaming.jobs import relative_paths


def read_files(spark: SparkSession, location: str, with_content: bool = True) -> DataFrame:
    """A file table from a Parquet table or from a folder of files."""
    if location.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(location)
    else:
        raw = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(location))
        df = relative_paths(raw, location)
    cols = ["path", "modification_time", "length"] + (["content"] if with_content else [])
    return df.select(*cols)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ownerlens", description=__doc__.split("\n\n")[0])
    p.add_argument("--state", required=True, help="shared folder of the state snapshots")
    p.add_argument("--as-of", default=None, help="run time (UTC, ISO format); default now")
    sub = p.add_subparsers(dest="command", required=True)
    s = sub.add_parser("import", help="import company-list files")
    s.add_argument("--lists", required=True)
    s.add_argument("--delimiter", default=";")
    s = sub.add_parser("fetch", help="apply a download run's fetch outcomes")
    s.add_argument("--outcomes", required=True)
    s.add_argument("--limit", type=int, default=None)
    s = sub.add_parser("parse", help="parse every queued document that has landed")
    s.add_argument("--landed", required=True)
    s.add_argument("--filings", required=True)
    s.add_argument("--limit", type=int, default=None, help="only the first queued companies")
    s = sub.add_parser("export", help="write the qualified leads file")
    s.add_argument("--out", required=True)
    sub.add_parser("stats", help="print funnel statistics")
    s = sub.add_parser("run", help="import, fetch, parse, export and statistics")
    for a in ("--lists", "--outcomes", "--landed", "--filings", "--out"):
        s.add_argument(a, required=True)
    s.add_argument("--limit", type=int, default=None)
    s.add_argument("--run-id", help="resume this run; a new one starts without it")
    s = sub.add_parser("cleanup", help="age-based retention: record the listing without "
                                          "expired files (storage lifecycle deletes them)")
    s.add_argument("--landed", required=True)
    s.add_argument("--max-age-days", type=int, default=90)
    s.add_argument("--delete-all", action="store_true", help="expire every document and export")
    s.add_argument("--dry-run", action="store_true")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame | None:
    """Run one subcommand; returns the DataFrame it reports."""
    args = _parser().parse_args(argv)
    spark = spark or build_session()
    as_of = args.as_of or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    store = StateStore(spark, args.state)
    if args.command == "import":
        return jobs.company_import_job(store, read_files(spark, args.lists), as_of,
                                       delimiter=args.delimiter).audit()
    if args.command == "fetch":
        return jobs.fetch_outcome_job(store, spark.read.parquet(args.outcomes), as_of, args.limit)
    if args.command == "parse":
        return jobs.parse_job(store, read_files(spark, args.landed, with_content=False),
                              spark.read.parquet(args.filings), as_of,
                              limit=args.limit).tally
    if args.command == "export":
        stamp = dt.datetime.fromisoformat(as_of).strftime("%Y%m%d_%H%M%S")
        out = jobs.leads_export_job(store, args.out, label=f"qualified_leads_{stamp}")
        print(f"{out.count} leads written to {out.file}")
        return out.rows
    if args.command == "stats":
        return jobs.stats_report_job(store)
    if args.command == "run":
        res = jobs.screening_run(store, read_files(spark, args.lists),
                                 spark.read.parquet(args.outcomes),
                                 read_files(spark, args.landed, with_content=False),
                                 spark.read.parquet(args.filings), as_of, args.out, args.limit,
                                 args.run_id)
        return res.stats
    if args.command == "cleanup":
        days = 0 if args.delete_all else args.max_age_days
        return jobs.retention_cleanup_job(store, read_files(spark, args.landed, with_content=False),
                                          as_of, days, args.dry_run)
    return None


if __name__ == "__main__":
    result = main(sys.argv[1:])
    if result is not None:
        result.show(truncate=False)
