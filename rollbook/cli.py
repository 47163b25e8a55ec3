"""Command-line entry point for schedulers and spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollbook import catalog
from rollbook.operators.validation import InvalidSnapshot
from rollbook.plans.backfill import run_backfill
from rollbook.plans.ingest import ingest_drop_folders
from rollbook.plans.load import MissingSnapshot, import_ledger, run_load
from rollbook.plans.sites import read_landing_zone, run_all_sites
from rollbook.session import build_session
from rollbook.sinks.database import Database
from rollbook.sinks.ledger import Ledger
from rollbook.sinks.warehouse import Warehouse
from rollbook.sources.csv_files import read_records
from rollbook.sources.listing import list_files
from rollbook.sources.scratch import materialize
from rollbook.streaming.trigger import load_on_arrival

log = logging.getLogger("rollbook")

# Exit code for a missing or invalid snapshot. These failures are not retryable.
EXIT_REJECTED = 3

_PATH_HELP = {
    "--drop-folder": "the folder that the CSV snapshots are delivered to",
    "--landing-zone": "the folder that holds every site's drop folder",
    "--warehouse": "the folder of the Parquet tables",
    "--exports": "the folder of the exported reports",
    "--ledger": "the folder of the ledger of processed files",
    "--csv": "a CSV file whose filename column lists processed files",
    "--data-dir": "the folder of the input tables",
}
_OUTPUT_OPTIONS = ("--warehouse", "--exports", "--ledger")


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except (MissingSnapshot, InvalidSnapshot) as error:
        log.error("batch rejected: %s", error)
        return EXIT_REJECTED
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the latest batch from one drop folder."""
    paths = (args.drop_folder, args.warehouse, args.exports, args.ledger)
    result = run_load(spark, *paths, args.run_time, database=_database_from_args(args))
    print(result.export or result.status)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch one drop folder and load each new batch as it arrives."""
    paths = (args.drop_folder, args.warehouse, args.exports, args.ledger)
    load_on_arrival(
        spark, *paths, args.interval, database=_database_from_args(args)
    ).awaitTermination()


def _load_sites(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the latest batch for every site and write each load's status to the site_outcomes table."""
    warehouse = Warehouse(spark, args.warehouse)
    ledger = Ledger(spark, args.ledger)
    listing, records = read_landing_zone(spark, args.landing_zone, ledger)
    result = run_all_sites(
        listing,
        records,
        warehouse,
        args.exports,
        ledger,
        args.run_time,
        _database_from_args(args),
    )
    _show_outcome_summary(warehouse.replace("site_outcomes", result.outcomes))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all historical batches for every site and write each load's status to the backfill_outcomes table."""
    # A backfill writes to separate tables, so it must not mark files as processed in the regular load's ledger.
    warehouse = Warehouse(spark, args.warehouse)
    ledger = Ledger(spark, warehouse.location("backfill_ledger"))
    listing = list_files(spark, args.landing_zone, recursive=True)
    records = materialize(read_records(spark, args.landing_zone))
    result = run_backfill(
        listing, records, warehouse, args.exports, ledger, args.run_time
    )
    _show_outcome_summary(warehouse.replace("backfill_outcomes", result.outcomes))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest raw records from all sites' snapshot files into the drop_records table without running a load."""
    ingest_drop_folders(args.landing_zone, Warehouse(spark, args.warehouse))


def _import_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a legacy system's list of processed files into the ledger."""
    import_ledger(spark, args.csv, args.drop_folder, args.ledger)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on stored tables."""
    result = catalog.queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _database_from_args(args: argparse.Namespace) -> Database | None:
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return (
        Database(args.jdbc_url, properties, args.jdbc_connections)
        if args.jdbc_url
        else None
    )


def _show_outcome_summary(outcomes: DataFrame) -> None:
    outcomes.groupBy("status", "entity").count().orderBy("status", "entity").show(50)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Load and analyse course attendance with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[..., None], *path_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for option in path_options:
            sub.add_argument(option, required=True, help=_PATH_HELP[option])
        return sub

    load = add_command("load", _load, "--drop-folder", *_OUTPUT_OPTIONS)
    watch = add_command("watch", _watch, "--drop-folder", *_OUTPUT_OPTIONS)
    load_sites = add_command(
        "load-sites", _load_sites, "--landing-zone", *_OUTPUT_OPTIONS
    )
    backfill = add_command(
        "backfill", _backfill, "--landing-zone", "--warehouse", "--exports"
    )
    add_command("ingest", _ingest, "--landing-zone", "--warehouse")
    add_command("import-ledger", _import_ledger, "--csv", "--drop-folder", "--ledger")
    query = add_command("query", _query, "--data-dir")

    for sub in (load, load_sites, backfill):
        sub.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="the time in the export's name (default: now)",
        )
    backfill.add_argument(
        "--ledger",
        help="left untouched; a backfill keeps its own ledger in the warehouse",
    )
    for sub in (load, watch, load_sites):
        sub.add_argument("--jdbc-url", help="also publish the tables to this database")
        sub.add_argument(
            "--jdbc-properties",
            type=Path,
            help="a JSON file with JDBC properties, such as the password",
        )
        sub.add_argument(
            "--jdbc-connections",
            type=int,
            default=Database.connections,
            help="the most to open at once",
        )
    watch.add_argument(
        "--interval",
        help='how often to look, such as "1 minute" (default: look once and end)',
    )

    summaries = {
        name: inspect.getdoc(query_fn).splitlines()[0]
        for name, query_fn in catalog.queries().items()
    }
    query.add_argument(
        "name", choices=summaries, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}: {summary}" for name, summary in summaries.items()
    )
    return parser
