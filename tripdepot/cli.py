"""The command line: ``python -m tripdepot --root <folder> <command> ...``.

``--root`` is the folder that holds the stored tables. The exit status is 1 if a month was rejected,
a check found something or a command failed, so that a scheduler can raise the alarm.
"""

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripdepot.errors import SPARK_ERRORS, TableChanged, TableNotFound, summarize_error
from tripdepot.operators.ledger import (
    BASELINE_WEEKS,
    find_coverage_gaps,
    detect_volume_anomalies,
)
from tripdepot.operators.long_trips import LONG_TRIP_QUANTILE, rank_longest_trips
from tripdepot.operators.uploads import compute_daily_health
from tripdepot.operators.versions import reconcile
from tripdepot.periods import Period
from tripdepot.plans.adhoc import run_sql
from tripdepot.plans.crm_sync import CrmSync
from tripdepot.plans.database_load import copy_by_month
from tripdepot.plans.etl import run_etl
from tripdepot.plans.load import Mode, Status
from tripdepot.plans.transfer import dump_days, export_csv
from tripdepot.schema import FEED_SCHEMA
from tripdepot.scratch import checkpoint
from tripdepot.session import get_or_create_session
from tripdepot.sources import upkeep
from tripdepot.sources.database import Database
from tripdepot.sources.database_table import DatabaseTable
from tripdepot.sources.feed_table import FeedTable
from tripdepot.sources.month_files import MonthFolder
from tripdepot.sources.warehouse import Warehouse
from tripdepot.streaming.feed import append_deduplicated_versions
from tripdepot.streaming.inbox import run_available_now, read_inbox_stream
from tripdepot.streaming.ingest import ingest_files

PREVIEW_ROWS = 50


def load(warehouse: Warehouse, args: Namespace) -> int:
    """Load a range of years, then update the audit, the long-trip report and the rollup."""
    source = MonthFolder(warehouse.spark, args.source)
    outcomes = run_etl(
        warehouse, source, *args.years, args.mode, args.run, args.months_per_write
    )
    for outcome in outcomes:
        print(
            outcome.filename, outcome.status, outcome.reason or outcome.file_rows or ""
        )
    return int(any(outcome.status == Status.REJECTED for outcome in outcomes))


def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Load the new months that have appeared in a folder since last time, and update the rollup."""
    run_available_now(
        ingest_files(warehouse.trips, args.inbox, f"{args.root}/ingest_progress")
    )
    warehouse.rollup.refresh(warehouse.trips)


def delete(warehouse: Warehouse, args: Namespace) -> None:
    """Take the given tags out of the trip table, and update the rollup."""
    warehouse.trips.delete(args.tags)
    warehouse.rollup.refresh(warehouse.trips)


def truncate(warehouse: Warehouse, args: Namespace) -> None:
    """Take all trips out of the trip table, and update the rollup."""
    warehouse.trips.truncate()
    warehouse.rollup.refresh(warehouse.trips)


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the small files of the given tags, or of all."""
    upkeep.compact(warehouse.trips, args.tags or None)
    warehouse.rollup.refresh(warehouse.trips)


def unused(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders that no table under the root needs any more."""
    crm = CrmSync(warehouse.spark, args.root)
    for path in warehouse.unused_paths(crm.table) + crm.unused_paths():
        print(path)


def check(warehouse: Warehouse, args: Namespace) -> int:
    """Show the days of a range that the trip table lacks or whose volume is far off."""
    period = Period(args.start, args.end)
    with_history = Period(period.start - timedelta(weeks=BASELINE_WEEKS), period.end)
    trips = warehouse.trips.read_period(with_history)
    alerts = detect_volume_anomalies(trips, period).filter("alert <> 'ok'")
    return _show_findings(find_coverage_gaps(trips, period), alerts)


def long_trips(warehouse: Warehouse, args: Namespace) -> None:
    """Show the longest of the trips at or above a distance percentile."""
    rank_longest_trips(warehouse.trips.read(), args.fraction, args.rows).show(
        args.rows, truncate=False
    )


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL query against the trips and their rollup."""
    trips = warehouse.trips.view()
    rollup = warehouse.rollup.read_live(warehouse.trips)
    run_sql(args.statement, trips, rollup).show(args.rows, truncate=False)


def export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the trip table as headerless CSV, and print the folder that holds the files."""
    print(*export_csv(warehouse.trips.read(), args.target).paths(), sep="\n")


def dump(warehouse: Warehouse, args: Namespace) -> None:
    """Dump the distinct trips of a range of days, and print each day's folder."""
    period = Period(args.start, args.end)
    days = dump_days(warehouse.trips.read_period(period), args.target, period)
    print(*days.paths(day.isoformat() for day in period.days()), sep="\n")


def to_database(warehouse: Warehouse, args: Namespace) -> int:
    """Copy the trip table month by month into a database table."""
    target = DatabaseTable(warehouse.spark, _database_from_args(args), args.table)
    results = copy_by_month(target, warehouse.trips.read(), Mode(args.mode), args.dump)
    for tag, result in results.items():
        print(tag, result.status, result.error or f"{result.seconds:.1f} s")
    return int(any(result.error for result in results.values()))


def database_sql(warehouse: Warehouse, args: Namespace) -> None:
    """Have a database run a statement, and show its answer."""
    _database_from_args(args).run(warehouse.spark, args.statement).show(
        args.rows, truncate=False
    )


def store_feed(warehouse: Warehouse, args: Namespace) -> None:
    """File the feed's new deliveries by day and without repeats, so that syncs read less."""
    table = FeedTable(warehouse.spark, args.feed)
    deliveries = read_inbox_stream(warehouse.spark, args.inbox, FEED_SCHEMA)
    run_available_now(
        append_deduplicated_versions(deliveries, table, f"{args.feed}/progress")
    )


def crm_sync(warehouse: Warehouse, args: Namespace) -> None:
    """Run the daily CRM syncs of a range of days that have not run yet."""
    feed = _read_feed(warehouse.spark, args.feed)
    runs = CrmSync(warehouse.spark, args.root).catch_up(
        feed, Period(args.start, args.end)
    )
    runs.orderBy("run_day").show(PREVIEW_ROWS)


def crm_backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Send the trips picked up in a range of days to the CRM table again."""
    feed = _read_feed(warehouse.spark, args.feed)
    records = CrmSync(warehouse.spark, args.root).backfill(
        feed, Period(args.start, args.end)
    )
    records.groupBy("sync_action").count().show()


def crm_copy(warehouse: Warehouse, args: Namespace) -> None:
    """Bring the CRM's copy of the distinct trips up to date with the trip table."""
    warehouse.crm_copy.sync(warehouse.trips)


def crm_withdraw(warehouse: Warehouse, args: Namespace) -> None:
    """Remove the CRM records whose trips have left the trip table since this command last ran."""
    links = warehouse.spark.read.parquet(args.links)
    removed = CrmSync(warehouse.spark, args.root).delete_withdrawn(
        warehouse.trips, links
    )
    print(removed.count(), "records removed")


def crm_check(warehouse: Warehouse, args: Namespace) -> int:
    """Show the days on which uploads failed or did not run, and trips that differ in the CRM."""
    feed = _read_feed(warehouse.spark, args.feed)
    results = warehouse.spark.read.parquet(args.results)
    problems = reconcile(feed, CrmSync(warehouse.spark, args.root).table.records())
    return _show_findings(
        compute_daily_health(results).filter("alert <> 'ok'"), problems
    )


def _database_from_args(args: Namespace) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(
        args.url,
        properties,
        args.max_connections,
        args.text_type,
        args.bulk_load,
        args.bulk_loads,
    )


def _read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed that ``store-feed`` keeps at ``path``, or else the plain Parquet files there."""
    table = FeedTable(spark, path)
    return table.dated() if table.exists() else spark.read.parquet(path)


def _show_findings(*reports: DataFrame) -> int:
    """Show the start of each report that has rows. The exit status is 1 if there is any."""
    findings = [report for report in map(checkpoint, reports) if not report.isEmpty()]
    for report in findings:
        report.orderBy(report.columns[0]).show(PREVIEW_ROWS, truncate=False)
    return int(bool(findings))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripdepot", description="Load and report on taxi trips."
    )
    parser.add_argument(
        "--root", required=True, help="folder that holds the stored tables"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        command.set_defaults(command=run)
        return command

    def add_days(command: argparse.ArgumentParser) -> None:
        command.add_argument("start", type=date.fromisoformat, help="first day")
        command.add_argument("end", type=date.fromisoformat, help="day after the last")

    def add_mode(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--mode", type=str.capitalize, choices=list(Mode), default=Mode.SKIP
        )

    def add_database(command: argparse.ArgumentParser) -> None:
        command.add_argument("url", help="JDBC URL")
        command.add_argument(
            "--properties", type=Path, help="JSON file with user and password"
        )
        command.add_argument(
            "--max-connections", type=int, default=Database.connections
        )
        command.add_argument("--text-type", default=Database.text_type)
        command.add_argument(
            "--bulk-load", default=Database.bulk_load, metavar="STATEMENT"
        )
        command.add_argument(
            "--bulk-loads", type=int, default=Database.bulk_loads, metavar="N"
        )

    command = add(load)
    command.add_argument("source", help="folder of monthly Parquet files")
    command.add_argument(
        "years", nargs=2, type=int, metavar="year", help="first and last year"
    )
    add_mode(command)
    command.add_argument("--run", help="name under which a stopped load can be resumed")
    command.add_argument(
        "--months-per-write", type=int, help="months to publish together"
    )

    add(ingest).add_argument("inbox", help="folder in which monthly files appear")
    add(delete).add_argument("tags", nargs="+", metavar="tag", help="such as 22-07")
    add(compact).add_argument("tags", nargs="*", metavar="tag", help="such as 22-07")
    add(truncate)
    add(unused)
    add_days(add(check))

    command = add(long_trips)
    command.add_argument("--fraction", type=float, default=LONG_TRIP_QUANTILE)
    command.add_argument("--rows", type=int, default=PREVIEW_ROWS)

    command = add(sql)
    command.add_argument("statement")
    command.add_argument("--rows", type=int, default=PREVIEW_ROWS)

    add(export).add_argument("target", help="folder of the export")

    command = add(dump)
    command.add_argument("target", help="folder of the dump")
    add_days(command)

    command = add(to_database)
    add_database(command)
    command.add_argument("table", help="name of the database table")
    command.add_argument(
        "--dump", help="write CSV files here and have the database bulk load them"
    )
    add_mode(command)

    command = add(database_sql)
    add_database(command)
    command.add_argument("statement")
    command.add_argument("--rows", type=int, default=PREVIEW_ROWS)

    command = add(store_feed)
    command.add_argument(
        "inbox", help="folder in which the feed's Parquet files appear"
    )
    command.add_argument("feed", help="folder of the stored feed")

    add(crm_copy)
    add(crm_withdraw).add_argument(
        "links", help="Parquet file or folder that ties ids to trips"
    )

    for command in map(add, (crm_sync, crm_backfill)):
        command.add_argument("feed", help="Parquet file or folder with the trip feed")
        add_days(command)

    command = add(crm_check)
    command.add_argument("feed", help="Parquet file or folder with the trip feed")
    command.add_argument(
        "results", help="Parquet file or folder with the answers to uploads"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        return (
            args.command(Warehouse(spark or get_or_create_session(), args.root), args)
            or 0
        )
    except (*SPARK_ERRORS, OSError, TableChanged, TableNotFound, ValueError) as error:
        print(f"error: {summarize_error(error)}", file=sys.stderr)
        return 1
