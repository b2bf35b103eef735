"""Row-level loads, backfills and selective reloads, for cases that a full monthly load does not cover."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdepot.frames import collect_distinct_days, collect_distinct_files
from tripdepot.functions.tags import is_month_file
from tripdepot.operators.conform import (
    REJECT_REASON_COL,
    conform_to_trip_schema,
    conform_checked,
    first_reject_reason,
)
from tripdepot.operators.quality import find_unchanged_months, count_month_differences
from tripdepot.operators.rollup import diff_rollup_on_replace
from tripdepot.periods import Month, Period
from tripdepot.plans.load import Mode, LoadOutcome, Status, load_months
from tripdepot.schema import PICKUP_COL, SOURCE_FILE_COL, TAG_COL
from tripdepot.sources.month_files import MonthlySource
from tripdepot.sources.run_log import RunLog
from tripdepot.sources.trip_table import TripTable

log = logging.getLogger(__name__)


def load_valid_rows(
    table: TripTable, source_df: DataFrame, quarantine_path: str, run: str
) -> RunLog:
    """Append the valid rows of ``source_df`` and write the invalid rows unchanged to a quarantine table.

    The quarantine is written first, so valid rows are never committed before the invalid ones are
    saved. Retrying a run does not create duplicates in either table.
    """
    reason = F.when(
        is_month_file(SOURCE_FILE_COL), first_reject_reason(source_df.schema)
    ).otherwise("bad_name")
    invalid_df = source_df.withColumn("reason", reason).filter("reason IS NOT NULL")
    quarantine = RunLog(table.spark, quarantine_path, invalid_df.schema)
    idempotency_key = f"good-rows-{run}"
    if idempotency_key not in table.create().version().notes:
        quarantine.record(run, invalid_df)
        table.append(
            conform_to_trip_schema(
                source_df.filter(reason.isNull()), keep=[SOURCE_FILE_COL]
            ),
            {idempotency_key: True},
        )
    return quarantine


def backfill_period(
    table: TripTable, source_df: DataFrame, period: Period
) -> dict[str, int]:
    """Atomically replace the trips picked up in ``period`` with those in ``source_df``.

    This applies to all tags, but only partitions with trips in the period are rewritten. Returns
    the counts of rejected source rows by reason, including rows with a null pickup time.
    """
    in_period = period.holds(PICKUP_COL)
    checked_df = conform_checked(source_df.filter(is_month_file(SOURCE_FILE_COL)))
    candidates = checked_df.filter(in_period | F.col(PICKUP_COL).isNull())

    reject_counts_df = (
        candidates.filter(F.col(REJECT_REASON_COL).isNotNull())
        .groupBy(REJECT_REASON_COL)
        .count()
    )
    reject_counts = dict(reject_counts_df.collect())
    if reject_counts:
        log.warning(
            "The backfill of %s leaves out source rows: %s", period, reject_counts
        )

    snapshot = table.version()
    tags = collect_distinct_files(table.read_period(period, snapshot), TAG_COL)
    stale_folders = snapshot.folders_of(tags) & snapshot.folders_around(period.days())
    retained_df = table.read_folders(stale_folders).filter(~in_period)
    replacement_df = candidates.filter(F.col(REJECT_REASON_COL).isNull()).select(
        retained_df.columns
    )
    table.swap(snapshot, stale_folders, retained_df.unionByName(replacement_df))
    return reject_counts


def _read_source_for_loaded_months(
    source: MonthlySource, months: Sequence[Month], loaded_tags: Collection[str]
) -> tuple[DataFrame, list[str]]:
    """Return the source rows and tags of the ``months`` that are both loaded and available in ``source``."""
    file_names = source.available(
        [month.file_name for month in months if month.tag in loaded_tags]
    )
    return source.read(file_names).rows, [
        month.tag for month in months if month.file_name in file_names
    ]


def compare_with_source(
    trips: DataFrame, source: MonthlySource, months: Sequence[Month]
) -> DataFrame:
    """Count the differences between ``trips`` and ``source`` for the ``months`` present in both."""
    source_df, tags = _read_source_for_loaded_months(
        source, months, collect_distinct_files(trips, TAG_COL)
    )
    return count_month_differences(trips, source_df, tags)


def reload_changed_months(
    table: TripTable, source: MonthlySource, months: Sequence[Month]
) -> list[LoadOutcome]:
    """Load ``months`` in Replace mode, skipping those whose source files match the stored data."""
    source_df, tags = _read_source_for_loaded_months(
        source, months, table.create().loaded_tags()
    )
    unchanged_tags = find_unchanged_months(table.read(tags), source_df, tags)
    outcomes = [LoadOutcome(tag, Status.SKIPPED) for tag in unchanged_tags]
    outcomes += load_months(
        table,
        source,
        [month for month in months if month.tag not in unchanged_tags],
        Mode.REPLACE,
    )
    return sorted(outcomes, key=lambda outcome: outcome.filename)


def preview_rollup_changes(
    table: TripTable, tag: str, replacement_df: DataFrame
) -> DataFrame:
    """Return how the daily rollup would change if ``replacement_df`` replaced the trips with ``tag``.

    For other tags, only the partitions that may contain the affected days are read.
    """
    snapshot = table.version()
    pickups = (
        table.read([tag], snapshot)
        .select(PICKUP_COL)
        .union(replacement_df.select(PICKUP_COL))
    )
    trips = table.read_days(collect_distinct_days(pickups, PICKUP_COL), snapshot)
    return diff_rollup_on_replace(trips, F.col(TAG_COL).eqNullSafe(tag), replacement_df)
