"""Sync the trip feed to the CRM: daily, by date range, or in full.

Every sync writes an extract with one version per trip and then upserts that extract. Both steps
are keyed by run ID, so runs are idempotent and can be repeated or restarted.
"""

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tripdepot.frames import collect_distinct_days, from_rows
from tripdepot.functions.identity import trip_id
from tripdepot.functions.times import day_of
from tripdepot.operators.joins import semi_join
from tripdepot.operators.versions import (
    get_latest_versions,
    get_latest_versions_in_period,
    filter_by_change_date,
    without_id,
)
from tripdepot.periods import Period
from tripdepot.schema import (
    CRM_RECORD_SCHEMA,
    EXTERNAL_ID_COL,
    FARE_COL,
    FEED_SCHEMA,
    PICKUP_COL,
    TOTAL_TYPE,
    build_schema,
)
from tripdepot.scratch import checkpoint
from tripdepot.sources.crm_table import ID_BLOCK_SIZE, CrmTable
from tripdepot.sources.run_log import RUN_COLUMN, RunLog
from tripdepot.sources.table import TableVersion
from tripdepot.sources.trip_table import TRIP_VERSION, TripTable, followed_version
from tripdepot.sources.upkeep import unused_paths
from tripdepot.threads import run_concurrently

DAILY_RUN_SCHEMA = build_schema(
    run_day=DateType(),
    inserted=LongType(),
    updated=LongType(),
    crm_records=LongType(),
    sum_fare=TOTAL_TYPE,
)


class CrmSync:
    """Manages the CRM table under ``root``, along with the extracts and logs of its sync runs."""

    def __init__(
        self, spark: SparkSession, root: str, block_size: int = ID_BLOCK_SIZE
    ) -> None:
        self.spark = spark
        self.root = root
        self.table = CrmTable(spark, f"{root}/crm_trips", block_size=block_size)
        self.extracts = RunLog(spark, f"{root}/crm_extracts", FEED_SCHEMA, gather=False)
        self.without_id = RunLog(spark, f"{root}/crm_rows_without_id", FEED_SCHEMA)
        self.daily_runs = RunLog(spark, f"{root}/crm_daily_runs", DAILY_RUN_SCHEMA)
        self.withdrawn = RunLog(spark, f"{root}/crm_withdrawn", CRM_RECORD_SCHEMA)

    def sync_all(self, feed: DataFrame, run_id: str = "whole-feed") -> DataFrame:
        """Upsert every trip's latest version and return the records with their ``sync_action``."""
        run_concurrently(
            self.spark,
            lambda: self.without_id.record(run_id, without_id(feed)),
            lambda: self.extracts.record(run_id, get_latest_versions(feed)),
        )
        return self._upsert(run_id)

    def sync_day(self, feed: DataFrame, day: date) -> DataFrame:
        """Upsert the versions whose change date is ``day``, regardless of pickup time."""
        self._extract_days(feed, [day])
        return self._upsert(day.isoformat())

    def backfill(self, feed: DataFrame, period: Period) -> DataFrame:
        """Upsert every trip whose latest version has a pickup time in ``period``."""
        run_id = f"backfill-{period.start}-{period.end}"
        self.extracts.record(run_id, get_latest_versions_in_period(feed, period))
        return self._upsert(run_id)

    def catch_up(
        self, feed: DataFrame, period: Period, max_days: int | None = None
    ) -> DataFrame:
        """Sync the pending days of ``period`` in order and return the period's daily run log.

        ``max_days`` limits the days synced, and the next call resumes from there. Table totals are
        computed once per call, then updated incrementally from the records each day changes.
        """
        pending = [
            day for day in period.days() if not self.daily_runs.has(day.isoformat())
        ]
        days = pending[:max_days]
        if days:
            self._extract_days(feed, days)
            totals = _compute_totals(self.table.create().read())
            for day in days:
                self._run_day(day, totals)
        return self.daily_runs.create().rows(day.isoformat() for day in period.days())

    def delete_withdrawn(self, trips: TripTable, links: DataFrame) -> DataFrame:
        """Delete and return the records whose trips were all removed from ``trips`` since the last call.

        ``links`` maps each ``external_id`` to the column values of one or more trips. The first call
        only records the version of ``trips``. Records are archived with their staff notes before deletion.
        """
        current = trips.version()
        last_version = followed_version(self.table.create())
        run_id = f"trips-{last_version}-to-{current.number}"
        if last_version not in (None, current.number):
            ids = checkpoint(
                _find_withdrawn_ids(trips, trips.version(last_version), current, links)
            )
            self.withdrawn.record(run_id, self.table.read_ids(ids))
        removed = self.withdrawn.create().rows([run_id])
        if last_version != current.number:
            self.table.delete_ids(removed, {TRIP_VERSION: current.number})
        return removed

    def unused_paths(self) -> list[str]:
        """Return the directories that the tables no longer reference."""
        tables = (
            self.table,
            self.extracts,
            self.without_id,
            self.daily_runs,
            self.withdrawn,
        )
        return [path for table in tables for path in unused_paths(table)]

    def _run_day(self, day: date, totals: Counter) -> None:
        """Upsert a day's extract, update the running ``totals`` in place, and log the run.

        If interrupted between the upsert and the log write, a retry recognizes the records it
        already inserted and reports the same counts.
        """
        run_id = day.isoformat()
        versions = self.extracts.rows([run_id])
        new_totals, old_totals = run_concurrently(
            self.spark,
            lambda: _compute_totals(versions),
            lambda: _compute_totals(
                self.table.read_ids(versions), ~F.col("inserted_by").eqNullSafe(run_id)
            ),
        )
        self.table.upsert(versions, run_id)
        totals.update(new_totals)
        totals.subtract(old_totals)
        counts = (
            new_totals["records"] - old_totals["marked"],
            old_totals["marked"],
            totals["records"],
        )
        row = (day, *counts, totals["sum_fare"] if totals["fares"] else None)
        self.daily_runs.record(run_id, from_rows(self.spark, [row], DAILY_RUN_SCHEMA))

    def _extract_days(self, feed: DataFrame, days: list[date]) -> None:
        """Write the extracts for several days together to avoid scanning the feed once per day."""
        run_ids = [day.isoformat() for day in days]
        changes = filter_by_change_date(feed, days).withColumn(
            RUN_COLUMN, day_of("changed_at").cast("string")
        )
        run_concurrently(
            self.spark,
            lambda: self.without_id.create().replace(run_ids, without_id(changes)),
            lambda: self.extracts.create().replace(
                run_ids, get_latest_versions(changes, RUN_COLUMN)
            ),
        )

    def _upsert(self, run_id: str) -> DataFrame:
        self.table.create().upsert(self.extracts.rows([run_id]), run_id)
        return self.table.records_after(run_id)


def _compute_totals(df: DataFrame, count_condition: Column | bool = False) -> Counter:
    aggregates = {
        "records": F.count("*"),
        "marked": F.count_if(F.lit(count_condition)),
        "fares": F.count(FARE_COL),
        "sum_fare": F.zeroifnull(F.sum(FARE_COL)),
    }
    return Counter(dict(zip(aggregates, df.agg(*aggregates.values()).first())))


def _find_withdrawn_ids(
    trips: TripTable, before: TableVersion, after: TableVersion, links: DataFrame
) -> DataFrame:
    """Return the IDs with a linked trip removed between two versions of ``trips`` and none remaining."""

    def select_trip_ids(df: DataFrame) -> DataFrame:
        return df.select(trip_id().alias("trip_id"))

    links = links.filter(F.col(EXTERNAL_ID_COL).isNotNull())
    links = checkpoint(
        links.select(EXTERNAL_ID_COL, PICKUP_COL, trip_id().alias("trip_id"))
    )
    removed_trips = trips.changes_between(before, after).filter(
        "change_kind = 'removed'"
    )
    broken_links = semi_join(links, select_trip_ids(removed_trips), "trip_id")
    affected_links = checkpoint(semi_join(links, broken_links, EXTERNAL_ID_COL))
    remaining_trips = trips.read_days(
        collect_distinct_days(affected_links, PICKUP_COL), after
    )
    active_ids = (
        semi_join(affected_links, select_trip_ids(remaining_trips), "trip_id")
        .select(EXTERNAL_ID_COL)
        .distinct()
    )
    return (
        affected_links.select(EXTERNAL_ID_COL)
        .distinct()
        .join(active_ids, EXTERNAL_ID_COL, "anti")
    )
