"""Streaming trip rollups, either updated continuously or published once each day is finalized."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, StringType

from tripdepot.frames import from_rows
from tripdepot.functions.times import as_instant, as_wall_clock, day_of
from tripdepot.operators.rollup import merge_rollups, metric_aggs, build_rollup
from tripdepot.schema import (
    LOCATION_COL,
    PICKUP_COL,
    ROLLUP_SCHEMA,
    TAG_COL,
    TAGGED_TRIP_SCHEMA,
    build_schema,
)
from tripdepot.sources.rollup_table import MONTHLY_ROLLUP_LAYOUT, RollupTable
from tripdepot.sources.run_log import RunLog
from tripdepot.sources.table import Table
from tripdepot.streaming.inbox import MicroBatch, cached, for_each_batch

_OPEN_PARTITION = "open"
_FIRST_OPEN_DAY_KEY = "first_open_day"
_DAILY_ROLLUP_SCHEMA = build_schema(*ROLLUP_SCHEMA, is_open=BooleanType())
_QUARANTINE_SCHEMA = build_schema(*TAGGED_TRIP_SCHEMA, reason=StringType())
# Open and closed days share one table so that closing a day is a single commit.
_OPEN_CLOSED_LAYOUT = replace(
    MONTHLY_ROLLUP_LAYOUT, part=f"IF(is_open, '{_OPEN_PARTITION}', 'closed')"
)


def maintain_rollup_from_trips(
    trips: DataFrame, rollup: RollupTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Maintain ``rollup`` as the daily aggregate of all trips streamed so far.

    There is no watermark, so late trips are never dropped. State is one row per location and day,
    so it grows with the date range rather than the trip count. Each micro-batch upserts the new
    totals for the keys it changed, which makes retries idempotent.
    """
    rollup.create()

    def upsert_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as updated_totals:
            rollup.upsert(updated_totals)

    return for_each_batch(build_rollup(trips), checkpoint_dir, upsert_batch).outputMode(
        "update"
    )


def maintain_windowed_rollup(
    trips: DataFrame,
    rollup: RollupTable,
    checkpoint_dir: str,
    window_duration: str = "1 day",
) -> DataStreamWriter:
    """Maintain ``rollup`` as the tumbling-window aggregate of all trips streamed so far.

    Each micro-batch's aggregates are added to the stored totals and committed with the batch's
    idempotency marker. The stream is therefore stateless and needs no watermark: open windows are
    visible immediately, late and future-dated trips are never dropped, and the result does not
    depend on batch boundaries.
    """
    rollup.create()

    def accumulate_batch(batch: MicroBatch) -> None:
        if batch.is_in(rollup):
            return
        window_totals = batch.rows.groupBy(
            LOCATION_COL, F.window(as_instant(PICKUP_COL), window_duration)
        ).agg(*metric_aggs())
        batch_rollup = window_totals.withColumn(
            "bucket", as_wall_clock("window.start")
        ).select(*ROLLUP_SCHEMA.names)
        with cached(batch_rollup):
            rollup.accumulate(batch_rollup, batch.receipt)

    return for_each_batch(trips, checkpoint_dir, accumulate_batch)


class FinalizedDailyRollup:
    """Daily rollup that publishes each day once, after its grace period has passed in event time.

    Trips arrive as one delivery per tag, in tag order. After each delivery, days that ended at
    least ``grace_days`` before the latest pickup so far are closed. Trips for a closed day are
    quarantined as 'late'. Pickups on or after ``faulty_from`` are quarantined as 'clock_fault' and
    never cause a day to close.
    """

    def __init__(
        self, spark: SparkSession, root: str, faulty_from: date, grace_days: int = 2
    ) -> None:
        self.days = Table(
            spark, f"{root}/days", _DAILY_ROLLUP_SCHEMA, _OPEN_CLOSED_LAYOUT
        )
        self.set_aside = RunLog(spark, f"{root}/set_aside", _QUARANTINE_SCHEMA)
        self.faulty_from = faulty_from
        self.grace = timedelta(days=grace_days)

    def follow(self, trips: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        self.days.create()
        return for_each_batch(trips, checkpoint_dir, self._take)

    def published(self) -> DataFrame:
        """Return the rollup rows for closed days."""
        return self.days.read().filter("NOT is_open").drop("is_open")

    def _take(self, batch: MicroBatch) -> None:
        if batch.is_in(self.days):
            return
        snapshot = self.days.version()
        first_open_day = date.fromisoformat(
            snapshot.notes.get(_FIRST_OPEN_DAY_KEY, date.min.isoformat())
        )

        # After a restart, one micro-batch can contain several deliveries. Check each against the
        # cutoff set by earlier deliveries, so the results do not depend on when the job ran.
        tag_cutoffs = []
        for tag, latest_day in sorted(self._latest_days(batch.rows).items()):
            tag_cutoffs.append((tag, first_open_day))
            if latest_day and latest_day > first_open_day + self.grace:
                first_open_day = latest_day - self.grace
        cutoffs_df = from_rows(
            self.days.spark, tag_cutoffs, f"{TAG_COL} string, open_from date"
        )

        pickup_day = day_of(PICKUP_COL)
        reason = F.when(pickup_day >= self.faulty_from, "clock_fault")
        reason = reason.when(pickup_day < F.col("open_from"), "late")
        trips = batch.rows.join(F.broadcast(cutoffs_df), TAG_COL).withColumn(
            "reason", reason
        )
        self.set_aside.record(batch.name, trips.filter("reason IS NOT NULL"))

        open_rollup = self.days.read([_OPEN_PARTITION], snapshot).drop("is_open")
        merged_rollup = merge_rollups(
            open_rollup, build_rollup(trips.filter("reason IS NULL"))
        )
        commit_metadata = {
            **batch.receipt,
            _FIRST_OPEN_DAY_KEY: first_open_day.isoformat(),
        }
        merged_rollup = merged_rollup.withColumn(
            "is_open", day_of("bucket") >= first_open_day
        )
        self.days.swap(
            snapshot,
            snapshot.folders_of([_OPEN_PARTITION]),
            merged_rollup,
            commit_metadata,
        )

    def _latest_days(self, trips: DataFrame) -> Mapping[str, date | None]:
        """Return the latest pickup day for each tag, ignoring clock faults."""
        pickup_day = day_of(PICKUP_COL)
        return dict(
            trips.groupBy(TAG_COL)
            .agg(F.max(F.when(pickup_day < self.faulty_from, pickup_day)))
            .collect()
        )
