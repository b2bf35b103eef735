"""The daily rollup table, maintained incrementally to match a full recompute from the trips."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from tripdepot.frames import collect_distinct_days
from tripdepot.functions.times import is_on_days
from tripdepot.operators.rollup import merge_rollups, build_rollup
from tripdepot.schema import LOCATION_COL, PICKUP_COL, ROLLUP_SCHEMA, ROLLUP_KEY
from tripdepot.sources.table import TableLayout, CommitMetadata, Table, TableVersion
from tripdepot.sources.trip_table import TRIP_VERSION

# A month has at most 31 rows per location, so daily partitions would produce only tiny files.
MONTHLY_ROLLUP_LAYOUT = TableLayout(
    time="bucket", order=("bucket", LOCATION_COL), rebalance=True
)


class _RollupUpdate(NamedTuple):
    """Stale partition directories of the rollup and their replacement rows."""

    stale: set[str]
    rows: DataFrame


class RollupTable(Table):
    """Daily aggregates per location, partitioned by month and sorted by day and location."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ROLLUP_SCHEMA, MONTHLY_ROLLUP_LAYOUT)

    def create_from(self, trips_df: DataFrame) -> Self:
        """Create the table and populate it from ``trips_df``, unless it was already written to."""
        if self.create().version().number == 0:
            self.overwrite(build_rollup(trips_df))
        return self

    def refresh(self, trip_table: Table) -> None:
        """Create the rollup of ``trip_table``, or incrementally update the days that changed.

        The source version is recorded in the commit metadata. A refresh is therefore idempotent
        and applies every change since that version, even if its job failed before refreshing.
        """
        source_version = trip_table.version()
        base_version = self.create().version()
        if base_version.notes.get(TRIP_VERSION) != source_version.number:
            stale_dirs, replacement_df = self._catch_up(
                base_version, trip_table, source_version
            )
            self.swap(
                base_version,
                stale_dirs,
                replacement_df,
                {TRIP_VERSION: source_version.number},
            )

    def read_live(self, trip_table: Table) -> DataFrame:
        """Return the rollup as it would be after a refresh, without writing anything."""
        if not self.exists():
            return build_rollup(trip_table.read())
        base_version = self.version()
        stale_dirs, replacement_df = self._catch_up(
            base_version, trip_table, trip_table.version()
        )
        return self.read_folders(set(base_version.folders) - stale_dirs).unionByName(
            replacement_df
        )

    def recompute(self, trip_table: Table, days: Collection[date]) -> None:
        """Recompute ``days`` from ``trip_table``, dropping location-day pairs with no trips left."""
        if days:
            base_version = self.version()
            self.swap(
                base_version,
                *self._start_over(base_version, days, trip_table.read_days(days)),
            )

    def upsert(self, rollup_df: DataFrame) -> None:
        """Upsert fully aggregated rollup rows, keyed by location and day."""
        if days := collect_distinct_days(rollup_df, "bucket"):
            base_version = self.version()
            stale_dirs = base_version.folders_around(days)
            existing_df = self.read_folders(stale_dirs)
            unchanged_df = existing_df.join(
                rollup_df,
                [existing_df[key].eqNullSafe(rollup_df[key]) for key in ROLLUP_KEY],
                "anti",
            )
            self.swap(base_version, stale_dirs, unchanged_df.unionByName(rollup_df))

    def accumulate(
        self, rollup_df: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Merge a rollup of additional trips into the stored aggregates for the same buckets."""
        base_version = self.version()
        stale_dirs = base_version.folders_around(
            collect_distinct_days(rollup_df, "bucket")
        )
        self.swap(
            base_version,
            stale_dirs,
            merge_rollups(self.read_folders(stale_dirs), rollup_df),
            metadata,
        )

    def _catch_up(
        self,
        base_version: TableVersion,
        trip_table: Table,
        source_version: TableVersion,
    ) -> _RollupUpdate:
        if TRIP_VERSION not in base_version.notes:
            return _RollupUpdate(
                set(base_version.folders),
                build_rollup(trip_table.read(version=source_version)),
            )
        synced_version = trip_table.version(base_version.notes[TRIP_VERSION])
        changed_df = trip_table.read_folders(
            source_version.folders_changed_since(synced_version)
        )
        days = collect_distinct_days(changed_df, PICKUP_COL)
        if set(synced_version.folders) <= set(source_version.folders):
            stale_dirs = base_version.folders_around(days)
            return _RollupUpdate(
                stale_dirs,
                merge_rollups(self.read_folders(stale_dirs), build_rollup(changed_df)),
            )
        # A max cannot be updated incrementally after deletes, so recompute the affected days.
        return self._start_over(
            base_version, days, trip_table.read_days(days, source_version)
        )

    def _start_over(
        self, base_version: TableVersion, days: Collection[date], trips_df: DataFrame
    ) -> _RollupUpdate:
        stale_dirs = base_version.folders_around(days)
        unchanged_df = self.read_folders(stale_dirs).filter(~is_on_days("bucket", days))
        return _RollupUpdate(
            stale_dirs, unchanged_df.unionByName(build_rollup(trips_df))
        )
