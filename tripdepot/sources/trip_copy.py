"""A deduplicated replica of the trip table for a CRM, keyed by stable trip ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from tripdepot.frames import collect_distinct_days
from tripdepot.operators.duplicates import deduplicate_with_stable_ids
from tripdepot.schema import EXTERNAL_ID_COL, PICKUP_COL, TRIP_SCHEMA, build_schema
from tripdepot.scratch import written_out
from tripdepot.sources.table import TableLayout, Table
from tripdepot.sources.trip_table import TRIP_VERSION, TripTable

REPLICA_TRIP_SCHEMA = build_schema(
    *build_schema(external_id=StringType()), *TRIP_SCHEMA, sync_no=IntegerType()
)


class TripReplicaTable(Table):
    """Trips partitioned by pickup month, each with the number of the sync that wrote it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            REPLICA_TRIP_SCHEMA,
            TableLayout(time=PICKUP_COL, rebalance=True),
        )

    def sync(self, trip_table: TripTable) -> None:
        """Atomically sync the replica with the distinct trips in ``trip_table``.

        The source version is recorded in the commit metadata, so only inserts and deletes since
        that version are applied, and repeating a sync is a no-op. Inserts are appended. Only month
        partitions with deletes are rewritten.
        """
        base_version = self.create().version()
        source_version = trip_table.version()
        synced_version_number = base_version.notes.get(TRIP_VERSION)
        if synced_version_number == source_version.number:
            return
        metadata = {
            TRIP_VERSION: source_version.number,
            "sync_no": base_version.notes.get("sync_no", 0) + 1,
        }

        def with_sync_number(df: DataFrame) -> DataFrame:
            return df.select(
                EXTERNAL_ID_COL,
                *TRIP_SCHEMA.names,
                F.lit(metadata["sync_no"]).alias("sync_no")
            )

        if synced_version_number is None:
            self.swap(
                base_version,
                [],
                with_sync_number(
                    deduplicate_with_stable_ids(trip_table.read(version=source_version))
                ),
                metadata,
            )
            return
        with written_out(
            trip_table.changes_between(
                trip_table.version(synced_version_number), source_version
            )
        ) as changes_df:
            removed_df = changes_df.filter("change_kind = 'removed'")
            stale_dirs = base_version.folders_around(
                collect_distinct_days(removed_df, PICKUP_COL)
            )
            unchanged_df = self.read_folders(stale_dirs).join(
                removed_df, EXTERNAL_ID_COL, "anti"
            )
            added_df = with_sync_number(changes_df.filter("change_kind = 'added'"))
            self.swap(
                base_version, stale_dirs, unchanged_df.unionByName(added_df), metadata
            )
