"""The warehouse tables and their locations under a common root directory."""

from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tripdepot.schema import TAGGED_TRIP_SCHEMA, TIMESTAMP_TYPE, build_schema
from tripdepot.sources.rollup_table import RollupTable
from tripdepot.sources.run_log import RunLog
from tripdepot.sources.table import TableLayout, Table
from tripdepot.sources.trip_copy import TripReplicaTable
from tripdepot.sources.trip_table import TripTable, followed_version
from tripdepot.sources.upkeep import unused_paths

AUDIT_SCHEMA = build_schema(
    filename=StringType(),
    status=StringType(),
    file_rows=LongType(),
    bad_rows=LongType(),
    table_rows=LongType(),
    first_pickup=TIMESTAMP_TYPE,
    last_pickup=TIMESTAMP_TYPE,
    reason=StringType(),
    check_seconds=DoubleType(),
    write_seconds=DoubleType(),
    recorded_at=TimestampType(),
)


class Warehouse:
    """The trip table and its derived tables. Each is created by the first job that writes to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.trips = TripTable(spark, f"{root}/trips")
        self.rollup = RollupTable(spark, f"{root}/daily_rollup")
        self.long_trips = Table(
            spark, f"{root}/long_trips", TAGGED_TRIP_SCHEMA, TableLayout(rebalance=True)
        )
        self.audit = RunLog(spark, f"{root}/load_audit", AUDIT_SCHEMA)
        self.crm_copy = TripReplicaTable(spark, f"{root}/crm_copy")

    def unused_paths(self, *downstream_tables: Table) -> list[str]:
        """Return the directories that no table needs any longer.

        Replaced trip data is retained until the rollup, the CRM replica and any other
        ``downstream_tables`` of the trip table have processed the change.
        """
        synced_versions = set(
            map(followed_version, (self.rollup, self.crm_copy, *downstream_tables))
        ) - {None}
        paths = unused_paths(self.trips, since=min(synced_versions, default=None))
        for table in (self.rollup, self.long_trips, self.audit, self.crm_copy):
            paths += unused_paths(table)
        return paths
