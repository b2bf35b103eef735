"""The trip table, and copies of it optimized for specific query patterns."""

from calendar import monthrange
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripdepot.frames import collect_distinct_days
from tripdepot.functions.folder_names import is_unhashed_name
from tripdepot.functions.tags import PICKUP_IN_TAG_MONTH
from tripdepot.functions.times import month_of
from tripdepot.operators.duplicates import diff_trips
from tripdepot.schema import (
    DISTANCE_COL,
    LOCATION_COL,
    PICKUP_COL,
    PICKUP_DATE_COL,
    TAG_COL,
    TAGGED_TRIP_SCHEMA,
)
from tripdepot.sources.table import TableLayout, Table, TableVersion, folder_month

# Commit metadata key under which a derived table records the trip table version it is synced to.
TRIP_VERSION = "trip_version"

# Buckets for distances under 1, 3, 7, 15... miles. Sorting by bucket, then location, lets Parquet
# use page statistics to skip data for filters on either column.
_DISTANCE_BUCKET_EXPR = f"floor(log2(1 + greatest(CAST({DISTANCE_COL} AS DOUBLE), 0)))"

TAG_LAYOUT = TableLayout(
    part=TAG_COL,
    time=PICKUP_COL,
    dated=PICKUP_IN_TAG_MONTH,
    order=(_DISTANCE_BUCKET_EXPR, LOCATION_COL),
)
PICKUP_MONTH_LAYOUT = TableLayout(time=PICKUP_COL)
DISTANCE_LAYOUT = TableLayout(order=(DISTANCE_COL,))


class TripTable(Table):
    """Trips partitioned by tag, then split into in-month trips and the few out-of-month trips.

    Each tag can be read, replaced or deleted independently, and a time-range read scans only the
    matching months and the out-of-month partitions. Monthly files are already clustered this way,
    so a load needs no shuffle: each task writes the rows it reads, however large the month is.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = TAGGED_TRIP_SCHEMA
    ) -> None:
        super().__init__(spark, path, schema, TAG_LAYOUT)

    def loaded_tags(self) -> set[str]:
        """Return the tags that have rows, using only table metadata."""
        return self.version().parts

    def view(self) -> DataFrame:
        """Return the trips with ``pickup_date`` and ``pickup_month`` columns for ad hoc queries.

        Tag and month come from the partition columns where possible, so a filter on either, or on
        a single date, enables partition pruning. Date-range filters skip files using Parquet
        statistics.
        """
        df = self.scan(self.version().folders)
        is_unhashed = is_unhashed_name("part")
        in_month_df = df.filter(F.col("month") == month_of("day")).withColumn(
            TAG_COL, F.col("part")
        )
        out_of_month_df = df.filter("month IS NULL").withColumn(
            "month", month_of("day")
        )
        out_of_month_df = (
            out_of_month_df.filter(is_unhashed)
            .withColumn(TAG_COL, F.col("part"))
            .union(out_of_month_df.filter(~is_unhashed))
        )
        date_exprs = (f"day AS {PICKUP_DATE_COL}", "month AS pickup_month")
        return in_month_df.union(out_of_month_df).selectExpr(
            *self.schema.names, *date_exprs
        )

    def changes_between(
        self, from_version: TableVersion, to_version: TableVersion
    ) -> DataFrame:
        """Return the trips added or removed between two versions, for downstream replicas.

        Removed directories are diffed against added ones. The same days are also read from the
        unchanged directories, since a trip removed from one file may still exist in another.
        """
        changed_dirs = to_version.folders_changed_since(from_version)
        unchanged_dirs = set(to_version.folders) - changed_dirs
        days = self._days_to_compare(changed_dirs, unchanged_dirs)

        def read_dirs(partition_dirs: set[str], version: TableVersion) -> DataFrame:
            version_dirs = [
                partition_dir
                for partition_dir in version.folders
                if partition_dir in partition_dirs
            ]
            return self.read_days(days, replace(version, folders=version_dirs))

        return diff_trips(
            read_dirs(changed_dirs, from_version),
            read_dirs(changed_dirs, to_version),
            both=read_dirs(unchanged_dirs, to_version),
        )

    def _days_to_compare(
        self, changed_dirs: set[str], unchanged_dirs: set[str]
    ) -> set[date]:
        """Return a set of days that covers all trips in ``changed_dirs``.

        Exact days are only needed to narrow the scan of ``unchanged_dirs``. A month with no
        unchanged directory is included in full, based on its partition value and without a scan.
        """
        months_to_scan = {None, *map(folder_month, unchanged_dirs)}
        dirs_to_scan = {
            partition_dir
            for partition_dir in changed_dirs
            if folder_month(partition_dir) in months_to_scan
        }
        days = collect_distinct_days(self.read_folders(dirs_to_scan), PICKUP_COL)
        for month_start in set(map(folder_month, changed_dirs - dirs_to_scan)):
            _, days_in_month = monthrange(month_start.year, month_start.month)
            days.update(
                month_start.replace(day=day + 1) for day in range(days_in_month)
            )
        return days


def followed_version(derived_table: Table) -> int | None:
    """Return the trip table version ``derived_table`` is synced to, or None if never synced."""
    return (
        derived_table.version().notes.get(TRIP_VERSION)
        if derived_table.exists()
        else None
    )


def write_partitioned_by_pickup_month(trips_df: DataFrame, path: str) -> Table:
    """Write ``trips_df`` partitioned by pickup month, overwriting any existing copy.

    Only out-of-month trips are shuffled, since they would otherwise create tiny files in every task.
    """
    table = Table(
        trips_df.sparkSession, path, TAGGED_TRIP_SCHEMA, PICKUP_MONTH_LAYOUT
    ).create()
    out_of_month_df = table.rebalanced(trips_df.filter(f"NOT {PICKUP_IN_TAG_MONTH}"))
    table.overwrite(trips_df.filter(PICKUP_IN_TAG_MONTH).unionByName(out_of_month_df))
    return table


def write_range_partitioned_by_distance(
    trips_df: DataFrame, path: str, file_count: int | None = None
) -> Table:
    """Write ``trips_df`` range-partitioned by distance, with one range per file.

    Distance filters can then skip files using footer statistics. The range key is salted with the
    input partition ID to mitigate skew, so a very common distance is spread over several files.
    If ``file_count`` is omitted, the session's shuffle settings determine the number of files.
    """
    salted_df = trips_df.selectExpr("*", "spark_partition_id() AS origin")
    partitioned_df = salted_df.repartitionByRange(
        *([file_count] if file_count else []), DISTANCE_COL, "origin"
    )
    table = Table(
        trips_df.sparkSession, path, TAGGED_TRIP_SCHEMA, DISTANCE_LAYOUT
    ).create()
    table.overwrite(partitioned_df)
    return table
