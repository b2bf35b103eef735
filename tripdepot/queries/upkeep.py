"""Trip table maintenance jobs: partitioning, compaction, deletes, deduplication and ad hoc SQL."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdepot.operators.duplicates import (
    deduplicate_with_counts,
    deduplicate_with_stable_ids,
)
from tripdepot.operators.ledger import compute_control_totals, summarize_by_month
from tripdepot.plans.adhoc import ROLLUP_VIEW, run_sql
from tripdepot.queries.inputs import loaded_trips, create_seeded_warehouse
from tripdepot.schema import DISTANCE_COL, TAG_COL
from tripdepot.scratch import create_scratch_dir
from tripdepot.sources.trip_table import (
    write_range_partitioned_by_distance,
    write_partitioned_by_pickup_month,
)
from tripdepot.sources.upkeep import compact

WEEKLY_REVENUE = f"""
SELECT time_bucket(INTERVAL '7 days', bucket) AS week,
       count(DISTINCT pulocationid) AS locations,
       CAST(sum(sum_pax) AS DECIMAL(28, 2)) AS sum_pax,
       CAST(sum(sum_fare) AS DECIMAL(28, 2)) AS sum_fare
FROM {ROLLUP_VIEW}
GROUP BY week
"""


def time_partitioned_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips partitioned by pickup month and summarize each partition.

    Unlike in the trip table, out-of-month trips are stored under their actual pickup month, so a
    time range query scans only the matching partitions.
    """
    table = write_partitioned_by_pickup_month(
        loaded_trips(spark, data_dir), create_scratch_dir(spark)
    )
    return summarize_by_month(table.read())


def distance_ordered_read(
    spark: SparkSession,
    data_dir: str,
    min_distance: Decimal | int = 10,
    max_distance: Decimal | int = 20,
) -> DataFrame:
    """Range-partition a copy of the trips by distance and read ``[min_distance, max_distance)``."""
    table = write_range_partitioned_by_distance(
        loaded_trips(spark, data_dir), create_scratch_dir(spark)
    )
    return table.read().filter(
        (F.col(DISTANCE_COL) >= min_distance) & (F.col(DISTANCE_COL) < max_distance)
    )


def delete_by_tag(spark: SparkSession, data_dir: str, tag: str = "22-07") -> DataFrame:
    """Delete all rows loaded from one source file and return the trip table.

    The month is then treated as not loaded, so the next load in Skip mode reloads it.
    """
    trip_table = create_seeded_warehouse(spark, data_dir).trips
    trip_table.delete([tag])
    return trip_table.read()


def compact_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files written by loads and return control totals and file counts per tag."""
    trip_table = create_seeded_warehouse(spark, data_dir).trips

    def select_file_names(phase: str) -> DataFrame:
        return trip_table.read().select(TAG_COL, F.input_file_name().alias(phase))

    before_df = select_file_names("before")
    compact(trip_table)
    files_df = before_df.unionByName(
        select_file_names("after"), allowMissingColumns=True
    ).distinct()
    file_counts = (
        F.count(phase).alias(f"files_{phase}") for phase in ("before", "after")
    )
    return compute_control_totals(trip_table.read()).join(
        files_df.groupBy(TAG_COL).agg(*file_counts), TAG_COL
    )


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips, returning each with its earliest tag and occurrence count.

    Trips have no primary key, so rows are duplicates when all 19 columns match.
    """
    return deduplicate_with_counts(loaded_trips(spark, data_dir))


def assign_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips and assign each a deterministic ID that is stable across reloads.

    With this ID, resending a trip updates its record instead of inserting a duplicate.
    """
    return deduplicate_with_stable_ids(loaded_trips(spark, data_dir))


def sql_over_trips(
    spark: SparkSession, data_dir: str, statement: str = WEEKLY_REVENUE
) -> DataFrame:
    """Run a SQL statement against the trips or their daily rollup.

    See :func:`~tripdepot.plans.adhoc.run_sql` for the names available to the statement.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, with_rollup=True)
    return run_sql(statement, warehouse.trips.view(), warehouse.rollup.read())
