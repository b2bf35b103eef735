"""Find and remove duplicate trips caused by repeated records, overlaps or double loads."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdepot.frames import collect_distinct_files
from tripdepot.functions.identity import trip_id
from tripdepot.operators.joins import skew_join_groups
from tripdepot.schema import (
    CRM_TRIP_SCHEMA,
    EXTERNAL_ID_COL,
    PICKUP_COL,
    TAG_COL,
    TRIP_SCHEMA,
)

# This many distinct trips take about 50 MB in a hash table.
TRIPS_PER_TASK = 250_000
# Rows are hashed into buckets by pickup time to detect skew: a heavily duplicated trip inflates its bucket.
_NUM_BUCKETS = 4096


def _repartition_by_trip(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` for grouping by trip, with up to about :data:`TRIPS_PER_TASK` trips per task.

    Nearly all trips are distinct, so map-side aggregation would hold a whole input split in memory
    without reducing the shuffle. Instead, rows are shuffled first and the aggregation reuses that
    partitioning. Only if a single trip may have more duplicates than one task should handle is the
    key salted with the source partition ID, at the cost of a second shuffle.

    Eagerly scans the pickup times of ``rows`` to count them.
    """
    bucket_counts_df = rows.groupBy(
        F.pmod(F.xxhash64(PICKUP_COL), _NUM_BUCKETS)
    ).count()
    total_rows, max_bucket_rows = bucket_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    if (total_rows or 0) <= TRIPS_PER_TASK:
        return rows
    num_partitions = max(
        ceil(total_rows / TRIPS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    salt = (
        [F.spark_partition_id()]
        if max_bucket_rows - total_rows / _NUM_BUCKETS > TRIPS_PER_TASK
        else []
    )
    return rows.repartition(num_partitions, *TRIP_SCHEMA.names, *salt)


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Return the distinct trips, without the tag column."""
    return _repartition_by_trip(trips.selectExpr(*TRIP_SCHEMA.names)).distinct()


def deduplicate_with_counts(trips: DataFrame) -> DataFrame:
    """Deduplicate trips, keeping each trip's first tag and its row count as ``copies``."""
    # min() on a string would force a sort-based aggregation on all 19 columns, so use the tag's rank.
    tag_names = [
        tag for tag in collect_distinct_files(trips, TAG_COL) if tag is not None
    ]
    tags = F.lit(tag_names).cast("array<string>")
    first_tag = F.element_at(
        tags, F.min(F.array_position(tags, F.col(TAG_COL))).cast("int")
    )
    grouped = _repartition_by_trip(trips).groupBy(*TRIP_SCHEMA.names)
    return grouped.agg(first_tag.alias(TAG_COL), F.count("*").alias("copies"))


def deduplicate_with_stable_ids(trips: DataFrame) -> DataFrame:
    """Deduplicate trips and add a deterministic ``external_id`` derived only from their values."""
    return distinct_trips(trips).select(trip_id().alias(EXTERNAL_ID_COL), "*")


def diff_trips(
    before: DataFrame, after: DataFrame, both: DataFrame | None = None
) -> DataFrame:
    """Return the trips present on only one side, with their stable ID, as 'added' or 'removed'.

    A change in a trip's duplicate count is not reported. Rows known to be on both sides can be
    passed once, as ``both``.
    """
    combined_df = before.selectExpr(*TRIP_SCHEMA.names, "-1 AS side").union(
        after.selectExpr(*TRIP_SCHEMA.names, "1")
    )
    if both is not None:
        combined_df = combined_df.union(both.selectExpr(*TRIP_SCHEMA.names, "0"))
    change_kind = (
        "CASE WHEN min(side) = 1 THEN 'added' WHEN max(side) = -1 THEN 'removed' END"
    )
    changes_df = (
        _repartition_by_trip(combined_df)
        .groupBy(*TRIP_SCHEMA.names)
        .agg(F.expr(change_kind).alias("change_kind"))
    )
    return changes_df.filter("change_kind IS NOT NULL").select(
        trip_id().alias(EXTERNAL_ID_COL), "*"
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return CRM records that duplicate another record's trip, with the lowest ID as ``kept_id``."""
    with_pickup_df = records.filter(F.col(PICKUP_COL).isNotNull()).select(
        EXTERNAL_ID_COL, *CRM_TRIP_SCHEMA.names
    )
    duplicate_groups_df = (
        with_pickup_df.groupBy(*CRM_TRIP_SCHEMA.names)
        .agg(F.min(EXTERNAL_ID_COL).alias("kept_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return (
        skew_join_groups(
            with_pickup_df,
            duplicate_groups_df,
            CRM_TRIP_SCHEMA.names,
            size="group_size",
        )
        .filter(F.col(EXTERNAL_ID_COL) != F.col("kept_id"))
        .select(EXTERNAL_ID_COL, "kept_id", "group_size")
    )
