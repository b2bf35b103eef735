"""The long-trip report: trips at or above a percentile of the distance travelled."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripdepot.frames import collect_distinct_files, from_rows
from tripdepot.operators.percentiles import (
    Fraction,
    filter_by_percentile,
    exact_fraction,
    compute_percentiles,
    compute_cumulative_percentiles,
)
from tripdepot.schema import DISTANCE_COL, TAG_COL
from tripdepot.scratch import checkpoint
from tripdepot.threads import run_concurrently

LONG_TRIP_QUANTILE = 0.9
REPORT_ROW_LIMIT = 1000


def take_long_trips(
    trips_df: DataFrame,
    fraction: Fraction = LONG_TRIP_QUANTILE,
    count: int = REPORT_ROW_LIMIT,
) -> DataFrame:
    """Return up to ``count`` long trips. Which ones are returned is non-deterministic."""
    return filter_by_percentile(trips_df, DISTANCE_COL, fraction).limit(count)


def rank_longest_trips(
    trips_df: DataFrame,
    fraction: Fraction = LONG_TRIP_QUANTILE,
    count: int = REPORT_ROW_LIMIT,
) -> DataFrame:
    """Rank the top ``count`` long trips by distance, breaking ties on the remaining columns.

    Spark's top-k sends ``count`` rows from every task to a single task. To limit that, the
    percentile is first raised until only about ``count`` trips qualify, which also lets predicate
    pushdown skip the rest.
    """
    non_null_count = trips_df.filter(F.col(DISTANCE_COL).isNotNull()).count()
    effective_fraction = max(
        exact_fraction(fraction), 1 - Decimal(count) / max(non_null_count, 1)
    )
    sort_cols = [
        F.desc(DISTANCE_COL),
        *(F.asc_nulls_last(c) for c in trips_df.columns if c != DISTANCE_COL),
    ]
    top_df = (
        filter_by_percentile(trips_df, DISTANCE_COL, effective_fraction)
        .orderBy(*sort_cols)
        .limit(count)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("trip_rank"), "*"
    )


def compute_thresholds_by_load(
    trips_df: DataFrame, fraction: Fraction = LONG_TRIP_QUANTILE
) -> DataFrame:
    """Compute the distance threshold for each tag, both on its own and cumulatively up to it."""
    counts_df = checkpoint(
        trips_df.groupBy(TAG_COL, DISTANCE_COL).agg(F.count("*").alias("copies"))
    )
    # The tags and the thresholds have one row per monthly file, so both are safe to broadcast.
    tags = collect_distinct_files(counts_df, TAG_COL)
    loads_df = from_rows(
        trips_df.sparkSession, enumerate(tags), f"load int, {TAG_COL} string"
    )
    counts_df = counts_df.join(F.broadcast(loads_df), TAG_COL)

    per_file_df, cumulative_df = run_concurrently(
        trips_df.sparkSession,
        lambda: compute_percentiles(
            counts_df, DISTANCE_COL, [fraction], by=["load", TAG_COL], weight="copies"
        ),
        lambda: compute_cumulative_percentiles(
            counts_df, DISTANCE_COL, [fraction], "load", len(tags) - 1, "copies"
        ),
    )
    return (
        per_file_df.alias("alone")
        .join(F.broadcast(cumulative_df.alias("so_far")), "load")
        .selectExpr(
            TAG_COL,
            "CAST(alone.threshold AS DOUBLE) AS file_threshold",
            "CAST(so_far.threshold AS DOUBLE) AS table_threshold",
            "so_far.value_count AS table_values",
        )
    )
