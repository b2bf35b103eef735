"""Passenger and fare metrics per pickup location and time bucket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdepot.functions.times import bucket_start
from tripdepot.schema import (
    FARE_COL,
    LOCATION_COL,
    PICKUP_COL,
    ROLLUP_SCHEMA,
    ROLLUP_KEY,
    TRIP_SCHEMA,
    select_fields,
)

# The trip columns required to build a rollup.
ROLLUP_INPUT_SCHEMA = select_fields(
    TRIP_SCHEMA, PICKUP_COL, LOCATION_COL, "passenger_count", FARE_COL
)

# Metric name -> (aggregate function, source column). Partial results can be merged by applying
# the same aggregate function again.
METRICS = {
    "sum_pax": ("sum", "passenger_count"),
    "high_pax": ("max", "passenger_count"),
    "sum_fare": ("sum", FARE_COL),
    "max_fare": ("max", FARE_COL),
    "low_fare": ("min", FARE_COL),
}


def metric_aggs() -> list[Column]:
    """Return the aggregate expressions that compute the metrics from trips."""
    return [
        F.expr(f"{agg_func}({column}) AS {name}")
        for name, (agg_func, column) in METRICS.items()
    ]


def _merge_metric_aggs() -> list[Column]:
    return [
        F.expr(
            f"CAST({agg_func}({name}) AS {ROLLUP_SCHEMA[name].dataType.simpleString()}) AS {name}"
        )
        for name, (agg_func, _) in METRICS.items()
    ]


def build_rollup(trips_df: DataFrame, granularity: str = "day") -> DataFrame:
    """Aggregate trips by location and time bucket. ``trips_df`` may be a streaming DataFrame."""
    return trips_df.groupBy(
        LOCATION_COL, bucket_start(PICKUP_COL, granularity).alias("bucket")
    ).agg(*metric_aggs())


def merge_rollups(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge two rollups into the rollup of their combined trips."""
    return left_df.unionByName(right_df).groupBy(*ROLLUP_KEY).agg(*_merge_metric_aggs())


def build_multi_width_rollup(
    trips_df: DataFrame, granularities: Sequence[str]
) -> DataFrame:
    """Build rollups at several granularities, identified by the ``width`` column.

    Trips are scanned and aggregated once, at a base granularity that rolls up to all the others.
    """
    base_rollup_df = build_rollup(
        trips_df, "hour" if "hour" in granularities else "day"
    )
    buckets = [
        F.struct(
            F.lit(granularity).alias("width"),
            bucket_start("bucket", granularity).alias("bucket"),
        )
        for granularity in dict.fromkeys(granularities)
    ]
    return (
        base_rollup_df.select(F.inline(F.array(*buckets)), LOCATION_COL, *METRICS)
        .groupBy("width", *ROLLUP_KEY)
        .agg(*_merge_metric_aggs())
    )


def compute_location_totals(daily_df: DataFrame) -> DataFrame:
    """Compute all-time metrics and the date range per location using only the daily rollup."""
    return daily_df.groupBy(LOCATION_COL).agg(
        *_merge_metric_aggs(),
        F.count("*").alias("day_count"),
        F.min("bucket").alias("first_bucket"),
        F.max("bucket").alias("last_bucket"),
    )


def diff_rollup_on_replace(
    trips_df: DataFrame, is_replaced: Column, incoming_df: DataFrame
) -> DataFrame:
    """Compute the daily rollup changes if ``incoming_df`` replaces trips matching ``is_replaced``.

    Returns the rows whose ``change_kind`` is 'added', 'removed' or 'changed', with their new
    metrics. ``trips_df`` only needs to cover the affected days. The before and after states are
    computed in a single aggregation.
    """
    input_cols = (
        LOCATION_COL,
        bucket_start(PICKUP_COL).alias("bucket"),
        "passenger_count",
        FARE_COL,
    )
    combined_df = trips_df.select(
        *input_cols, F.lit(True).alias("before"), (~is_replaced).alias("after")
    ).union(incoming_df.select(*input_cols, F.lit(False), F.lit(True)))

    def aggregate_metrics(flag_col: str) -> Column:
        fields = [
            f"{agg_func}(IF({flag_col}, {column}, NULL)) AS {name}"
            for name, (agg_func, column) in METRICS.items()
        ]
        return F.expr(f"IF(bool_or({flag_col}), struct({', '.join(fields)}), NULL)")

    change_kind_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        combined_df.groupBy(*ROLLUP_KEY)
        .agg(
            aggregate_metrics("before").alias("old"),
            aggregate_metrics("after").alias("new"),
        )
        .filter("NOT old <=> new")
        .selectExpr(*ROLLUP_KEY, "new.*", f"{change_kind_sql} AS change_kind")
    )
