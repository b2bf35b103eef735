"""Jobs that compute exact percentiles over the trip table and filter trips by them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdepot.functions.times import bucket_start, microseconds_between
from tripdepot.operators.long_trips import (
    LONG_TRIP_QUANTILE,
    REPORT_ROW_LIMIT,
    take_long_trips,
    rank_longest_trips,
    compute_thresholds_by_load,
)
from tripdepot.operators.outliers import trim_outliers
from tripdepot.operators.percentiles import (
    Fraction,
    filter_by_percentile,
    filter_by_group_percentile,
    compute_column_percentiles,
    compute_percentiles,
)
from tripdepot.queries.inputs import loaded_trips
from tripdepot.schema import (
    DISTANCE_COL,
    DROPOFF_COL,
    FARE_COL,
    LOCATION_COL,
    PICKUP_COL,
    ROLLUP_KEY,
)

PROFILE_MEASURES = (
    "passenger_count",
    DISTANCE_COL,
    FARE_COL,
    "tip_amount",
    "total_amount",
)
PROFILE_FRACTIONS = (0, 0.25, 0.5, 0.75, 0.9, 0.99, 1)
UPPER_FRACTIONS = (0.5, 0.9, 0.99)

_FRACTION_EXPR = "CAST(fraction AS DECIMAL(3, 2)) AS fraction"
_THRESHOLD_EXPR = "CAST(threshold AS DOUBLE) AS threshold"


def long_trips(
    spark: SparkSession, data_dir: str, fraction: Fraction = LONG_TRIP_QUANTILE
) -> DataFrame:
    """Return all trips at or above the given distance percentile.

    The percentile is exact and interpolated. Ties are included, so the result may contain more
    than ``1 - fraction`` of the trips.
    """
    return filter_by_percentile(loaded_trips(spark, data_dir), DISTANCE_COL, fraction)


def long_trips_preview(
    spark: SparkSession, data_dir: str, count: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return up to ``count`` arbitrary long trips.

    This is intended as a quick preview, so the selection is nondeterministic.
    """
    return take_long_trips(loaded_trips(spark, data_dir), count=count)


def longest_trips_top(
    spark: SparkSession, data_dir: str, count: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the top ``count`` long trips by distance, ranked deterministically."""
    return rank_longest_trips(loaded_trips(spark, data_dir), count=count)


def long_trips_by_location(
    spark: SparkSession, data_dir: str, fraction: Fraction = LONG_TRIP_QUANTILE
) -> DataFrame:
    """Return trips at or above their pickup location's distance percentile, with that threshold.

    A global threshold would mostly select trips from outlying locations such as airports.
    """
    trips_df = loaded_trips(spark, data_dir)
    long_trips_df = filter_by_group_percentile(
        trips_df, DISTANCE_COL, fraction, [LOCATION_COL]
    )
    return long_trips_df.selectExpr(*trips_df.columns, _THRESHOLD_EXPR)


def distance_percentile(
    spark: SparkSession, data_dir: str, fraction: Fraction = LONG_TRIP_QUANTILE
) -> DataFrame:
    """Return the long-trip threshold with the counts of non-null distances and long trips."""
    return compute_percentiles(
        loaded_trips(spark, data_dir), DISTANCE_COL, [fraction]
    ).selectExpr(_THRESHOLD_EXPR, "value_count", "reached_count AS long_trip_count")


def percentile_profile(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = PROFILE_MEASURES
) -> DataFrame:
    """Compute the minimum, maximum, quartiles and upper percentiles of each measure.

    Use this to inspect the distributions before choosing a threshold.
    """
    profile_df = compute_column_percentiles(
        loaded_trips(spark, data_dir), measures, PROFILE_FRACTIONS
    )
    return profile_df.selectExpr(
        "measure", _FRACTION_EXPR, "value_count", _THRESHOLD_EXPR
    )


def speed_percentile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of speed (mph) for trips with a positive duration."""
    valid_trips_df = loaded_trips(spark, data_dir).filter(
        F.col(DROPOFF_COL) > F.col(PICKUP_COL)
    )
    # Dividing integer values rounds only once, so equal speeds produce identical doubles.
    distance_hundredths = F.rint(F.col(DISTANCE_COL).cast("double") * 100)
    speed_mph = (
        distance_hundredths
        * (3600e6 / 100)
        / microseconds_between(PICKUP_COL, DROPOFF_COL)
    )
    percentiles_df = compute_percentiles(valid_trips_df, speed_mph, UPPER_FRACTIONS)
    return percentiles_df.selectExpr(_FRACTION_EXPR, "value_count", _THRESHOLD_EXPR)


def daily_location_percentile(
    spark: SparkSession, data_dir: str, fraction: Fraction = LONG_TRIP_QUANTILE
) -> DataFrame:
    """Compute the distance percentile and long-trip count per location and day."""
    trips_df = loaded_trips(spark, data_dir).withColumn(
        "bucket", bucket_start(PICKUP_COL)
    )
    return compute_percentiles(
        trips_df, DISTANCE_COL, [fraction], ROLLUP_KEY
    ).selectExpr(
        *ROLLUP_KEY,
        "row_count AS trip_count",
        _THRESHOLD_EXPR,
        "reached_count AS long_trip_count"
    )


def percentile_by_load(
    spark: SparkSession, data_dir: str, fraction: Fraction = LONG_TRIP_QUANTILE
) -> DataFrame:
    """Compute the per-file and cumulative long-trip thresholds for each loaded month."""
    return compute_thresholds_by_load(loaded_trips(spark, data_dir), fraction)


def distance_outlier_trim(
    spark: SparkSession, data_dir: str, fraction: Fraction = LONG_TRIP_QUANTILE
) -> DataFrame:
    """Compute each location's long-trip threshold after removing distance outliers.

    Faulty meters report thousands of miles, which would inflate the threshold.
    """
    return trim_outliers(
        loaded_trips(spark, data_dir), DISTANCE_COL, LOCATION_COL, fraction
    )
