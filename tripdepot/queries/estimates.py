"""Approximate aggregations with known error bounds, and baseline models for validating new loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripdepot.functions.times import day_of
from tripdepot.models.fare import predict_fares
from tripdepot.models.volume import forecast_volume
from tripdepot.operators.long_trips import LONG_TRIP_QUANTILE
from tripdepot.operators.percentiles import Fraction
from tripdepot.operators.sketches import (
    DISTANCE_SKETCH_SCHEMA,
    filter_by_approx_percentile,
    build_daily_distance_sketches,
    estimate_distinct_trips,
    estimate_percentiles,
    estimate_monthly_distance_percentile,
)
from tripdepot.periods import Period
from tripdepot.queries.percentiles import UPPER_FRACTIONS
from tripdepot.queries.inputs import loaded_trips
from tripdepot.schema import (
    DISTANCE_COL,
    DROPOFF_COL,
    FARE_COL,
    LOCATION_COL,
    PICKUP_COL,
)
from tripdepot.scratch import create_scratch_dir
from tripdepot.sources.rollup_table import MONTHLY_ROLLUP_LAYOUT
from tripdepot.sources.table import Table

TRAINING_PERIOD = Period(date(2021, 7, 1), date(2023, 1, 1))
FORECAST_PERIOD = Period(date(2023, 1, 1), date(2023, 2, 1))


def approx_distance_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of trip distance to within 0.1% rank error."""
    estimates_df = estimate_percentiles(
        loaded_trips(spark, data_dir), DISTANCE_COL, UPPER_FRACTIONS
    )
    return estimates_df.withColumn(
        "fraction", estimates_df.fraction.cast("decimal(3,2)")
    )


def approx_long_trips(
    spark: SparkSession, data_dir: str, fraction: Fraction = LONG_TRIP_QUANTILE
) -> DataFrame:
    """Return trips at or above the approximate long-trip threshold."""
    return filter_by_approx_percentile(
        loaded_trips(spark, data_dir), DISTANCE_COL, fraction
    )


def approx_percentile_rollup(
    spark: SparkSession, data_dir: str, fraction: Fraction = LONG_TRIP_QUANTILE
) -> DataFrame:
    """Store a distance sketch per location and day, and estimate monthly percentiles from them."""
    sketch_table = Table(
        spark, create_scratch_dir(spark), DISTANCE_SKETCH_SCHEMA, MONTHLY_ROLLUP_LAYOUT
    ).create()
    sketch_table.overwrite(build_daily_distance_sketches(loaded_trips(spark, data_dir)))
    return estimate_monthly_distance_percentile(sketch_table.read(), fraction)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and approximate distinct counts, per file and overall, to detect duplicate loads."""
    return estimate_distinct_trips(loaded_trips(spark, data_dir))


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    history: Period = TRAINING_PERIOD,
    horizon: Period = FORECAST_PERIOD,
) -> DataFrame:
    """Return forecast and actual trip counts per location for each day in ``horizon``.

    A count far below the forecast suggests that the load dropped trips for that location.
    """
    return forecast_volume(loaded_trips(spark, data_dir), history, horizon)


def fare_plausibility_model(
    spark: SparkSession, data_dir: str, new_from: date = FORECAST_PERIOD.start
) -> DataFrame:
    """Predict fares for trips on or after ``new_from`` using a model trained on earlier trips.

    Fares far from the prediction should be reviewed before they skew the rollup's maximums.
    Trips with implausible meter readings are excluded.
    """
    trips_df = loaded_trips(spark, data_dir)
    is_new = day_of(PICKUP_COL) >= new_from
    return predict_fares(trips_df.filter(~is_new), trips_df.filter(is_new)).select(
        PICKUP_COL,
        DROPOFF_COL,
        LOCATION_COL,
        "dolocationid",
        "ratecodeid",
        DISTANCE_COL,
        FARE_COL,
        "predicted_fare",
    )
