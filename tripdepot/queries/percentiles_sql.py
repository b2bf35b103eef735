"""Reference SQL for the expected output of the jobs in ``percentiles``."""

from tripdepot.queries.common_sql import (
    PICKUP_DAY,
    TRIP_COLUMNS,
    long_trips_sql,
    percentile_sql,
)

LONG_TRIPS = long_trips_sql("FROM loaded_trips")

LONGEST_TRIPS = f"""
SELECT (row_number() OVER (ORDER BY trip_distance DESC, {TRIP_COLUMNS}, filename))::INT
           AS trip_rank, *
FROM ({LONG_TRIPS}) QUALIFY trip_rank <= 1000
"""

LONG_TRIPS_BY_LOCATION = f"""
SELECT trips.*, exact::DOUBLE AS threshold
FROM loaded_trips AS trips
JOIN (SELECT pulocationid AS location, {percentile_sql()} AS exact FROM loaded_trips GROUP BY 1)
  ON location IS NOT DISTINCT FROM pulocationid AND trip_distance >= exact
"""

DISTANCE_THRESHOLD = f"""
SELECT {percentile_sql()}::DOUBLE AS threshold, count(trip_distance) AS value_count,
       (SELECT count(*) FROM ({LONG_TRIPS})) AS long_trip_count
FROM loaded_trips
"""

MEASURE_PERCENTILES = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, {fraction}::DECIMAL(3,2) AS fraction,
           count({measure}) AS value_count, {percentile_sql(measure, fraction)}::DOUBLE AS threshold
    FROM loaded_trips
    """
    for measure in (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    for fraction in (0, 0.25, 0.5, 0.75, 0.9, 0.99, 1)
)

SPEED_PERCENTILES = " UNION ALL ".join(f"""
    SELECT {fraction}::DECIMAL(3,2) AS fraction, count(trip_distance) AS value_count,
           quantile_cont(trip_distance::DOUBLE * 3.6e9
               / (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)), {fraction})
               AS threshold
    FROM loaded_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    """ for fraction in (0.5, 0.9, 0.99))

DAILY_LOCATION_THRESHOLDS = f"""
SELECT pulocationid, bucket, trip_count, exact::DOUBLE AS threshold,
       len([miles FOR miles IN distances IF miles >= exact]) AS long_trip_count
FROM (SELECT pulocationid, {PICKUP_DAY} AS bucket, count(*) AS trip_count,
             {percentile_sql()} AS exact, list(trip_distance) AS distances
      FROM loaded_trips GROUP BY 1, 2)
"""

THRESHOLDS_BY_LOAD = f"""
SELECT tag AS filename, {percentile_sql("own_distance")}::DOUBLE AS file_threshold,
       {percentile_sql()}::DOUBLE AS table_threshold, count(trip_distance) AS table_values
FROM (SELECT tag, trip_distance, IF(filename = tag, trip_distance, NULL) AS own_distance
      FROM (SELECT DISTINCT filename AS tag FROM loaded_trips) JOIN loaded_trips ON filename <= tag)
GROUP BY tag
"""

_UPPER_FENCE = (
    f"4 * {percentile_sql(fraction=0.75)} - 3 * {percentile_sql(fraction=0.25)}"
)
_TRIM_PASS_CTES = ", ".join(f"""
    kept_{pass_index + 1} AS MATERIALIZED (
        SELECT pulocationid, trip_distance, passes + (largest > fence)::INT AS passes, total
        FROM kept_{pass_index}
        JOIN (SELECT pulocationid AS location, {_UPPER_FENCE} AS fence, max(trip_distance) AS largest
              FROM kept_{pass_index} GROUP BY 1)
          ON location IS NOT DISTINCT FROM pulocationid AND trip_distance <= fence)
    """ for pass_index in range(10))

TRIMMED_THRESHOLDS = f"""
WITH kept_0 AS (
    SELECT pulocationid, trip_distance, 0 AS passes,
           count(*) OVER (PARTITION BY pulocationid) AS total
    FROM loaded_trips WHERE trip_distance IS NOT NULL
), {_TRIM_PASS_CTES}
SELECT pulocationid, max(passes) AS rounds, count(*) AS kept_count,
       max(total) - count(*) AS removed_count, max(trip_distance) AS max_kept,
       {percentile_sql()}::DOUBLE AS threshold
FROM kept_10 GROUP BY pulocationid
"""
