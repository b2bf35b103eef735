"""SQL equivalents of the jobs in ``upkeep``."""

from tripdepot.queries.common_sql import TRIP_COLUMNS

PICKUP_MONTHS = """
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, count(*) AS trip_count,
       count(DISTINCT filename) AS tag_count,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM loaded_trips GROUP BY pickup_month
"""

TRIPS_IN_DISTANCE_RANGE = (
    "FROM loaded_trips WHERE trip_distance >= 10 AND trip_distance < 20"
)

TABLE_AFTER_DELETE = "FROM loaded_trips WHERE filename <> '22-07'"

DEDUPLICATED_TRIPS = f"""
SELECT {TRIP_COLUMNS}, min(filename) AS filename, count(*) AS copies
FROM loaded_trips GROUP BY {TRIP_COLUMNS}
"""

WEEKLY_REVENUE = """
SELECT date_trunc('week', tpep_pickup_datetime)::TIMESTAMP AS week,
       count(DISTINCT pulocationid) AS locations, sum(passenger_count)::DECIMAL(28,2) AS sum_pax,
       sum(fare_amount)::DECIMAL(28,2) AS sum_fare
FROM loaded_trips GROUP BY week
"""
