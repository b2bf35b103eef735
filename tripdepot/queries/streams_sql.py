"""SQL equivalents of the final output of the jobs in ``streams``."""

from tripdepot.queries.common_sql import (
    IS_MONTH_FILE,
    PICKUP_DAY,
    accepted_rows_sql,
    percentile_sql,
    rollup_sql,
    round_to_cents_sql,
    latest_versions_sql,
)
from tripdepot.queries.crm_sql import CRM_AFTER_WHOLE_FEED

INGESTED_TRIPS = accepted_rows_sql(IS_MONTH_FILE)

ARRIVING_LONG_TRIPS = f"""
SELECT source_file, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
       dolocationid, {round_to_cents_sql("trip_distance")} AS trip_distance
FROM monthly_trips
WHERE {round_to_cents_sql("monthly_trips.trip_distance")} >= (SELECT {percentile_sql()} FROM loaded_trips)
"""

ROLLUP_OF_ALL_TRIPS = rollup_sql("FROM loaded_trips")

ROLLUP_OF_CLOSED_DAYS = rollup_sql(f"""
    WITH trips AS (
        SELECT *, {PICKUP_DAY} + INTERVAL 72 HOURS AS closing_time
        FROM loaded_trips WHERE tpep_pickup_datetime < '2024-01-01'
    ), deliveries AS (
        SELECT filename, max(max(tpep_pickup_datetime))
            OVER (ORDER BY filename ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
        FROM trips GROUP BY filename
    )
    FROM trips JOIN deliveries USING (filename)
    WHERE (closing_time <= seen_before) IS NOT TRUE
      AND closing_time <= (SELECT max(tpep_pickup_datetime) FROM trips)
    """)

DISTINCT_VERSIONS = "SELECT DISTINCT * FROM trip_feed"

LATEST_CRM_RECORDS = f"SELECT * EXCLUDE (sync_action) FROM ({CRM_AFTER_WHOLE_FEED})"

ROLLUP_OF_LATEST_VERSIONS = rollup_sql(latest_versions_sql())
