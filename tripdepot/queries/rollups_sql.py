"""SQL equivalents of the jobs in ``rollups``."""

from tripdepot.queries.common_sql import (
    IS_INVALID_ROW,
    PICKUP_DAY,
    accepted_rows_sql,
    long_trips_sql,
    rollup_sql,
)
from tripdepot.queries.loading_sql import TABLE_AFTER_SKIP

DAILY_ROLLUP = rollup_sql("FROM loaded_trips")

LOCATION_TOTALS = f"""
SELECT pulocationid, sum(passenger_count)::DECIMAL(28,2) AS sum_pax,
       max(passenger_count) AS high_pax, sum(fare_amount)::DECIMAL(28,2) AS sum_fare,
       max(fare_amount) AS max_fare, min(fare_amount) AS low_fare,
       count(DISTINCT {PICKUP_DAY}) AS day_count,
       min({PICKUP_DAY}) AS first_bucket, max({PICKUP_DAY}) AS last_bucket
FROM loaded_trips GROUP BY pulocationid
"""

LONG_TRIP_ROLLUP = rollup_sql(long_trips_sql("FROM loaded_trips"))

_BUCKET_TEMPLATE = "date_trunc('{}', tpep_pickup_datetime)::TIMESTAMP"

ROLLUP_BY_WIDTH = " UNION ALL ".join(
    f"SELECT '{width}' AS width, * FROM ({rollup_sql('FROM loaded_trips', _BUCKET_TEMPLATE.format(width))})"
    for width in ("hour", "week", "month")
)

_APPENDED_TRIPS = accepted_rows_sql("source_file = 'yellow_tripdata_2023-02.parquet'")

ROLLUP_AFTER_APPEND = rollup_sql(f"FROM loaded_trips UNION ALL {_APPENDED_TRIPS}")

ROLLUP_AFTER_DELETE = rollup_sql("FROM loaded_trips WHERE filename <> '22-08'")

ROLLUP_AFTER_LOAD = rollup_sql(TABLE_AFTER_SKIP)

_IS_NEW_FILE = "source_file = 'yellow_tripdata_2022-05.parquet'"
_TABLE_AFTER_MONTH_REPLACE = f"""
FROM loaded_trips
WHERE filename <> '22-05' OR EXISTS (FROM monthly_trips WHERE {_IS_NEW_FILE} AND {IS_INVALID_ROW})
UNION ALL {accepted_rows_sql(_IS_NEW_FILE)}
"""

ROLLUP_CHANGES = f"""
SELECT coalesce(new.pulocationid, old.pulocationid) AS pulocationid,
       coalesce(new.bucket, old.bucket) AS bucket, new.* EXCLUDE (pulocationid, bucket),
       CASE WHEN old.bucket IS NULL THEN 'added' WHEN new.bucket IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind
FROM ({DAILY_ROLLUP}) AS old
FULL JOIN ({rollup_sql(_TABLE_AFTER_MONTH_REPLACE)}) AS new
       ON old.pulocationid IS NOT DISTINCT FROM new.pulocationid AND old.bucket = new.bucket
WHERE old IS DISTINCT FROM new
"""
