"""SQL equivalents of the jobs in ``quality``."""

from string import ascii_lowercase, ascii_uppercase

from tripdepot.queries.common_sql import (
    HAS_INVALID_NUMBER,
    IS_INVALID_ROW,
    IS_FLAG_TOO_LONG,
    IS_PICKUP_NULL,
    TRIP_COLUMNS,
    REQUESTED_MONTHS,
    typed_rows_sql,
)
from tripdepot.schema import TAGGED_TRIP_SCHEMA

_DATE_SPINE = """
SELECT d::DATE AS day
FROM generate_series(DATE '2022-01-01', DATE '2023-12-31', INTERVAL 1 DAY) AS days(d)
"""

FILE_SUMMARY = """
SELECT filename, count(*) AS trip_count,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM loaded_trips GROUP BY filename
"""

DRIFTED_COLUMNS = f"""
WITH found AS (
    SELECT file_name, translate(name, '{ascii_uppercase}', '{ascii_lowercase}') AS column_name,
           min(place)::INT AS found_position
    FROM month_files, unnest(column_names) WITH ORDINALITY AS names(name, place)
    WHERE name IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT file_name, column_name, place::INT AS expected_position
    FROM month_files, unnest({TAGGED_TRIP_SCHEMA.names}) WITH ORDINALITY AS names(column_name, place)
    WHERE column_names IS NOT NULL
)
SELECT file_name, column_name,
       CASE WHEN found_position IS NULL THEN 'missing'
            WHEN expected_position IS NULL THEN 'extra' ELSE 'moved' END AS problem,
       expected_position, found_position
FROM found FULL JOIN expected USING (file_name, column_name)
WHERE expected_position IS DISTINCT FROM found_position
  AND NOT (found_position IS NULL AND column_name = 'filename')
"""

FILE_QUALITY = f"""
SELECT source_file, count(*) AS row_count, count(*) FILTER ({IS_PICKUP_NULL}) AS null_pickups,
       count(*) FILTER ({IS_FLAG_TOO_LONG}) AS long_flags, count(*) FILTER ({HAS_INVALID_NUMBER}) AS bad_numbers,
       count(*) FILTER ({IS_INVALID_ROW}) AS bad_rows,
       count(*) - count(DISTINCT ({TRIP_COLUMNS})) AS repeated_rows, bad_rows = 0 AS passed
FROM monthly_trips GROUP BY source_file
"""

MONTH_DIFFERENCES = f"""
WITH months AS (FROM ({REQUESTED_MONTHS}) WHERE is_listed AND is_loaded),
published AS ({typed_rows_sql("source_file IN (SELECT file_name FROM months)")}),
table_only AS (FROM loaded_trips EXCEPT ALL FROM published),
file_only AS (FROM published EXCEPT ALL FROM loaded_trips)
SELECT filename,
       (SELECT count(*) FROM loaded_trips AS t WHERE t.filename = months.filename) AS table_rows,
       file_rows,
       (SELECT count(*) FROM table_only AS t WHERE t.filename = months.filename) AS only_in_table,
       (SELECT count(*) FROM file_only AS t WHERE t.filename = months.filename) AS only_in_file,
       filename IN (SELECT filename FROM table_only UNION SELECT filename FROM file_only)
           AS needs_replace
FROM months
"""

OUT_OF_MONTH_TRIPS = """
SELECT filename, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
       count(*) AS trip_count, count(DISTINCT tpep_pickup_datetime::DATE) AS day_count,
       sum(fare_amount)::DECIMAL(28,2) AS sum_fare
FROM loaded_trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> '20' || filename GROUP BY ALL
"""

COVERAGE_GAPS = f"""
WITH gaps AS (
    FROM ({_DATE_SPINE}) WHERE NOT EXISTS (
        FROM loaded_trips
        WHERE tpep_pickup_datetime::DATE = day AND filename = strftime(day, '%y-%m'))
), ends AS (SELECT day + 1 AS day FROM gaps EXCEPT FROM gaps)
SELECT gaps.day AS start_date, min(ends.day) AS end_date, (end_date - start_date)::INT AS day_count
FROM gaps JOIN ends ON ends.day > gaps.day
WHERE gaps.day - 1 NOT IN (FROM gaps) GROUP BY gaps.day
"""

VOLUME_ALERTS = f"""
SELECT day AS pickup_day, coalesce(sum(trips) FILTER (seen = day), 0)::BIGINT AS trip_count,
       coalesce(sum(trips) FILTER (seen < day), 0) / 4 AS usual_count,
       CASE WHEN trip_count < usual_count / 2 THEN 'low'
            WHEN trip_count > usual_count * 1.5 THEN 'high' ELSE 'ok' END AS alert
FROM ({_DATE_SPINE})
LEFT JOIN (SELECT tpep_pickup_datetime::DATE AS seen, count(*) AS trips
           FROM loaded_trips GROUP BY 1)
       ON day - seen IN (0, 7, 14, 21, 28)
GROUP BY day
"""
