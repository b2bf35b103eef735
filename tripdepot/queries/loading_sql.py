"""Reference SQL for the expected output of the jobs in ``loading``."""

from tripdepot.queries.common_sql import (
    HAS_INVALID_NUMBER,
    IS_INVALID_ROW,
    IS_MONTH_FILE,
    IS_FLAG_TOO_LONG,
    IS_PICKUP_NULL,
    TRIP_COLUMNS,
    TRIP_ID,
    REQUESTED_MONTHS,
    long_trips_sql,
    rollup_sql,
    round_to_cents_sql,
    typed_columns_sql,
    typed_rows_sql,
)

_FROM_ACCEPTED_MONTHS = f"FROM ({REQUESTED_MONTHS}) WHERE is_listed AND bad_rows = 0"

TABLE_AFTER_FIRST_LOAD = typed_rows_sql(
    f"source_file IN (SELECT file_name {_FROM_ACCEPTED_MONTHS})"
)

TABLE_AFTER_SKIP = f"""
SELECT * FROM loaded_trips
UNION ALL {typed_rows_sql(f"source_file IN (SELECT file_name {_FROM_ACCEPTED_MONTHS} AND NOT is_loaded)")}
"""

TABLE_AFTER_REPLACE = f"""
SELECT * FROM loaded_trips WHERE filename NOT IN (SELECT filename {_FROM_ACCEPTED_MONTHS})
UNION ALL {TABLE_AFTER_FIRST_LOAD}
"""

TRIP_CHANGES = f"""
WITH replaced AS (SELECT * {_FROM_ACCEPTED_MONTHS} AND filename = '22-05'),
old AS (SELECT {TRIP_COLUMNS} FROM loaded_trips),
new AS (
    SELECT {TRIP_COLUMNS}
    FROM (FROM loaded_trips WHERE filename NOT IN (SELECT filename FROM replaced)
          UNION ALL {typed_rows_sql("source_file IN (SELECT file_name FROM replaced)")})
)
SELECT {TRIP_ID} AS external_id, *
FROM (SELECT *, 'added' AS change_kind FROM (FROM new EXCEPT FROM old)
      UNION ALL SELECT *, 'removed' FROM (FROM old EXCEPT FROM new))
"""

ROLLUP_AFTER_SKIP = rollup_sql(TABLE_AFTER_SKIP)

ROLLUP_AFTER_REPLACE = rollup_sql(TABLE_AFTER_REPLACE)

LONG_TRIPS_AFTER_SKIP = long_trips_sql(TABLE_AFTER_SKIP)

SKIP_AUDIT = f"""
SELECT filename,
       CASE WHEN is_loaded THEN 'skipped' WHEN NOT is_listed THEN 'missing'
            WHEN bad_rows > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       CASE WHEN is_listed AND NOT is_loaded THEN file_rows END AS file_rows,
       CASE WHEN is_listed AND NOT is_loaded THEN bad_rows END AS bad_rows,
       coalesce(held, 0) AS table_rows, first_pickup, last_pickup
FROM ({REQUESTED_MONTHS})
LEFT JOIN (SELECT filename, count(*) AS held, min(tpep_pickup_datetime) AS first_pickup,
                  max(tpep_pickup_datetime) AS last_pickup
           FROM ({TABLE_AFTER_SKIP}) GROUP BY filename) USING (filename)
"""

REQUEST_OUTCOMES = f"""
WITH RECURSIVE valid AS (
    SELECT * FROM load_requests
    WHERE regexp_full_match(start_year, '[0-9]{{4}}') AND regexp_full_match(end_year, '[0-9]{{4}}')
      AND '2013' <= start_year AND start_year <= end_year AND end_year <= '2023'
), asked AS (
    SELECT request_id, write_db_method IS NOT DISTINCT FROM 'Replace' AS replaces,
           strftime(m, '%y-%m') AS filename, strftime(m, 'yellow_tripdata_%Y-%m.parquet') AS name,
           row_number() OVER (PARTITION BY m ORDER BY request_id) AS turn
    FROM valid
    JOIN generate_series(DATE '2013-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS months(m)
      ON strftime(m, '%Y') BETWEEN start_year AND end_year
), files AS (
    SELECT file_name AS name, count(source_file) AS file_rows,
           bool_or(source_file IS NOT NULL AND {IS_INVALID_ROW}) AS is_bad
    FROM month_files LEFT JOIN monthly_trips ON source_file = file_name GROUP BY file_name
), steps(filename, turn, request_id, status, table_rows) AS (
    SELECT filename, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR,
           (SELECT count(*) FROM loaded_trips WHERE loaded_trips.filename = asked.filename)
    FROM asked WHERE turn = 1
    UNION ALL
    SELECT asked.filename, asked.turn, asked.request_id,
           CASE WHEN table_rows > 0 AND NOT replaces THEN 'skipped'
                WHEN is_bad IS NULL THEN 'missing' WHEN is_bad THEN 'rejected'
                WHEN table_rows > 0 THEN 'replaced' ELSE 'loaded' END AS outcome,
           CASE WHEN outcome IN ('replaced', 'loaded') THEN file_rows ELSE table_rows END
    FROM steps JOIN asked ON asked.filename = steps.filename AND asked.turn = steps.turn + 1
    LEFT JOIN files USING (name)
)
SELECT request_id, filename, status, table_rows FROM steps WHERE turn > 0
UNION ALL
SELECT request_id, NULL, 'invalid', NULL FROM load_requests ANTI JOIN valid USING (request_id)
"""

LOAD_PLAN = f"""
SELECT filename, file_name, is_listed, is_loaded,
       CASE WHEN is_loaded THEN 'skip' WHEN is_listed THEN 'load' ELSE 'missing' END AS skip_action,
       CASE WHEN NOT is_listed THEN 'missing' WHEN is_loaded THEN 'replace' ELSE 'load' END
           AS replace_action
FROM ({REQUESTED_MONTHS})
"""

QUARANTINE_COUNTS = f"""
SELECT source_file, outcome, count(*) AS row_count,
       (sum({round_to_cents_sql("fare_amount")}) FILTER (outcome = 'loaded'))::DECIMAL(28,2) AS sum_fare
FROM (SELECT *, CASE WHEN NOT {IS_MONTH_FILE} THEN 'bad_name' WHEN {IS_PICKUP_NULL} THEN 'null_pickup'
                     WHEN {IS_FLAG_TOO_LONG} THEN 'long_flag' WHEN {HAS_INVALID_NUMBER} THEN 'bad_number'
                     ELSE 'loaded' END AS outcome
      FROM monthly_trips)
GROUP BY source_file, outcome
"""

_IN_RANGE = (
    "(tpep_pickup_datetime >= '2022-01-10' AND tpep_pickup_datetime < '2022-02-10')"
)

TABLE_AFTER_BACKFILL = f"""
SELECT * FROM loaded_trips WHERE NOT {_IN_RANGE}
UNION ALL {typed_rows_sql(f"{IS_MONTH_FILE} AND {_IN_RANGE} AND NOT {IS_INVALID_ROW}")}
"""

_ARCHIVE_COLUMNS = typed_columns_sql(
    payment_type="IF(regexp_full_match(payment_type, '[0-9]{1,9}'), payment_type::INT, NULL)",
    congestion_surcharge="NULL",
    airport_fee="NULL",
)

UNION_OF_ALL_SCHEMAS = f"""
{typed_rows_sql(IS_MONTH_FILE)}
UNION ALL SELECT {_ARCHIVE_COLUMNS}, nullif(filename, '') FROM archive_trips
"""
