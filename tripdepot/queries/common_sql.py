"""Shared fragments of the reference SQL (DuckDB dialect) that the tests compare job output against."""

from tripdepot.schema import CRM_TRIP_SCHEMA, DECIMAL_TYPE, TRIP_SCHEMA

TRIP_COLUMNS = ", ".join(TRIP_SCHEMA.names)
CRM_COLUMNS = ", ".join(CRM_TRIP_SCHEMA.names)
_TRIP_ID_HASH_INPUT = " || '|' || ".join(
    f"coalesce('=' || {name}, '')" for name in TRIP_SCHEMA.names
)
TRIP_ID = f"sha256({_TRIP_ID_HASH_INPUT})"
PICKUP_DAY = "date_trunc('day', tpep_pickup_datetime)::TIMESTAMP"

_DECIMAL_COLUMNS = [
    field.name for field in TRIP_SCHEMA if field.dataType == DECIMAL_TYPE
]

IS_MONTH_FILE = (
    r"regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-[0-9]{2}\.parquet')"
)
FILE_TAG = "substr(source_file, 19, 5)"


def round_to_cents_sql(column: str) -> str:
    """Return SQL that rounds a double's shortest decimal representation to two decimal places."""
    return f"TRY_CAST({column}::VARCHAR AS DECIMAL(18,2))"


IS_PICKUP_NULL = "tpep_pickup_datetime IS NULL"
IS_FLAG_TOO_LONG = "coalesce(length(store_and_fwd_flag) > 1, false)"
HAS_INVALID_NUMBER = " OR ".join(
    f"({name} IS NOT NULL AND {round_to_cents_sql(name)} IS NULL)"
    for name in _DECIMAL_COLUMNS
)
IS_INVALID_ROW = f"({IS_PICKUP_NULL} OR {IS_FLAG_TOO_LONG} OR {HAS_INVALID_NUMBER})"


def typed_columns_sql(**overrides: str) -> str:
    """Return the select list that converts a source row to the 19 typed trip columns."""
    expressions = {name: round_to_cents_sql(name) for name in _DECIMAL_COLUMNS}
    expressions |= {"store_and_fwd_flag": "nullif(store_and_fwd_flag, '')", **overrides}
    return ", ".join(
        f"{expressions.get(name, name)} AS {name}" for name in TRIP_SCHEMA.names
    )


def typed_rows_sql(condition: str, tag: str = FILE_TAG) -> str:
    return f"SELECT {typed_columns_sql()}, {tag} AS filename FROM monthly_trips WHERE {condition}"


def accepted_rows_sql(condition: str, tag: str = FILE_TAG) -> str:
    """Return a query for the typed rows that match ``condition`` and whose file has no invalid rows."""
    is_accepted = f"source_file NOT IN (SELECT source_file FROM monthly_trips WHERE {IS_INVALID_ROW})"
    return typed_rows_sql(f"{condition} AND {is_accepted}", tag)


REQUESTED_MONTHS = f"""
SELECT *, file_name IN (SELECT file_name FROM month_files) AS is_listed,
       filename IN (SELECT filename FROM loaded_trips) AS is_loaded,
       (SELECT count(*) FROM monthly_trips WHERE source_file = file_name) AS file_rows,
       (SELECT count(*) FROM monthly_trips WHERE source_file = file_name AND {IS_INVALID_ROW}) AS bad_rows
FROM (SELECT strftime(m, '%y-%m') AS filename,
             strftime(m, 'yellow_tripdata_%Y-%m.parquet') AS file_name
      FROM generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS months(m))
"""


def rollup_sql(trips_sql: str, bucket: str = PICKUP_DAY) -> str:
    return f"""
    SELECT pulocationid, {bucket} AS bucket,
           sum(passenger_count)::DECIMAL(28,2) AS sum_pax, max(passenger_count) AS high_pax,
           sum(fare_amount)::DECIMAL(28,2) AS sum_fare,
           max(fare_amount) AS max_fare, min(fare_amount) AS low_fare
    FROM ({trips_sql}) GROUP BY ALL
    """


def percentile_sql(column: str = "trip_distance", fraction: float = 0.9) -> str:
    """Return SQL for a decimal column's continuous percentile, exact if ``fraction`` has two decimals."""
    sorted_values = f"list_sort(list({column}) FILTER ({column} IS NOT NULL))"
    position = f"({fraction}::DECIMAL(3,2) * (count({column}) - 1))"
    lower = f"{sorted_values}[floor({position})::BIGINT + 1]::DECIMAL(24,2)"
    upper = f"{sorted_values}[ceil({position})::BIGINT + 1]::DECIMAL(24,2)"
    return f"({lower} + ({upper} - {lower}) * ({position} % 1)::DECIMAL(3,2))"


def long_trips_sql(trips_sql: str) -> str:
    return f"""
    WITH trips AS ({trips_sql})
    SELECT * FROM trips WHERE trip_distance >= (SELECT {percentile_sql()} FROM trips)
    """


def latest_versions_sql(feed: str = "trip_feed") -> str:
    """Return a query for the latest version of each external ID."""
    return f"""
    SELECT * FROM {feed} WHERE external_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY external_id ORDER BY changed_at DESC, change_id DESC) = 1
    """
