"""SQL equivalents of the jobs in ``transfer``."""

from pyspark.sql.types import StringType, StructField

from tripdepot.queries.common_sql import (
    IS_MONTH_FILE,
    TRIP_COLUMNS,
    accepted_rows_sql,
    long_trips_sql,
)
from tripdepot.schema import (
    DECIMAL_TYPE,
    PICKUP_COL,
    TAGGED_TRIP_SCHEMA,
    MAX_STRING_LENGTHS,
    TIMESTAMP_TYPE,
)

ALL_ACCEPTED_MONTHS = accepted_rows_sql(IS_MONTH_FILE)

STAGED_LONG_TRIPS = long_trips_sql(
    accepted_rows_sql("source_file = 'yellow_tripdata_2023-01.parquet'", tag="'20-03'")
)


def _parse_field_sql(position: int, column: StructField) -> str:
    raw_value = f"f[{position}]"
    if column.dataType == StringType():
        return raw_value
    if column.dataType == TIMESTAMP_TYPE:
        pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
        is_timestamp = (
            f"regexp_full_match({raw_value}, '{pattern}') AND {raw_value} >= '0001'"
        )
        return f"IF({is_timestamp}, TRY_CAST({raw_value} AS TIMESTAMP), NULL)"
    pattern = r"-?\d+(\.\d+)?" if column.dataType == DECIMAL_TYPE else r"-?\d+"
    cast_value = f"TRY_CAST({raw_value} AS {column.dataType.simpleString()})"
    return f"IF(regexp_full_match({raw_value}, '{pattern}'), {cast_value}, NULL)"


def _invalid_field_sql(position: int, column: StructField) -> str:
    if column.name in MAX_STRING_LENGTHS:
        return f"length(f[{position}]) > {MAX_STRING_LENGTHS[column.name]}"
    must_parse = "true" if column.name == PICKUP_COL else f"f[{position}] IS NOT NULL"
    return f"{must_parse} AND {_parse_field_sql(position, column)} IS NULL"


_FIELD_PATTERN = '("([^"]|"")*"|[^",]*),'
_NUMBERED_FIELDS = list(enumerate(TAGGED_TRIP_SCHEMA, start=1))
_PARSED_LINES = f"""
SELECT line_id, csv_file, {", ".join(f"{_parse_field_sql(*entry)} AS {entry[1].name}" for entry in _NUMBERED_FIELDS)},
       CASE WHEN NOT regexp_full_match(line_text || ',', '({_FIELD_PATTERN}){{20}}') THEN 0
       {" ".join(f"WHEN {_invalid_field_sql(*entry)} THEN {entry[0]}" for entry in _NUMBERED_FIELDS)} END AS bad_field
FROM (SELECT *, [nullif(IF(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
                 FOR x IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)] AS f
      FROM trip_csv_lines)
"""

VALID_DUMP_ROWS = f"""
SELECT {TRIP_COLUMNS}, filename FROM ({_PARSED_LINES})
QUALIFY count(bad_field) OVER (PARTITION BY csv_file) = 0
"""

INVALID_LINES = (
    f"SELECT line_id, csv_file, bad_field FROM ({_PARSED_LINES}) WHERE bad_field >= 0"
)


def _format_field_sql(column: StructField) -> str:
    name = column.name
    if column.dataType == TIMESTAMP_TYPE:
        return f"strftime({name}, '%Y-%m-%dT%H:%M:%S.%f')"
    if column.dataType == StringType():
        quoted = f"""'"' || replace({name}, '"', '""') || '"'"""
        return rf"""IF(regexp_matches({name}, '[",\r\n]'), {quoted}, {name})"""
    return f"{name}::VARCHAR"


CSV_RECORDS = f"""
SELECT concat({", ',', ".join(map(_format_field_sql, TAGGED_TRIP_SCHEMA))}) AS record_text FROM loaded_trips
"""

WRITE_OUTCOMES = """
SELECT unnest(['direct', 'csv']) AS write_method, 'Success' AS status, count(*) AS table_rows,
       sum(fare_amount)::DECIMAL(28,2) AS sum_fare
FROM loaded_trips
UNION ALL SELECT 'unknown', 'Failure', 0, NULL
"""

CONTROL_TOTALS = """
SELECT filename, count(*) AS trip_count, count(store_and_fwd_flag) AS flag_count,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       sum(fare_amount)::DECIMAL(28,2) AS sum_fare
FROM loaded_trips GROUP BY filename
"""

DAILY_DUMP_TOTALS = f"""
SELECT tpep_pickup_datetime::DATE AS dump_date, count(*) AS trip_count,
       sum(total_amount)::DECIMAL(28,2) AS sum_total
FROM (SELECT DISTINCT {TRIP_COLUMNS} FROM loaded_trips) GROUP BY dump_date
"""
