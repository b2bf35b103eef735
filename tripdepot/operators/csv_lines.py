"""Strictly validate and parse CSV lines in a ``line_text`` column against the trip table's schema."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField

from tripdepot.functions.csv_text import split_fields
from tripdepot.schema import (
    DECIMAL_TYPE,
    PICKUP_COL,
    TAGGED_TRIP_SCHEMA,
    MAX_STRING_LENGTHS,
    TIMESTAMP_TYPE,
)

_FIELDS = split_fields("line_text", len(TAGGED_TRIP_SCHEMA))

_TIME_OF_DAY_PATTERN = (
    r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6}+)?+"
)

# The required format for each type. A field's value must also be castable to the type.
_TYPE_PATTERNS = {
    IntegerType(): "-?[0-9]++",
    LongType(): "-?[0-9]++",
    DECIMAL_TYPE: r"-?[0-9]++(?:\.[0-9]++)?",
    TIMESTAMP_TYPE: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}" + _TIME_OF_DAY_PATTERN,
}

# Stricter patterns whose matches always cast: short numbers, and dates that exist in every year.
_SAFE_MONTH_DAY_PATTERN = "(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|30)(?<!02-29|02-30)|(?:0[13578]|1[02])-31)"
_SAFE_TYPE_PATTERNS = {
    IntegerType(): "-?+[0-9]{1,9}+",
    LongType(): "-?+[0-9]{1,18}+",
    DECIMAL_TYPE: r"-?+[0-9]{1,15}+(?:\.[0-9]++)?+",
    TIMESTAMP_TYPE: "[12][0-9]{3}-" + _SAFE_MONTH_DAY_PATTERN + _TIME_OF_DAY_PATTERN,
}


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with a ``bad_field`` column.

    ``bad_field`` is 0 if the line does not split into 20 fields, otherwise the 1-based position of
    the first invalid field. A single regex accepts nearly all lines as a fast path; only the rest
    are split and checked field by field.
    """
    fast_path_pattern = rf"\A{','.join(map(_safe_field_pattern, TAGGED_TRIP_SCHEMA))}\z"
    positions_by_check = defaultdict(list)
    for position, column in enumerate(TAGGED_TRIP_SCHEMA):
        positions_by_check[_invalid_field_sql(column)].append(str(position))
    cases = " ".join(
        f"WHEN place IN ({', '.join(positions)}) THEN {check}"
        for check, positions in positions_by_check.items()
    )
    first_invalid = (
        f"array_position(transform(fields, (field, place) -> CASE {cases} END), true)"
    )
    bad_field = f"IF(size(fields) = {len(TAGGED_TRIP_SCHEMA)}, int(nullif({first_invalid}, 0)), 0)"
    return (
        lines.filter(~F.col("line_text").rlike(fast_path_pattern))
        .withColumn("fields", F.expr(_FIELDS))
        .select(*lines.columns, F.expr(bad_field).alias("bad_field"))
        .filter("bad_field IS NOT NULL")
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse ``lines`` into tagged trips. Assumes :func:`find_invalid_lines` reports no lines."""
    cast_exprs = [
        f"CAST(nullif(get(fields, {position}), '') AS {column.dataType.simpleString()}) {column.name}"
        for position, column in enumerate(TAGGED_TRIP_SCHEMA)
    ]
    return lines.selectExpr(f"{_FIELDS} AS fields").selectExpr(*cast_exprs)


def _safe_field_pattern(column: StructField) -> str:
    if column.name in MAX_STRING_LENGTHS:
        pattern = f'[^",]{{1,{MAX_STRING_LENGTHS[column.name]}}}+'
    else:
        pattern = _SAFE_TYPE_PATTERNS[column.dataType]
    return (
        f'(?:{pattern}|"{pattern}")'
        if column.name == PICKUP_COL
        else f'(?:{pattern}|"(?:{pattern})?+")?+'
    )


def _invalid_field_sql(column: StructField) -> str:
    if column.name in MAX_STRING_LENGTHS:
        return f"length(field) > {MAX_STRING_LENGTHS[column.name]}"
    data_type = column.dataType
    is_malformed = rf"field NOT RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z'"
    is_invalid = (
        f"({is_malformed} OR try_cast(field AS {data_type.simpleString()}) IS NULL)"
    )
    return is_invalid if column.name == PICKUP_COL else f"field <> '' AND {is_invalid}"
