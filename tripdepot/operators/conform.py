"""Conform source rows of any schema to the trip table's schema, and identify rows to reject."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructType

from tripdepot.functions.casts import safe_cast, is_invalid_cast
from tripdepot.functions.tags import extract_tag
from tripdepot.schema import (
    FLAG_COL,
    PICKUP_COL,
    SOURCE_FILE_COL,
    TAG_COL,
    TAGGED_TRIP_SCHEMA,
    MAX_STRING_LENGTHS,
    TRIP_SCHEMA,
)

REJECT_REASON_COL = "fault"


@dataclass(frozen=True)
class ColumnDrift:
    """Trip columns missing from a source schema, and unknown source columns that a load drops."""

    missing: Sequence[str]
    unknown: Sequence[str]

    def __bool__(self) -> bool:
        return bool(self.missing or self.unknown)


def detect_column_drift(schema: StructType) -> ColumnDrift:
    """Compare the column names in ``schema`` with the trip schema, ignoring case and order."""
    source_names = [name.lower() for name in schema.names]
    return ColumnDrift(
        missing=[name for name in TRIP_SCHEMA.names if name not in source_names],
        unknown=[
            name
            for name in source_names
            if name not in (*TAGGED_TRIP_SCHEMA.names, SOURCE_FILE_COL)
        ],
    )


def _map_source_columns(
    schema: StructType,
) -> dict[str, tuple[str, DataType, DataType]]:
    """Map each trip table column to its source expression, source type and target type."""
    source_columns = {
        field.name.lower(): (f"`{field.name}`", field.dataType) for field in schema
    }
    null_column = ("NULL", NullType())
    return {
        field.name: (*source_columns.get(field.name, null_column), field.dataType)
        for field in TAGGED_TRIP_SCHEMA
    }


def build_reject_conditions(schema: StructType) -> dict[str, str]:
    """Map each reject reason, in priority order, to a never-null SQL condition on ``schema``."""
    mappings = _map_source_columns(schema)

    def exceeds_max_length(name: str) -> str:
        return f"coalesce(length({safe_cast(*mappings[name])}) > {MAX_STRING_LENGTHS[name]}, false)"

    return {
        "null_pickup": f"{safe_cast(*mappings[PICKUP_COL])} IS NULL",
        "long_flag": exceeds_max_length(FLAG_COL),
        "bad_number": " OR ".join(
            is_invalid_cast(*mapping) for mapping in mappings.values()
        ),
        "long_tag": exceeds_max_length(TAG_COL),
    }


def first_reject_reason(schema: StructType) -> Column:
    """Return the first reject reason that applies to a row of ``schema``, or null if it is valid."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in build_reject_conditions(schema).items()
    )
    return F.expr(f"CASE {cases} END")


def conform_to_trip_schema(
    rows: DataFrame, tag: Column | None = None, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Cast ``rows`` to the trip table's schema and append the ``keep`` columns.

    Columns are matched by name, case-insensitively. Missing columns and values that cannot be cast
    become null. An existing tag column is preserved; otherwise rows get ``tag``, which defaults to
    the tag extracted from ``source_file``.
    """
    mappings = _map_source_columns(rows.schema)
    columns = {
        name: F.expr(f"{safe_cast(*mapping)} AS {name}")
        for name, mapping in mappings.items()
    }
    if TAG_COL not in map(str.lower, rows.columns):
        columns[TAG_COL] = (extract_tag(SOURCE_FILE_COL) if tag is None else tag).alias(
            TAG_COL
        )
    return rows.select(*columns.values(), *keep)


def conform_checked(rows: DataFrame, tag: Column | None = None) -> DataFrame:
    """Apply :func:`conform_to_trip_schema`, adding ``source_file`` and any reject reason (``fault``)."""
    return conform_to_trip_schema(
        rows,
        tag,
        keep=[
            SOURCE_FILE_COL,
            first_reject_reason(rows.schema).alias(REJECT_REASON_COL),
        ],
    )
