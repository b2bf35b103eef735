"""Cast source columns of any type to the types of the trip table schema.

The functions return SQL strings. With twenty columns for each of many source schemas, passing SQL
to Spark is much faster than building Column objects.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

from tripdepot.functions.times import EPOCH
from tripdepot.schema import DECIMAL_TYPE, TIMESTAMP_TYPE

_NUMBER_LIMIT = f"1e{DECIMAL_TYPE.precision - DECIMAL_TYPE.scale}"


def safe_cast(column: str, source_type: DataType, target_type: DataType) -> str:
    """Return SQL that casts ``column`` to ``target_type``; invalid values and empty strings become null.

    Casts to decimal round half away from zero, using the shortest decimal representation of a
    double. Casts to integer accept only whole numbers and strings of one to nine digits.
    """
    cast_expr = f"try_cast({column} AS {target_type.simpleString()})"
    if isinstance(source_type, StringType):
        if isinstance(target_type, IntegralType):
            return rf"IF({column} RLIKE r'\A[0-9]{{1,9}}\z', {cast_expr}, NULL)"
        return (
            f"nullif({column}, '')"
            if isinstance(target_type, StringType)
            else cast_expr
        )
    if source_type == target_type:
        return column
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        if isinstance(target_type, IntegralType) and not isinstance(
            source_type, IntegralType
        ):
            return f"IF({column} % 1 = 0, {cast_expr}, NULL)"
        if isinstance(source_type, DoubleType) and target_type == DECIMAL_TYPE:
            return _with_cents_fast_path(column, cast_expr)
        return cast_expr
    if isinstance(source_type, TimestampType) and target_type == TIMESTAMP_TYPE:
        # Older writers mark wall-clock times as UTC instants.
        return f"timestampadd(MICROSECOND, unix_micros({column}), {EPOCH})"
    if isinstance(source_type, DateType) and target_type == TIMESTAMP_TYPE:
        return cast_expr
    return f"CAST(NULL AS {target_type.simpleString()})"


def is_invalid_cast(column: str, source_type: DataType, target_type: DataType) -> str:
    """Return a never-null SQL predicate for non-empty values that :func:`safe_cast` turns into null."""
    if source_type == target_type:
        return "false"
    if isinstance(source_type, DoubleType) and target_type == DECIMAL_TYPE:
        # A range check is far cheaper than the cast. NaN sorts above all doubles, so it is caught too.
        return f"coalesce(abs({column}) >= {_NUMBER_LIMIT}, false)"
    value_expr = (
        f"nullif({column}, '')" if isinstance(source_type, StringType) else column
    )
    return f"({value_expr} IS NOT NULL AND {safe_cast(column, source_type, target_type)} IS NULL)"


def _with_cents_fast_path(double_col: str, cast_expr: str) -> str:
    """Wrap ``cast_expr`` in a fast path for whole-cent values, cutting scan time to a third.

    Spark casts a double to a decimal by formatting it as a string. Nearly all values are whole
    cents and go through an interval instead, which is stored as microseconds and so needs only
    integer arithmetic.
    """
    is_whole_cents = (
        f"abs({double_col}) < 1e9 AND rint({double_col} * 100) / 100 = {double_col}"
    )
    fast_cast_expr = (
        f"CAST(INTERVAL '1' SECOND * {double_col} AS {DECIMAL_TYPE.simpleString()})"
    )
    return f"IF({is_whole_cents}, {fast_cast_expr}, {cast_expr})"
