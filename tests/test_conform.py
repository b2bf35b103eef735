"""Test conforming source columns of any type to the trip schema."""

import math
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import month_file_name
from tripdepot.frames import from_rows
from tripdepot.operators.conform import (
    REJECT_REASON_COL,
    detect_column_drift,
    conform_checked,
)
from tripdepot.schema import (
    FARE_COL,
    FLAG_COL,
    PICKUP_COL,
    SOURCE_FILE_COL,
    TAG_COL,
    TAGGED_TRIP_SCHEMA,
    TRIP_SCHEMA,
)


def conform_values(spark, column: str, data_type: str, values: list) -> list[tuple]:
    """Return a (converted value, reject reason) pair for each input value."""
    df = from_rows(spark, [[value] for value in values], f"{column} {data_type}")
    df = df.withColumn(SOURCE_FILE_COL, F.lit(month_file_name("2022-01")))
    if column != PICKUP_COL:
        df = df.withColumn(PICKUP_COL, F.expr("TIMESTAMP_NTZ '2022-01-01'"))
    return [
        tuple(row)
        for row in conform_checked(df)
        .select(column.lower(), REJECT_REASON_COL)
        .collect()
    ]


def test_doubles_round_half_up_from_shortest_decimal_repr(spark):
    rng = random.Random(1)
    values = [
        rng.randrange(-(10**digits), 10**digits) / 1000
        for digits in [3, 6, 12, 15] * 300
    ]
    values += [rng.randrange(10**11) / 100 for _ in range(1000)]
    values += [
        math.nextafter(value, direction)
        for value in values
        for direction in (-math.inf, math.inf)
    ]
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]
    assert conform_values(spark, FARE_COL, "double", values) == [
        (value, None) for value in expected
    ]


@pytest.mark.parametrize(
    ("column", "kind", "value", "expected", "fault"),
    [
        (FARE_COL, "double", None, None, None),
        (FARE_COL, "double", math.nan, None, "bad_number"),
        (FARE_COL, "double", -math.inf, None, "bad_number"),
        (FARE_COL, "double", 1e16, None, "bad_number"),
        (FARE_COL, "double", 9999999999999998.0, 9999999999999998, None),
        (FARE_COL, "long", 10**16, None, "bad_number"),
        (FARE_COL, "string", "1.005", Decimal("1.01"), None),
        (FARE_COL, "string", "free", None, "bad_number"),
        (FARE_COL, "boolean", True, None, "bad_number"),
        ("PULocationID", "long", 2**31, None, "bad_number"),
        ("PULocationID", "double", 7.0, 7, None),
        ("PULocationID", "double", 7.5, None, "bad_number"),
        ("payment_type", "string", "007", 7, None),
        ("payment_type", "string", "", None, None),
        (FLAG_COL, "string", "", None, None),
        (FLAG_COL, "string", "😀", "😀", None),
        (FLAG_COL, "string", "N ", "N ", "long_flag"),
        (TAG_COL, "string", "20-03", "20-03", None),
        (TAG_COL, "string", "2020-03", "2020-03", "long_tag"),
        (PICKUP_COL, "date", date(2022, 1, 2), datetime(2022, 1, 2), None),
        (
            PICKUP_COL,
            "timestamp",
            datetime(2022, 1, 2, tzinfo=UTC),
            datetime(2022, 1, 2),
            None,
        ),
        (PICKUP_COL, "string", "soon", None, "null_pickup"),
    ],
)
def test_casts_or_rejects_value(spark, column, kind, value, expected, fault):
    assert conform_values(spark, column, kind, [value]) == [(expected, fault)]


def test_missing_columns_become_null_and_unknown_columns_are_reported(spark):
    df = from_rows(
        spark,
        [("x", 2, month_file_name("2013-09"))],
        "Remark string, VendorID int, source_file string",
    )
    result_df = conform_checked(df).drop(SOURCE_FILE_COL, REJECT_REASON_COL)
    assert result_df.schema.simpleString() == TAGGED_TRIP_SCHEMA.simpleString()
    assert result_df.first().asDict() == {
        **dict.fromkeys(TRIP_SCHEMA.names),
        "vendorid": 2,
        TAG_COL: "13-09",
    }
    drift = detect_column_drift(df.schema)
    assert (drift.missing, drift.unknown) == (TRIP_SCHEMA.names[1:], ["remark"])
