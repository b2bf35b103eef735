"""Tests for CSV dumps, the database sink and the daily dump."""

import csv
import math
from datetime import date
from pathlib import Path

import pyarrow.parquet
import pytest

from tests.awkward import (
    MALFORMED_CSV_LINES,
    VALID_CSV_LINES,
    ONE_CHARACTER_FLAGS,
    DST_GAP_TIMESTAMP,
)
from tests.builders import frame, make_trip
from tripdepot.frames import from_rows
from tripdepot.operators.csv_lines import find_invalid_lines
from tripdepot.sources.trip_table import TripTable

FLAGS = [flag for flag in ONE_CHARACTER_FLAGS if flag != ""]
TRIPS = [
    make_trip(DST_GAP_TIMESTAMP, fare="-0.5", store_and_fwd_flag=flag) for flag in FLAGS
]


@pytest.fixture
def table(spark, tmp_path):
    return TripTable(spark, tmp_path / "trips").create()


@pytest.fixture(params=["table", "database_table"])
def target(request):
    return request.getfixturevalue(request.param)


def read_csv_records(directory: Path | str) -> list[list[str]]:
    records = []
    for path in Path(directory).rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.reader(file, strict=True)
    return records


def test_reports_first_invalid_field_of_each_malformed_line(spark):
    lines_df = from_rows(
        spark,
        [[line] for line in (*VALID_CSV_LINES, *MALFORMED_CSV_LINES)],
        "line_text string",
    )
    assert dict(find_invalid_lines(lines_df).collect()) == MALFORMED_CSV_LINES
