"""Randomized tests of table operations and CSV parsing against pure-Python references."""

import csv
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.types import IntegerType, StructField

from tests.awkward import VALID_CSV_LINES
from tests.builders import row_multiset, frame, month_file_name, make_trip
from tripdepot.frames import from_rows
from tripdepot.operators.csv_lines import find_invalid_lines, parse_valid_lines
from tripdepot.periods import Period
from tripdepot.plans.repair import backfill_period
from tripdepot.schema import (
    FARE_COL,
    LOCATION_COL,
    DECIMAL_TYPE,
    PICKUP_COL,
    SOURCE_ROW_SCHEMA,
    TAG_COL,
    TAGGED_TRIP_SCHEMA,
    MAX_STRING_LENGTHS,
    TIMESTAMP_TYPE,
)
from tripdepot.sources.upkeep import compact
from tripdepot.sources.warehouse import Warehouse

TAGS = ["22-01", "22-02", "22-03"]
DAYS = [date(2022, month, day) for month in (1, 2, 3) for day in (1, 28)]


def random_trips(rng: random.Random, tags: list[str]) -> list[dict]:
    return [
        make_trip(
            f"{rng.choice(DAYS)} {rng.choice(['00:00', '23:59:59.999999'])}",
            tag,
            fare=rng.randrange(-5, 99),
            location=rng.choice([1, None]),
            source_file=month_file_name(f"20{tag}"),
        )
        for tag in tags
        for _ in range(rng.randrange(8))
    ]


def expected_daily_fares(rows: list[dict]) -> Counter:
    fares = {}
    for row in rows:
        day = datetime.fromisoformat(row[PICKUP_COL][:10])
        fares.setdefault((row[LOCATION_COL], day), []).append(row[FARE_COL])
    return Counter(
        (*key, sum(values), max(values), min(values)) for key, values in fares.items()
    )


@pytest.mark.parametrize("seed", range(2))
def test_table_and_rollup_match_reference_after_random_operations(
    spark, tmp_path, seed
):
    rng, warehouse, expected_rows = random.Random(seed), Warehouse(spark, tmp_path), []
    table = warehouse.trips.create()
    operations = ["append", "replace", "delete", "backfill", "compact", "refresh"] * 2
    for operation in rng.sample(operations, len(operations)):
        tag = rng.choice(TAGS)
        new_rows = random_trips(rng, [tag] if operation == "replace" else TAGS)
        if operation == "append":
            table.append(frame(spark, new_rows))
            expected_rows += new_rows
        elif operation == "replace":
            table.replace([tag], frame(spark, new_rows))
            expected_rows = [
                row for row in expected_rows if row[TAG_COL] != tag
            ] + new_rows
        elif operation == "delete":
            table.delete([tag])
            expected_rows = [row for row in expected_rows if row[TAG_COL] != tag]
        elif operation == "backfill":
            start = rng.choice(DAYS)
            period = Period(start, start + timedelta(days=rng.choice([1, 27, 31])))
            backfill_period(table, frame(spark, new_rows, SOURCE_ROW_SCHEMA), period)
            days = set(map(str, period.days()))
            expected_rows = [
                row for row in expected_rows if row[PICKUP_COL][:10] not in days
            ]
            expected_rows += [row for row in new_rows if row[PICKUP_COL][:10] in days]
        elif operation == "compact":
            compact(table)
        else:
            warehouse.rollup.refresh(table)
        live_rollup_df = warehouse.rollup.read_live(table)
        assert row_multiset(
            live_rollup_df.drop("sum_pax", "high_pax")
        ) == expected_daily_fares(expected_rows)
    assert row_multiset(table.read()) == row_multiset(frame(spark, expected_rows))


def parse_field(text: str, column: StructField):
    """Parse a CSV field, raising ValueError if it is not valid for the trip table column."""

    def require(condition) -> None:
        if not condition:
            raise ValueError(text)

    if not text:
        return require(column.name != PICKUP_COL)
    if column.name in MAX_STRING_LENGTHS:
        require(len(text) <= MAX_STRING_LENGTHS[column.name])
        return text
    require(text.isascii())
    if column.dataType == TIMESTAMP_TYPE:
        require(
            re.fullmatch(r"\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?", text)
        )
        return datetime.fromisoformat(text)
    if column.dataType == DECIMAL_TYPE:
        require(re.fullmatch(r"-?\d+(\.\d+)?", text))
        require(Decimal(text).copy_abs() < Decimal("9999999999999999.995"))
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    limit = 2**31 if column.dataType == IntegerType() else 2**63
    require(re.fullmatch(r"-?\d+", text) and -limit <= int(text) < limit)
    return int(text)


def parse_line(line: str) -> tuple | int:
    """Return the parsed values, the 1-based position of the first invalid field, or 0 if malformed."""
    if not re.fullmatch('(("([^"]|"")*"|[^",]*),){20}', f"{line},"):
        return 0
    # csv.reader rejects line breaks outside quotes, so replace them with a placeholder while parsing.
    fields = [
        text.replace("¶", "\n") for text in next(csv.reader([line.replace("\n", "¶")]))
    ]
    values = []
    try:
        for text, column in zip(fields, TAGGED_TRIP_SCHEMA):
            values.append(parse_field(text, column))
    except ValueError:
        return len(values) + 1
    return tuple(values)


def test_fuzzed_csv_lines_match_reference_parser(spark):
    # Generate synthetic test data by randomly corrupting valid lines.
    rng, lines = random.Random(5), []
    fragments = ["", "", *'0123456789,.-:"T e\n', '""', "é", "٣", "9" * 10, "9" * 17]
    for _ in range(20_000):
        line = rng.choice(VALID_CSV_LINES)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(line))
            line = (
                line[:position]
                + rng.choice(fragments)
                + line[position + rng.randint(0, 1) :]
            )
        lines.append(line)
    expected = {line: parse_line(line) for line in lines}
    invalid_lines = {
        line: result for line, result in expected.items() if isinstance(result, int)
    }
    valid_lines = [line for line in expected if line not in invalid_lines]

    def make_lines_df(texts):
        return from_rows(
            spark, [[text] for text in texts], "line_text string"
        ).repartition(4)

    assert dict(find_invalid_lines(make_lines_df(expected)).collect()) == invalid_lines
    assert row_multiset(parse_valid_lines(make_lines_df(valid_lines))) == Counter(
        map(expected.get, valid_lines)
    )
    assert min(len(valid_lines), len(invalid_lines)) > 2000
