"""Tests for loading a directory of monthly files and repairing loaded data."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.types import StructType

from tests.builders import (
    row_multiset,
    frame,
    month_file_name,
    make_trip,
    write_parquet,
)
from tests.faults import SimulatedCrash, killed_before_publishing
from tripdepot.frames import from_rows
from tripdepot.periods import Month, Period, list_months
from tripdepot.plans.etl import parse_requested_months, run_etl, process_load_requests
from tripdepot.plans.load import Mode, load_months
from tripdepot.plans.repair import (
    backfill_period,
    reload_changed_months,
    load_valid_rows,
)
from tripdepot.schema import (
    FARE_COL,
    PICKUP_COL,
    SOURCE_ROW_SCHEMA,
    TAG_COL,
    TAGGED_TRIP_SCHEMA,
)
from tripdepot.sources.month_files import MonthFolder
from tripdepot.sources.warehouse import Warehouse

QUARTER = [Month(2022, number) for number in (1, 2, 3)]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def table(warehouse):
    return warehouse.trips


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "published files"


@pytest.fixture
def publish(folder):
    def write_month_file(month: str, *fares: float) -> None:
        trips = [make_trip(f"{month}-15 10:00", fare=fare) for fare in fares]
        write_parquet(folder / month_file_name(month), trips)

    return write_month_file


@pytest.fixture
def source(spark, folder, publish):
    for month_number in (1, 2, 3):
        publish(f"2022-0{month_number}", month_number)
    return MonthFolder(spark, folder)


def get_statuses(outcomes) -> list[str]:
    return [outcome.status for outcome in outcomes]


def test_year_range_is_inclusive():
    months = list_months(2022, 2023)
    assert len(months) == 24
    assert (months[0].file_name, months[-1].tag) == (
        "yellow_tripdata_2022-01.parquet",
        "23-12",
    )


@pytest.mark.parametrize("years", [(2023, 2022), (1922, 2022)])
def test_rejects_reversed_and_ambiguous_year_ranges(years):
    with pytest.raises(ValueError):
        list_months(*years)


@pytest.mark.parametrize(
    "typed", [None, "", "22", "2022 ", "2012", "2024", "２０２２", "last year"]
)
def test_load_request_rejects_malformed_or_out_of_range_year(typed):
    with pytest.raises(ValueError, match="not a year"):
        parse_requested_months(typed, "2023")


@pytest.mark.parametrize(
    "end", [None, date(2022, 1, 1), date(2021, 1, 1), "2023-01-01"]
)
def test_period_requires_end_date_after_start_date(end):
    with pytest.raises(ValueError):
        Period(date(2022, 1, 1), end)


def test_load_continues_past_missing_invalid_and_unreadable_files(
    table, source, folder, publish
):
    publish("2022-02", 2, math.nan)
    # Simulate a truncated download.
    (folder / month_file_name("2022-03")).write_bytes(b"PAR1 and no more")
    outcomes = load_months(table, source, [*QUARTER, Month(2022, 4)])
    assert get_statuses(outcomes) == ["loaded", "rejected", "rejected", "missing"]
    assert (outcomes[1].file_rows, outcomes[1].reason) == (2, "bad_number: 1")
    assert row_multiset(table.read(), TAG_COL, FARE_COL) == Counter([("22-01", 1)])


def test_corrupt_file_with_valid_footer_does_not_block_other_files(
    table, source, folder
):
    # Simulate corruption by overwriting the file's first pages.
    corrupt_path = folder / month_file_name("2022-02")
    corrupt_path.write_bytes(b"PAR1" + b"\xff" * 400 + corrupt_path.read_bytes()[404:])
    outcomes = load_months(table, source, QUARTER)
    assert get_statuses(outcomes) == ["loaded", "rejected", "loaded"]
    assert "FAILED_READ_FILE" in outcomes[1].reason
    assert row_multiset(table.read(), FARE_COL) == Counter([1, 3])


def test_columns_are_matched_by_name_across_schemas(table, source, folder):
    schema = StructType.fromDDL(
        f"remark string, Fare_Amount long, {PICKUP_COL} timestamp_ntz"
    )
    for part in ("a", "b"):
        row = {"remark": "ok", "Fare_Amount": 20, PICKUP_COL: "2022-04-01"}
        write_parquet(
            folder / month_file_name("2022-04") / f"{part}.parquet", [row], schema
        )
    load_months(table, source, [Month(2022, 3), Month(2022, 4)])
    assert row_multiset(table.read(), TAG_COL, FARE_COL, "vendorid") == {
        ("22-03", 3, 1): 1,
        ("22-04", 20, None): 2,
    }


def test_tag_column_must_match_file_month(table, source, folder):
    for month, tag in [("2022-01", "22-01"), ("2022-02", "22-01"), ("2022-03", None)]:
        write_parquet(
            folder / month_file_name(month), [make_trip(tag=tag)], TAGGED_TRIP_SCHEMA
        )
    outcomes = load_months(table, source, QUARTER)
    assert [outcome.reason for outcome in outcomes] == [
        None,
        "foreign_tag: 1",
        "foreign_tag: 1",
    ]
    assert row_multiset(table.read(), TAG_COL) == {"22-01": 1}


def test_missing_source_directory_raises_instead_of_reporting_missing_months(
    spark, table, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load_months(table, MonthFolder(spark, tmp_path / "typo"), QUARTER)


def test_skip_mode_ignores_republished_month(table, source, publish):
    load_months(table, source, QUARTER)
    before = table.version()
    publish("2022-01", 10)
    assert get_statuses(load_months(table, source, QUARTER)) == ["skipped"] * 3
    assert table.version() == before


def test_replace_mode_applies_valid_and_empty_files_and_preserves_rejected_months(
    table, source, publish
):
    load_months(table, source, QUARTER)
    publish("2022-01", 10, 10)
    publish("2022-02")
    publish("2022-03", math.inf)
    for february_status in ("replaced", "loaded"):
        outcomes = load_months(table, source, QUARTER, Mode.REPLACE)
        assert get_statuses(outcomes) == ["replaced", february_status, "rejected"]
        assert row_multiset(table.read(), FARE_COL) == Counter([10, 10, 3])


@pytest.mark.parametrize(
    ("stop", "fares"), [(1, [1, 2, 3]), (2, [10, 2, 3]), (3, [10, 20, 3])]
)
def test_resumed_load_reprocesses_only_unfinished_months(
    table, source, publish, stop, fares
):
    load_months(table, source, QUARTER)
    for month_number in (1, 2, 3):
        publish(f"2022-0{month_number}", month_number * 10)

    def reload():
        return load_months(
            table, source, QUARTER, Mode.REPLACE, "reload", months_per_write=1
        )

    with killed_before_publishing(table, stop), pytest.raises(SimulatedCrash):
        reload()
    assert row_multiset(table.read(), FARE_COL) == Counter(fares)
    committed_tags = [month.tag for month in QUARTER[: stop - 1]]
    committed_paths = table.paths(committed_tags)

    assert get_statuses(reload()) == ["replaced"] * 3
    assert row_multiset(table.read(), FARE_COL) == Counter([10, 20, 30])
    assert table.paths(committed_tags) == committed_paths


def test_resumed_load_retries_rejected_month(table, source, publish):
    publish("2022-02", math.nan)
    assert (
        get_statuses(load_months(table, source, QUARTER, run="first", finish=False))[1]
        == "rejected"
    )
    publish("2022-02", 2)
    assert (
        get_statuses(load_months(table, source, QUARTER, run="first")) == ["loaded"] * 3
    )
    assert row_multiset(table.read(), FARE_COL) == Counter([1, 2, 3])


def test_reusing_completed_run_name_starts_new_load(table, source, publish):
    load_months(table, source, QUARTER, Mode.REPLACE, "nightly")
    publish("2022-01", 7, 8)
    outcomes = load_months(table, source, QUARTER, Mode.REPLACE, "nightly")
    assert (outcomes[0].status, outcomes[0].file_rows) == ("replaced", 2)
    assert row_multiset(table.read(), FARE_COL) == Counter([7, 8, 2, 3])


def test_only_changed_months_are_rewritten(table, source, publish):
    publish("2022-01", 1, 5)
    publish("2022-02", 2, 2, 7)
    load_months(table, source, QUARTER[:2])
    january_paths = table.paths(["22-01"])
    publish("2022-01", 5.001, 1)
    publish("2022-02", 2, 7, 7)
    assert get_statuses(reload_changed_months(table, source, QUARTER)) == [
        "skipped",
        "replaced",
        "loaded",
    ]
    assert table.paths(["22-01"]) == january_paths
    assert row_multiset(table.read(), FARE_COL) == Counter([1, 5, 2, 7, 7, 3])


def test_etl_populates_audit_report_and_rollup(warehouse, source):
    run_etl(warehouse, source, 2022, 2022)
    run_etl(warehouse, source, 2022, 2022)
    audit_df = warehouse.audit.read()
    assert row_multiset(audit_df, "status", "table_rows") == {
        ("loaded", 1): 3,
        ("skipped", 1): 3,
        ("missing", 0): 18,
    }
    assert row_multiset(
        audit_df.filter("check_seconds > 0 AND write_seconds > 0"), "status"
    ) == {"loaded": 3}
    assert row_multiset(warehouse.long_trips.read(), FARE_COL) == Counter([1, 2, 3])
    assert row_multiset(warehouse.rollup.read(), "sum_fare") == Counter([1, 2, 3])


def test_load_request_is_processed_only_once(spark, warehouse, source, publish):
    schema = (
        "request_id long, start_year string, end_year string, write_db_method string"
    )
    requests_df = from_rows(
        spark, [(1, "2022", "2022", "Replace"), (2, "", "2022", "Skip")], schema
    )
    first_result = row_multiset(process_load_requests(warehouse, source, requests_df))
    publish("2022-01", 10)
    assert (
        row_multiset(process_load_requests(warehouse, source, requests_df))
        == first_result
    )
    assert (
        first_result[1, "22-01", "loaded", 1]
        == first_result[2, None, "invalid", None]
        == 1
    )
    assert row_multiset(warehouse.trips.read(), FARE_COL) == Counter([1, 2, 3])


def test_backfill_spans_files_reports_invalid_rows_and_is_idempotent(spark, table):
    existing_rows = [
        make_trip("2022-01-09 23:59", fare=1),
        make_trip("2022-01-10 00:00", "22-03", fare=2),
    ]
    table.create().append(
        frame(spark, [*existing_rows, make_trip("2022-05-01 10:00", "22-05", fare=3)])
    )
    may_paths = table.paths(["22-05"])
    rows = [
        make_trip(fare=4),
        make_trip(fare=math.nan),
        make_trip(None),
        make_trip("2022-02-10 00:00", fare=5),
    ]
    rows = frame(
        spark,
        [{**row, "source_file": month_file_name("2022-02")} for row in rows],
        SOURCE_ROW_SCHEMA,
    )
    for _ in range(2):
        rejected_counts = backfill_period(
            table, rows, Period(date(2022, 1, 10), date(2022, 2, 10))
        )
        assert rejected_counts == {"bad_number": 1, "null_pickup": 1}
        assert row_multiset(table.read(), TAG_COL, FARE_COL) == Counter(
            [("22-01", 1), ("22-02", 4), ("22-05", 3)]
        )
    assert table.paths(["22-05"]) == may_paths


def test_invalid_rows_are_quarantined_unchanged_without_duplicates_on_restart(
    spark, table, tmp_path
):
    rows = [
        make_trip(fare=fare, source_file=month_file_name("2022-01"))
        for fare in (1.005, math.inf)
    ]
    rows = frame(
        spark,
        [*rows, make_trip(fare=2.125, source_file="other.parquet")],
        SOURCE_ROW_SCHEMA,
    )
    with killed_before_publishing(table), pytest.raises(SimulatedCrash):
        load_valid_rows(table, rows, tmp_path / "quarantine", "january")
    for _ in range(2):
        quarantine = load_valid_rows(table, rows, tmp_path / "quarantine", "january")
    assert row_multiset(quarantine.read(), FARE_COL, "reason") == Counter(
        [(math.inf, "bad_number"), (2.125, "bad_name")]
    )
    assert [str(fare) for fare in row_multiset(table.read(), FARE_COL).elements()] == [
        "1.01"
    ]


def test_trip_still_in_another_file_is_not_reported_as_removed(spark, table):
    existing_rows = [
        make_trip(fare=1),
        make_trip(fare=2),
        make_trip(fare=3),
        make_trip(tag="22-02", fare=2),
    ]
    before = table.create().append(frame(spark, existing_rows))
    table.replace(
        ["22-01"],
        frame(spark, [make_trip(fare=3), make_trip(fare=3), make_trip(fare=4)]),
    )
    changes = row_multiset(
        table.changes_between(before, table.version()), FARE_COL, "change_kind"
    )
    assert changes == Counter([(1, "removed"), (4, "added")])


def test_changes_between_scans_each_folder_once(spark, table, monkeypatch):
    february_trip = make_trip("2022-02-10 08:00", "22-02", fare=2)
    before = table.create().append(frame(spark, [make_trip(fare=1), february_trip]))
    after = table.replace(["22-01"], frame(spark, [make_trip(fare=3)]))
    scan_counts, original_scan = Counter(), table.scan

    def scan_spy(folders):
        scan_counts.update(folders)
        return original_scan(folders)

    monkeypatch.setattr(table, "scan", scan_spy)
    changes = row_multiset(
        table.changes_between(before, after), FARE_COL, "change_kind"
    )
    assert changes == Counter([(1, "removed"), (3, "added")])
    assert scan_counts == dict.fromkeys([*before.folders, *after.folders], 1)


def test_changes_between_handles_out_of_month_trips_duplicates_and_nulls(spark, table):
    january_start = "2022-01-01 00:00"
    january_end = "2022-01-31 23:59"
    february = "2022-02-10 08:00"
    unchanged_rows = [
        make_trip(february, "22-02", fare=1),
        make_trip(february, "22-02", fare=2),
    ]
    unchanged_rows += [
        make_trip(january_start, None, fare=3),
        make_trip(january_end, "22-02", fare=4),
        make_trip(tag="22-03", fare=5),
    ]
    removed_rows = [
        make_trip(february, fare=1),
        make_trip(january_start, fare=3),
        make_trip(None, fare=6),
    ]
    removed_rows += 2 * [make_trip(january_start, fare=None)]
    added_rows = [
        make_trip(february, fare=2),
        make_trip(january_end, fare=4),
        make_trip(None, fare=7),
    ]
    added_rows += 2 * [make_trip(january_end, fare=8)] + [
        make_trip("2022-02-28 10:00", "22-02", fare=9)
    ]
    empty_version = table.create().version()
    before = table.append(frame(spark, unchanged_rows + removed_rows))
    after = table.replace(["22-01"], frame(spark, added_rows))
    changes = row_multiset(
        table.changes_between(before, after), FARE_COL, "change_kind"
    )
    assert changes == Counter([(None, "removed"), (8, "added"), (9, "added")])
    assert row_multiset(
        table.changes_between(empty_version, before), FARE_COL
    ) == Counter([1, 2, 3, 4, 5, None])
    assert table.changes_between(after, after).isEmpty()
