"""Tests for reports using small inputs and hand-computed expected results."""

import math
from collections import Counter
from datetime import date, datetime

import pytest

from tests.awkward import write_table
from tests.builders import row_multiset, month_file_name, record, make_trip, version
from tripdepot.queries import crm, loading, quality, rollups, upkeep
from tripdepot.schema import FARE_COL, TAG_COL, TRIP_SCHEMA


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *columns: str, **tables: list[dict]) -> Counter:
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return row_multiset(job(spark, str(tmp_path)), *columns)

    return run_job


def published(month: str, *args, **kwargs) -> dict:
    return make_trip(*args, source_file=month_file_name(month), **kwargs)


def listing(*months: str) -> list[dict]:
    return [{"file_name": month_file_name(month)} for month in months]


def make_upload_attempt(
    day: int, success, upload: int = 1, trip_id: int | None = 1, codes=None
) -> dict:
    return {
        "upload_id": upload,
        "external_id": trip_id,
        "attempted_at": f"2023-03-0{day} 02:00",
        "success": success,
        "error_list": codes and [{"error_code": code} for code in codes],
    }


def test_schema_drift(run):
    first, second, *middle, last = TRIP_SCHEMA.names
    columns_by_file = {
        "shouting": [name.upper() for name in TRIP_SCHEMA.names],
        "drifted": [second, first, *middle, "Remark"],
        "unreadable": None,
    }
    files = [
        {"file_name": file_name, "column_names": columns}
        for file_name, columns in columns_by_file.items()
    ]
    assert run(
        quality.schema_drift_report, month_files=files, loaded_trips=[]
    ) == Counter(
        [
            ("drifted", first, "moved", 1, 2),
            ("drifted", second, "moved", 2, 1),
            ("drifted", last, "missing", 19, None),
            ("drifted", "remark", "extra", None, 19),
        ]
    )


def test_quality_gate(run):
    rows = [published("2022-01")] * 3 + [published("2022-02", fare=math.nan)] * 2
    rows += [published("2022-02", None, store_and_fwd_flag="NO"), published("2022-02")]
    assert run(quality.quality_gate_report, monthly_trips=rows) == Counter(
        [
            (month_file_name("2022-01"), 3, 0, 0, 0, 0, 2, True),
            (month_file_name("2022-02"), 4, 1, 1, 2, 3, 1, False),
        ]
    )


def test_republished_months(run):
    loaded_rows = [make_trip(fare=1)] * 3 + [
        make_trip(tag=f"22-0{n}", fare="2.01") for n in (2, 3, 4)
    ]
    source_rows = [
        published(f"2022-0{n}", fare=fare) for n, fare in [(1, 1), (1, 5), (2, 2.005)]
    ]
    files = listing("2022-01", "2022-02", "2022-03", "2022-05")
    actual = run(
        quality.republished_month_diff,
        loaded_trips=loaded_rows,
        monthly_trips=source_rows,
        month_files=files,
    )
    assert actual == Counter(
        [
            ("22-01", 3, 2, 2, 1, True),
            ("22-02", 1, 1, 0, 0, False),
            ("22-03", 1, 0, 1, 0, True),
        ]
    )


def test_tag_month_mismatch(run):
    fares_by_pickup = {
        "2021-12-30 10:00": 1,
        "2021-12-31 09:00": 2,
        "2021-12-31 23:59": 4,
    }
    fares_by_pickup |= {"2022-01-01 00:00": 8, "2122-01-15 10:00": None}
    rows = [make_trip(pickup, fare=fare) for pickup, fare in fares_by_pickup.items()]
    assert run(quality.tag_month_mismatch, loaded_trips=rows) == Counter(
        [("22-01", date(2021, 12, 1), 3, 2, 7), ("22-01", date(2122, 1, 1), 1, 1, None)]
    )


def test_load_plan(run):
    tables = {
        "loaded_trips": [make_trip(), make_trip(tag="22-02")],
        "month_files": listing("2022-01", "2022-03"),
    }
    actual = run(
        loading.month_load_plan, TAG_COL, "skip_action", "replace_action", **tables
    )
    assert sorted(actual)[:4] == [
        ("22-01", "skip", "replace"),
        ("22-02", "skip", "missing"),
        ("22-03", "load", "load"),
        ("22-04", "missing", "missing"),
    ]
    assert actual.total() == 24


def test_coverage_gaps(run):
    rows = [
        make_trip("2022-01-01 10:00"),
        make_trip("2022-01-05 10:00"),
        make_trip("2022-01-03 10:00", "22-02"),
    ]
    assert run(quality.coverage_gaps, loaded_trips=rows) == Counter(
        [
            (date(2022, 1, 2), date(2022, 1, 5), 3),
            (date(2022, 1, 6), date(2024, 1, 1), 725),
        ]
    )


def test_volume_alerts(run):
    monday_counts = {
        "2021-12-27": 8,
        "2022-01-03": 3,
        "2022-01-10": 5,
        "2022-01-17": 2,
        "2022-01-24": 2,
    }
    rows = [
        make_trip(f"{day} 10:00")
        for day, count in monday_counts.items()
        for _ in range(count)
    ]
    actual = sorted(run(quality.daily_volume_alerts, loaded_trips=rows).elements())
    assert actual[2:30:7] == [
        (date(2022, 1, 3), 3, 2.0, "ok"),
        (date(2022, 1, 10), 5, 2.75, "high"),
        (date(2022, 1, 17), 2, 4.0, "ok"),
        (date(2022, 1, 24), 2, 4.5, "low"),
    ]
    assert len(actual) == 730 and actual[0] == (date(2022, 1, 1), 0, 0.0, "ok")


def test_trip_deduplication(run):
    rows = [make_trip(tag=tag, fare=None) for tag in ("22-03", "22-02", "22-03")] + [
        make_trip(fare=1)
    ]
    actual = run(upkeep.dedupe_trips, FARE_COL, TAG_COL, "copies", loaded_trips=rows)
    assert actual == Counter([(None, "22-02", 3), (1, "22-01", 1)])


def test_rollup_changes(run):
    def pickup_time(day: int) -> str:
        return f"2022-05-0{day} 10:00"

    loaded_rows = [make_trip(pickup_time(n), "22-05", fare=n) for n in (1, 2, 3)] + [
        make_trip(pickup_time(3), "22-06", fare=9)
    ]
    source_rows = [
        published("2022-05", pickup_time(n), fare=fare)
        for n, fare in [(1, 1), (3, 30), (4, 4)]
    ]
    actual = run(
        rollups.rollup_changes_after_replace,
        loaded_trips=loaded_rows,
        monthly_trips=source_rows,
    )
    assert actual == Counter(
        [
            (7, datetime(2022, 5, 2), None, None, None, None, None, "removed"),
            (7, datetime(2022, 5, 3), 2, 1, 39, 30, 9, "changed"),
            (7, datetime(2022, 5, 4), 1, 1, 4, 4, 4, "added"),
        ]
    )


def test_latest_versions(run):
    feed = [
        version(9, 1, "2023-03-01"),
        version(3, 1, "2023-03-02", fare=2),
        version(7, None),
    ]
    feed += [version(4, 1, "2023-03-02", fare=None)] * 2
    columns = ("external_id", "change_id", FARE_COL, "version_count", "delivery_count")
    assert run(crm.latest_trip_versions, *columns, trip_feed=feed) == {
        (1, 4, None, 3, 4): 1
    }


def test_reconciliation(run):
    feed = [version(i, i, fare=i) for i in (1, 2, 3)]
    records = [
        record(1, "ignored", fare=1),
        record(2, fare=None, location=8),
        record(4, fare=4),
    ]
    assert run(crm.crm_reconcile, trip_feed=feed, crm_trips=records) == Counter(
        [
            (2, "different", "pulocationid,fare_amount,total_amount", 2, None),
            (3, "missing", None, 3, None),
            (4, "extra", None, None, 4),
        ]
    )


def test_duplicate_records(run):
    records = [
        record(external_id, str(external_id), fare=None) for external_id in (5, 3, 8)
    ] + [record(1)]
    records += [record(external_id, pickup=None) for external_id in (10, 11)]
    assert run(crm.crm_duplicate_records, crm_trips=records) == Counter(
        [(5, 3, 3), (8, 3, 3)]
    )


def test_upload_health(run):
    results = [make_upload_attempt(1, True)] * 9 + [
        make_upload_attempt(1, False, upload=2)
    ]
    results += [make_upload_attempt(3, True)] * 3 + [make_upload_attempt(3, None)]
    assert run(crm.upload_daily_monitor, upload_results=results) == Counter(
        [
            (date(2023, 3, 1), 2, 10, 9, 1, 0, 0.1, "ok"),
            (date(2023, 3, 2), 0, 0, 0, 0, 0, None, "silent"),
            (date(2023, 3, 3), 1, 4, 3, 0, 1, 0.25, "failing"),
        ]
    )


def test_upload_errors(run):
    results = [
        make_upload_attempt(1, False, codes=["LOCK", "LOCK", "lock"]),
        make_upload_attempt(1, False, upload=2, codes=["LOCK"]),
        make_upload_attempt(1, None, trip_id=None, codes=[]),
        make_upload_attempt(1, True, codes=["WARNING"]),
    ]
    day = date(2023, 3, 1)
    assert run(crm.upload_error_summary, upload_results=results) == Counter(
        [(day, "LOCK", 2, 1, 2), (day, "lock", 1, 1, 1), (day, None, 1, 0, 1)]
    )
