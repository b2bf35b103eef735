"""Tests that streaming jobs neither lose nor duplicate records, wherever they are interrupted."""

import math
from collections import Counter
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.builders import (
    row_multiset,
    month_file_name,
    record,
    make_crm_df,
    make_trip,
    version,
    write_parquet,
)
from tests.faults import killed_before_publishing
from tripdepot.operators.rollup import build_rollup
from tripdepot.periods import Month
from tripdepot.plans.crm_sync import CrmSync
from tripdepot.plans.load import load_months
from tripdepot.queries.inputs import loaded_trips
from tripdepot.queries.streams import stream_windowed_rollup
from tripdepot.schema import (
    FARE_COL,
    FEED_SCHEMA,
    PICKUP_COL,
    TAG_COL,
    TAGGED_TRIP_SCHEMA,
)
from tripdepot.sources.feed_table import FeedTable
from tripdepot.sources.month_files import MonthFolder
from tripdepot.sources.rollup_table import RollupTable
from tripdepot.sources.trip_table import TripTable
from tripdepot.streaming.feed import (
    upsert_feed_to_crm,
    append_deduplicated_versions,
    maintain_rollup_from_feed,
)
from tripdepot.streaming.inbox import (
    run_available_now,
    create_small_state_session,
    read_inbox_stream,
)
from tripdepot.streaming.ingest import ingest_files
from tripdepot.streaming.rollups import (
    FinalizedDailyRollup,
    maintain_windowed_rollup,
    maintain_rollup_from_trips,
)


class StreamHarness:
    """Input directory and checkpoint location for a file-source streaming job under test."""

    def __init__(self, spark, root: Path, schema) -> None:
        self.folder = root / "inbox"
        self.folder.mkdir()
        self.progress = str(root / "progress")
        self.schema = schema
        self.stream = read_inbox_stream(spark, self.folder, schema)
        self._numbers = count()

    def deliver(self, *rows: dict) -> None:
        write_parquet(
            self.folder / f"{next(self._numbers)}.parquet", list(rows), self.schema
        )

    def forget_last_batch(self) -> None:
        """Delete the last commit file to simulate a crash between the sink write and the commit."""
        last_commit = max(
            Path(self.progress, "commits").glob("[0-9]*"),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def run_twice(self, job) -> None:
        """Process all available input, then force Spark to replay the last micro-batch."""
        run_available_now(job)
        self.forget_last_batch()
        run_available_now(job)


@pytest.fixture
def trips(spark, tmp_path):
    return StreamHarness(spark, tmp_path, TAGGED_TRIP_SCHEMA)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path, FEED_SCHEMA)


@pytest.fixture
def rollup(spark, tmp_path):
    return RollupTable(spark, tmp_path / "rollup")


def test_small_state_session_caps_shuffle_partitions_and_inherits_other_settings(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 5000)
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    small_state_session = create_small_state_session(spark)
    assert int(small_state_session.conf.get("spark.sql.shuffle.partitions")) <= 128
    assert small_state_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_ingest_loads_files_exactly_once_and_logs_rejected_files(
    spark, trips, tmp_path, caplog
):
    table = TripTable(spark, tmp_path / "trips")
    job = ingest_files(table, str(trips.folder), trips.progress)
    write_parquet(trips.folder / month_file_name("2022-01"), [make_trip(fare=1)])
    write_parquet(
        trips.folder / month_file_name("2022-02"),
        [make_trip(fare=2), make_trip(fare=math.nan)],
    )
    write_parquet(trips.folder / "green.parquet", [make_trip(fare=9)])
    # Simulate a download that is still in progress.
    (trips.folder / f"{month_file_name('2022-03')}.tmp").write_bytes(
        b"PAR1 and no more"
    )
    with killed_before_publishing(table), pytest.raises(StreamingQueryException):
        run_available_now(job)
    assert table.read().isEmpty()

    write_parquet(trips.folder / month_file_name("2022-03"), [make_trip(fare=3)])
    trips.run_twice(job)
    assert row_multiset(table.read(), TAG_COL, FARE_COL) == Counter(
        [("22-01", 1), ("22-03", 3)]
    )
    assert f"{month_file_name('2022-02')}: rejected (bad_number: 1)" in caplog.text


def test_ingest_skips_already_loaded_months(spark, trips, tmp_path):
    table = TripTable(spark, tmp_path / "trips")
    for month in (1, 2):
        write_parquet(
            trips.folder / month_file_name(f"2022-0{month}"), [make_trip(fare=month)]
        )
    load_months(table, MonthFolder(spark, trips.folder), [Month(2022, 1)])
    for checkpoint_dir in (trips.progress, tmp_path / "progress that was lost"):
        run_available_now(ingest_files(table, str(trips.folder), checkpoint_dir))
        assert row_multiset(table.read(), FARE_COL) == Counter([1, 2])


def test_ingest_skips_corrupt_files_and_loads_wider_types(
    spark, trips, tmp_path, caplog
):
    wide_schema = StructType.fromDDL(
        f"{PICKUP_COL} timestamp_ntz, pulocationid long, {FARE_COL} long"
    )
    write_parquet(
        trips.folder / month_file_name("2022-01"), [make_trip(fare=1)], wide_schema
    )
    # Simulate corruption: one file is not valid Parquet, and one has its first pages overwritten.
    (trips.folder / month_file_name("2022-02")).write_bytes(b"PAR1 and no more")
    write_parquet(
        corrupt_path := trips.folder / month_file_name("2022-03"), [make_trip(fare=3)]
    )
    corrupt_path.write_bytes(b"PAR1" + b"\xff" * 400 + corrupt_path.read_bytes()[404:])
    table = TripTable(spark, tmp_path / "trips")
    run_available_now(job := ingest_files(table, str(trips.folder), trips.progress))
    write_parquet(trips.folder / month_file_name("2022-04"), [make_trip(fare=4)])
    run_available_now(job)
    assert row_multiset(table.read(), "pulocationid", FARE_COL) == Counter(
        [(7, 1), (7, 4)]
    )
    assert all(
        f"{month_file_name(month)}: rejected" in caplog.text
        for month in ("2022-02", "2022-03")
    )


def test_rollup_includes_late_trips_and_is_idempotent_on_replay(trips, rollup):
    job = maintain_rollup_from_trips(trips.stream, rollup, trips.progress)
    trips.deliver(
        make_trip(fare=1, location=None),
        make_trip(fare=5),
        make_trip("2037-01-01 10:00", fare=7),
    )
    run_available_now(job)
    trips.deliver(make_trip(fare=2, location=None))
    trips.run_twice(job)
    assert row_multiset(rollup.read(), "sum_fare") == Counter([3, 5, 7])


@pytest.mark.parametrize(
    "together", [False, True], ids=["one by one", "after a long stop"]
)
def test_finalized_days_are_independent_of_batching(spark, trips, tmp_path, together):
    daily_rollup = FinalizedDailyRollup(
        spark, tmp_path / "closed", faulty_from=date(2024, 1, 1)
    )
    job = daily_rollup.follow(trips.stream, trips.progress)
    rows_by_tag = {
        "22-01": [
            ("2022-01-28 10:00", 1),
            ("2022-01-29 10:00", 2),
            ("2022-01-31 00:00", 4),
        ],
        "22-02": [
            ("2022-01-28 11:00", 8),
            ("2022-01-29 11:00", 16),
            ("2037-01-01 10:00", 32),
        ],
        "22-03": [("2022-02-02 23:59:59.999999", 64)],
    }
    for tag, rows in rows_by_tag.items():
        trips.deliver(*(make_trip(pickup, tag, fare=fare) for pickup, fare in rows))
        if not together:
            run_available_now(job)
    trips.run_twice(job)
    assert row_multiset(daily_rollup.published(), "bucket", "sum_fare") == Counter(
        [(datetime(2022, 1, 28), 1), (datetime(2022, 1, 29), 18)]
    )
    assert row_multiset(daily_rollup.set_aside.rows(), FARE_COL, "reason") == Counter(
        [(8, "late"), (32, "clock_fault")]
    )


def test_windowed_rollup_counts_on_time_late_and_future_trips_once(trips, rollup):
    job = maintain_windowed_rollup(trips.stream, rollup, trips.progress, "6 hours")
    trips.deliver(
        make_trip("2022-03-13 02:30", fare=1), make_trip("2037-01-01 06:00", fare=2)
    )
    run_available_now(job)
    trips.deliver(make_trip("2022-03-13 05:59", fare=4))
    trips.run_twice(job)
    assert row_multiset(rollup.read(), "bucket", "sum_fare") == Counter(
        [(datetime(2022, 3, 13), 5), (datetime(2037, 1, 1, 6), 2)]
    )


@pytest.mark.parametrize("runs", [1, 3, 6])
def test_windowed_rollup_matches_batch_rollup_for_any_number_of_runs(
    spark, data_dirs, runs
):
    data_dir = data_dirs["sf0.001"]
    streamed_df = stream_windowed_rollup(spark, data_dir, runs=runs)
    assert row_multiset(streamed_df) == row_multiset(
        build_rollup(loaded_trips(spark, data_dir))
    )


def test_redelivered_versions_are_deduplicated_regardless_of_age(
    spark, feed, tmp_path, monkeypatch
):
    monkeypatch.setattr("tripdepot.streaming.feed.BATCHES_PER_COMPACTION", 2)
    feed_table = FeedTable(spark, tmp_path / "versions")
    job = append_deduplicated_versions(feed.stream, feed_table, feed.progress)
    old_version = version(1, None, "2001-01-01 10:00")
    new_version = version(2, 7, "2037-01-01 10:00")
    feed.deliver(old_version, old_version, new_version)
    run_available_now(job)
    feed.deliver(old_version, version(3, 7, "2001-01-01 11:00"))
    feed.run_twice(job)
    assert row_multiset(feed_table.read(), "change_id") == Counter([1, 2, 3])
    assert len(feed_table.paths()) == 2


def test_late_version_overwrites_initial_record_but_not_newer_version(
    spark, feed, tmp_path
):
    crm = CrmSync(spark, tmp_path / "crm")
    crm.table.start_from(make_crm_df(spark, [record(7, changed_at="2030-01-01")]))
    job = upsert_feed_to_crm(feed.stream, crm, feed.progress)
    feed.deliver(version(1, 7, "2023-03-02 10:00", fare=2))
    run_available_now(job)
    feed.deliver(version(2, 7, "2023-03-01 10:00", fare=1), version(3, None))
    feed.run_twice(job)
    assert row_multiset(crm.table.records(), FARE_COL) == Counter([2])
    assert row_multiset(crm.without_id.rows(), "change_id") == Counter([3])


def test_correction_is_applied_to_rollup_after_crash_between_writes(
    feed, rollup, tmp_path
):
    job = maintain_rollup_from_feed(
        feed.stream, tmp_path / "current", rollup, feed.progress
    )
    feed.deliver(
        version(1, 7, pickup="2023-01-20 09:00", fare=99), version(2, 8, fare=1)
    )
    run_available_now(job)
    feed.deliver(version(3, 7, pickup="2023-02-01 09:00", fare=5))
    with killed_before_publishing(rollup), pytest.raises(StreamingQueryException):
        run_available_now(job)
    run_available_now(job)
    assert row_multiset(rollup.read(), "bucket", "max_fare") == Counter(
        [(datetime(2023, 1, 20), 1), (datetime(2023, 2, 1), 5)]
    )
