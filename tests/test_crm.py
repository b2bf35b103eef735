"""Tests that CRM table upserts are idempotent and can be split and resumed."""

from collections import Counter
from datetime import date

import pytest

from tests.builders import (
    row_multiset,
    make_feed_df,
    frame,
    record,
    make_crm_df,
    make_trip,
    version,
)
from tests.faults import SimulatedCrash, killed_before_publishing
from tests.plans import find_plan_line, get_query_plan, count_scanned_rows
from tripdepot.operators.duplicates import distinct_trips, deduplicate_with_stable_ids
from tripdepot.operators.uploads import build_retry_extract
from tripdepot.operators.versions import (
    get_latest_versions_in_period,
    filter_by_change_date,
    upsert_versions,
    filter_by_pickup_period,
)
from tripdepot.periods import Period
from tripdepot.plans.crm_extracts import UploadBatches, process_backfill_requests
from tripdepot.plans.crm_sync import CrmSync
from tripdepot.queries.inputs import read_crm_records, loaded_trips, trip_feed
from tripdepot.queries.upkeep import assign_external_ids
from tripdepot.schema import (
    CRM_RECORD_SCHEMA,
    EXTERNAL_ID_COL,
    FARE_COL,
    TRIP_SCHEMA,
    build_schema,
)
from tripdepot.sources import crm_table
from tripdepot.sources.crm_table import CrmTable
from tripdepot.sources.feed_table import FeedTable
from tripdepot.sources.input_folder import read_input
from tripdepot.sources.warehouse import Warehouse

LARGE_ID = 1 << 30
DAY = date(2023, 3, 15)
WEEK = Period(DAY, date(2023, 3, 22))
FEED = [
    version(1, 1, "2023-03-15 10:00", "2023-01-10 09:00", fare=11),
    version(2, 2, "2023-03-15 10:00", "2023-01-20 09:00", fare=12),
    version(3, 2, "2023-03-16 10:00", "2023-01-30 09:00", fare=None),
    version(4, 3, "2023-03-16 10:00", "2023-02-20 09:00", fare=13),
    version(5, None, "2023-03-15 10:00"),
]


@pytest.fixture
def new_crm(spark, tmp_path_factory):
    def create_crm() -> CrmSync:
        crm = CrmSync(spark, tmp_path_factory.mktemp("crm"))
        # The staff note is synthetic test data.
        crm.table.start_from(
            make_crm_df(spark, [record(1, "call back", fare=1), record(LARGE_ID)])
        )
        return crm

    return create_crm


@pytest.fixture
def feed(spark):
    return make_feed_df(spark, FEED)


def test_daily_sync_is_idempotent_and_preserves_other_partitions(new_crm, feed):
    crm = new_crm()
    paths_before = set(crm.table.paths())
    for _ in range(2):
        assert row_multiset(
            crm.sync_day(feed, DAY),
            EXTERNAL_ID_COL,
            FARE_COL,
            "staff_note",
            "sync_action",
        ) == {
            (1, 11, "call back", "updated"): 1,
            (2, 12, None, "inserted"): 1,
            (LARGE_ID, 10, None, "kept"): 1,
        }
    assert row_multiset(crm.extracts.rows(), "change_id") == Counter([1, 2])
    assert row_multiset(crm.without_id.rows(), "change_id") == Counter([5])
    assert len(paths_before.intersection(crm.table.paths())) == 1


@pytest.mark.parametrize("broadcast_versions", [0, 100])
def test_upsert_ignores_older_version_only_with_newer_only(
    spark, new_crm, broadcast_versions
):
    table = new_crm().table
    newer_df = make_feed_df(spark, [FEED[0], FEED[2]])
    older_df = make_feed_df(spark, [FEED[1]])
    steps = [(newer_df, True, None), (older_df, True, None), (older_df, False, 12)]
    for versions_df, newer_only, expected_fare in steps:
        table.upsert(
            versions_df, "run", newer_only, broadcast_versions=broadcast_versions
        )
        fares = row_multiset(table.records(), EXTERNAL_ID_COL, FARE_COL)
        assert fares == Counter([(1, 11), (2, expected_fare), (LARGE_ID, 10)])


def test_write_produces_one_file_per_id_partition(spark, tmp_path):
    table = CrmTable(spark, tmp_path, block_size=10)
    table.start_from(
        make_crm_df(
            spark, [record(external_id) for external_id in range(100)]
        ).repartition(5)
    )
    assert len(table.read().inputFiles()) == 10
    versions_df = make_feed_df(spark, [version(i, i, fare=1) for i in range(50, 150)])
    table.upsert(versions_df, "run", broadcast_versions=0)
    assert row_multiset(table.records(), FARE_COL) == {10: 50, 1: 100}
    assert len(table.read().inputFiles()) == 15
    with pytest.raises(ValueError, match="in parts by"):
        CrmTable(spark, tmp_path, block_size=20).create()


def test_small_upsert_avoids_shuffle(spark, new_crm):
    records_df = new_crm().table.read()
    versions_df = make_feed_df(spark, FEED[:1])
    merged_df = upsert_versions(records_df, versions_df, "run", are_few=True)
    assert "hashpartitioning" not in get_query_plan(merged_df)


def test_daily_runs_and_backfills_prune_feed_scan(spark, data_dirs, tmp_path):
    source_df = trip_feed(spark, data_dirs["sf0.01"]).distinct()
    table = FeedTable(spark, tmp_path)
    table.add(source_df)
    feed_df = table.dated()
    days = [DAY, date(2023, 3, 20)]
    assert (
        count_scanned_rows(filter_by_change_date(feed_df, days))
        == filter_by_change_date(source_df, days).count()
        > 0
    )
    assert (
        count_scanned_rows(filter_by_pickup_period(feed_df, WEEK)) < feed_df.count() / 3
    )
    backfill_df = get_latest_versions_in_period(feed_df, WEEK)
    assert ">= 2023-03-1" in find_plan_line(backfill_df, "PartitionFilters")
    assert row_multiset(backfill_df) == row_multiset(
        get_latest_versions_in_period(source_df, WEEK)
    )


@pytest.mark.parametrize("by_month", [False, True])
def test_upserts_write_only_changed_rows_until_compaction(
    spark, tmp_path, monkeypatch, by_month
):
    monkeypatch.setattr(crm_table, "RECENT_FOLDERS", 2)
    table = CrmTable(spark, tmp_path, by_month, block_size=500)
    table.start_from(
        make_crm_df(
            spark, [record(external_id, "noted") for external_id in range(1000)]
        )
    )
    expected, written_counts = dict.fromkeys(range(1000), (10, "noted")), []
    for day in (1, 2, 3, 4):
        ids, before = range(day % 2, 1020, 34), table.version()
        changes = [
            version(day, n, pickup=f"2023-02-0{day}", fare=day) for n in [*ids, 2000]
        ]
        after = table.upsert(make_feed_df(spark, changes), f"day {day}")
        written_counts.append(
            table.read_folders(set(after.folders) - set(before.folders)).count()
        )
        expected |= dict.fromkeys(ids, (day, "noted")) | {2000: (day, None)}
        actual = row_multiset(table.records(), EXTERNAL_ID_COL, FARE_COL, "staff_note")
        assert actual == Counter(
            (external_id, *values) for external_id, values in expected.items()
        )
        if by_month:
            first_days_df = table.read_days([date(2023, 1, 20), date(2023, 2, 1)])
            assert first_days_df.count() == sum(
                fare in (1, 10) for fare, _ in expected.values()
            )
    assert written_counts == [31, 31, 93, 1001]


def test_crm_copy_syncs_distinct_trips_incrementally(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    trips_table = warehouse.trips.create()
    crm_copy = warehouse.crm_copy
    march_trip = make_trip("2022-03-01 10:00", "22-03", fare=4)
    january_trips = [make_trip(fare=fare) for fare in (1, 1, 2, 3)]
    trips_table.append(
        frame(spark, [*january_trips, make_trip(tag="22-02", fare=2), march_trip])
    )
    crm_copy.sync(trips_table)
    unchanged_folders = crm_copy.version().folders_around([date(2022, 3, 1)])
    trips_table.replace(["22-01"], frame(spark, [make_trip(fare=1), make_trip(fare=5)]))
    with killed_before_publishing(crm_copy), pytest.raises(SimulatedCrash):
        crm_copy.sync(trips_table)
    assert row_multiset(crm_copy.read(), FARE_COL) == Counter([1, 2, 3, 4])
    assert not any("/trips/" in path for path in warehouse.unused_paths())
    crm_copy.sync(trips_table)
    assert row_multiset(crm_copy.read(), FARE_COL, "sync_no") == Counter(
        [(1, 1), (2, 1), (4, 1), (5, 2)]
    )
    synced_version = crm_copy.version()
    crm_copy.sync(trips_table)
    assert crm_copy.version() == synced_version and unchanged_folders < set(
        synced_version.folders
    )


def test_record_is_deleted_only_when_all_linked_trips_are_removed(spark, tmp_path):
    trips_table = Warehouse(spark, tmp_path).trips.create()
    crm = CrmSync(spark, tmp_path)
    trips_table.append(
        frame(
            spark,
            [*(make_trip(fare=n) for n in (1, 2, 3)), make_trip(tag="22-02", fare=3)],
        )
    )
    crm.table.start_from(
        make_crm_df(spark, [record(external_id) for external_id in range(1, 30)])
    )
    crm.table.upsert(
        make_feed_df(spark, [version(1, 1, fare=7), version(2, 9, fare=8)]), "recent"
    )
    # Cases by ID: withdrawn (1), corrected (2), also in another file (3), never loaded (4), null ID.
    id_fare_pairs = [(1, 1), (1, 1), (2, 2), (2, 20), (3, 3), (4, 40), (None, 1)]
    rows = [
        make_trip(fare=fare, external_id=external_id)
        for external_id, fare in id_fare_pairs
    ]
    links_df = frame(
        spark, rows, build_schema(CRM_RECORD_SCHEMA[EXTERNAL_ID_COL], *TRIP_SCHEMA)
    )
    assert crm.delete_withdrawn(trips_table, links_df).isEmpty()
    trips_table.replace(["22-01"], frame(spark, [make_trip(fare=20)]))
    with killed_before_publishing(crm.table), pytest.raises(SimulatedCrash):
        crm.delete_withdrawn(trips_table, links_df)
    assert row_multiset(
        crm.delete_withdrawn(trips_table, links_df), EXTERNAL_ID_COL, FARE_COL
    ) == {(1, 7): 1}
    assert crm.delete_withdrawn(trips_table, links_df).isEmpty()
    assert row_multiset(crm.table.records(), FARE_COL) == {10: 27, 8: 1}


def test_retry_extract_is_identical_without_broadcast(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    results_df = read_input(spark, data_dir, "upload_results")
    feed_df = trip_feed(spark, data_dir)
    assert row_multiset(
        build_retry_extract(results_df, feed_df, broadcast_bytes=0)
    ) == row_multiset(build_retry_extract(results_df, feed_df))


def test_split_backfill_matches_full_backfill(new_crm, feed):
    start = date(2023, 1, 10)
    middle = date(2023, 1, 25)
    end = date(2023, 2, 20)
    full_crm, split_crm = new_crm(), new_crm()
    full_crm.backfill(feed, Period(start, end))
    split_crm.backfill(feed, Period(middle, end))
    split_crm.backfill(feed, Period(start, middle))
    assert row_multiset(split_crm.table.records()) == row_multiset(
        full_crm.table.records()
    )
    assert row_multiset(full_crm.table.records(), FARE_COL) == Counter([11, None, 10])


@pytest.mark.parametrize("dying", ["table", "daily_runs"])
def test_catch_up_counts_each_day_once_after_crash(spark, new_crm, feed, dying):
    crm = new_crm()
    period = Period(DAY, date(2023, 3, 18))
    with killed_before_publishing(getattr(crm, dying), 2), pytest.raises(
        SimulatedCrash
    ):
        crm.catch_up(feed, period)
    assert sorted(CrmSync(spark, crm.root).catch_up(feed, period).collect()) == [
        (date(2023, 3, 15), 1, 1, 3, 33),
        (date(2023, 3, 16), 1, 1, 4, 34),
        (date(2023, 3, 17), 0, 0, 4, 34),
    ]


def test_overlapping_requests_extract_each_trip_once(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    requests_df = read_input(spark, data_dir, "backfill_requests")
    feed_df = trip_feed(spark, data_dir)
    records_df = read_crm_records(spark, data_dir)
    summaries = process_backfill_requests(
        requests_df, feed_df, records_df, tmp_path
    ).collect()
    extracted_ids = row_multiset(
        spark.read.parquet(f"{tmp_path}/data"), EXTERNAL_ID_COL
    )
    assert set(extracted_ids.values()) == {1}
    assert sum(row.sent_count for row in summaries) == len(extracted_ids)
    assert sum(row.trip_count for row in summaries) > len(extracted_ids)


def test_batches_can_be_read_individually(spark, tmp_path):
    feed_df = make_feed_df(spark, [version(i, 100 - i) for i in range(7)] * 2)
    batches = UploadBatches(spark, tmp_path)
    batches.fill(feed_df, batch_size=3)
    batch_rows = [
        row_multiset(batches.batch(batch_number), "batch_position", EXTERNAL_ID_COL)
        for batch_number in (2, 3, 4)
    ]
    assert list(map(sorted, batch_rows)) == [
        [(1, 97), (2, 98), (3, 99)],
        [(1, 100)],
        [],
    ]
    with pytest.raises(ValueError, match="at least one"):
        batches.fill(feed_df, batch_size=0)


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_assigns_unique_id_to_each_distinct_trip(spark, data_dirs, data):
    with_ids_df = assign_external_ids(spark, data_dirs[data])
    expected_trips = row_multiset(distinct_trips(loaded_trips(spark, data_dirs[data])))
    ids = row_multiset(with_ids_df, EXTERNAL_ID_COL)
    assert row_multiset(with_ids_df, *TRIP_SCHEMA.names) == expected_trips
    assert all(ids) and len(ids) == len(expected_trips)


def test_ids_distinguish_which_column_is_null(spark):
    rows = [make_trip(extra=1), make_trip(mta_tax=1)]
    rows += [make_trip(store_and_fwd_flag=flag) for flag in (None, "", "|", "=")]
    assert len(
        row_multiset(deduplicate_with_stable_ids(frame(spark, rows)), EXTERNAL_ID_COL)
    ) == len(rows)


def test_id_is_independent_of_tag_other_rows_and_time_zone(spark, configure):
    single_trip_ids = row_multiset(
        deduplicate_with_stable_ids(frame(spark, [make_trip()])), EXTERNAL_ID_COL
    )
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    multi_trip_df = frame(spark, [make_trip(fare=1), make_trip(tag="23-01")])
    assert single_trip_ids < row_multiset(
        deduplicate_with_stable_ids(multi_trip_df), EXTERNAL_ID_COL
    )
