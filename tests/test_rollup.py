"""Tests that the stored rollup matches a full recompute and rewrites only changed partitions."""

from collections import Counter
from datetime import date, datetime

import pytest

from tests.builders import row_multiset, frame, make_trip
from tests.faults import SimulatedCrash, killed_before_publishing
from tests.plans import find_plan_line, get_query_plan, count_scanned_rows
from tripdepot.errors import StatementError
from tripdepot.functions.times import bucket_start
from tripdepot.operators.rollup import build_rollup
from tripdepot.periods import Period
from tripdepot.plans.adhoc import run_sql
from tripdepot.schema import FARE_COL, PICKUP_COL
from tripdepot.sources.warehouse import Warehouse

TRIPS = [
    make_trip("2022-01-15 10:00", "22-01", fare=1, miles=1),
    make_trip("2022-01-16 10:00", "22-01", fare=2, miles=2, location=None),
    make_trip("2022-01-15 11:00", "22-02", fare=90, miles=3),
    make_trip("2022-02-15 10:00", "22-02", fare=3, miles=4),
    make_trip("2022-03-15 10:00", "22-03", fare=4, miles=5),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.trips.create().append(frame(spark, TRIPS))
    warehouse.rollup.refresh(warehouse.trips)
    return warehouse


def recompute_rollup(warehouse: Warehouse) -> Counter:
    return row_multiset(build_rollup(warehouse.trips.read()))


def get_partition_folders(warehouse: Warehouse, *months: int) -> set[str]:
    folders = warehouse.rollup.version().folders_around(
        date(2022, month, 1) for month in months
    )
    assert folders
    return folders


def test_refresh_rewrites_only_months_with_late_rows_and_is_idempotent(
    spark, warehouse
):
    unaffected_folders = get_partition_folders(warehouse, 2, 3)
    warehouse.trips.append(
        frame(spark, [make_trip("2022-01-16 12:00", "22-04", location=None)])
    )
    warehouse.rollup.refresh(warehouse.trips)
    refreshed_version = warehouse.rollup.version()
    warehouse.rollup.refresh(warehouse.trips)
    assert warehouse.rollup.version() == refreshed_version
    assert row_multiset(warehouse.rollup.read()) == recompute_rollup(warehouse)
    assert get_partition_folders(warehouse, 2, 3) == unaffected_folders


def test_refresh_after_delete_recomputes_maxima_and_drops_empty_days(warehouse):
    march_folders = get_partition_folders(warehouse, 3)
    warehouse.trips.delete(["22-02"])
    warehouse.rollup.refresh(warehouse.trips)
    assert row_multiset(warehouse.rollup.read(), "max_fare") == Counter([1, 2, 4])
    assert get_partition_folders(warehouse, 2, 3) == march_folders


def test_refresh_recovers_from_crashed_refresh(spark, warehouse):
    warehouse.trips.delete(["22-02"])
    with killed_before_publishing(warehouse.rollup), pytest.raises(SimulatedCrash):
        warehouse.rollup.refresh(warehouse.trips)
    warehouse.trips.replace(
        ["22-03"], frame(spark, [make_trip("2022-03-20 10:00", "22-03")])
    )
    assert row_multiset(warehouse.rollup.read()) != recompute_rollup(warehouse)
    assert row_multiset(
        warehouse.rollup.read_live(warehouse.trips)
    ) == recompute_rollup(warehouse)
    warehouse.rollup.refresh(warehouse.trips)
    assert row_multiset(warehouse.rollup.read()) == recompute_rollup(warehouse)


def test_deleted_trip_paths_stay_in_use_until_refresh(warehouse):
    deleted_paths = warehouse.trips.paths(["22-02"])
    warehouse.trips.delete(["22-02"])
    assert warehouse.unused_paths() == []
    warehouse.rollup.refresh(warehouse.trips)
    assert set(deleted_paths) <= set(warehouse.unused_paths())


def test_create_from_is_noop_when_rollup_exists(spark, warehouse):
    initial_version = warehouse.rollup.version()
    assert (
        warehouse.rollup.create_from(frame(spark, [make_trip()])).version()
        == initial_version
    )


def test_reading_days_prunes_other_month_partitions(warehouse):
    day, rollup = date(2022, 1, 15), warehouse.rollup
    for df in (rollup.read_days([day]), rollup.read_period(Period.of_day(day))):
        assert row_multiset(df, "sum_fare") == Counter([91])
        assert (
            "2022-01-01" in find_plan_line(df, "PartitionFilters")
            and count_scanned_rows(df) == 2
        )


def test_rollup_reads_four_columns_and_aggregates_before_shuffle(warehouse):
    rollup_df = build_rollup(warehouse.trips.read())
    assert find_plan_line(rollup_df, "ReadSchema").count(":") == 1 + 4
    assert "partial_sum" in get_query_plan(rollup_df)


@pytest.mark.parametrize(
    ("width", "start"),
    [
        ("hour", "2022-03-13 02:00"),
        ("day", "2022-03-13"),
        ("week", "2022-03-07"),
        ("month", "2022-03-01"),
        ("quarter", "2022-01-01"),
    ],
)
def test_bucket_start_ignores_session_time_zone_dst_gap(spark, width, start):
    df = frame(spark, [make_trip("2022-03-13 02:30:00.5")])
    assert df.select(bucket_start(PICKUP_COL, width)).first()[
        0
    ] == datetime.fromisoformat(start)


def test_bucket_start_rejects_unknown_width():
    with pytest.raises(ValueError, match="fortnight"):
        bucket_start(PICKUP_COL, "fortnight")


def run_query(warehouse: Warehouse, statement: str, **parameters):
    return run_sql(
        statement, warehouse.trips.read(), warehouse.rollup.read(), parameters
    )


def test_sql_queries_trips_with_named_parameters(warehouse):
    statement = """
        SELECT fare_amount FROM yellow_taxi_trips
        WHERE trip_distance >= (SELECT percentile(trip_distance, :share) FROM yellow_taxi_trips)"""
    assert row_multiset(
        run_query(warehouse, statement, share=0.75), FARE_COL
    ) == Counter([3, 4])


def test_sql_can_rebuild_rollup_with_time_buckets(warehouse):
    rebuild_sql = f"""
        SELECT pulocationid, time_bucket(INTERVAL '1 day', {PICKUP_COL}), sum({FARE_COL})
        FROM yellow_taxi_trips GROUP BY 1, 2"""
    stored_sql = (
        "SELECT pulocationid, bucket, sum_fare FROM yellow_taxi_trips_pickup_loc"
    )
    assert row_multiset(run_query(warehouse, rebuild_sql)) == row_multiset(
        run_query(warehouse, stored_sql)
    )


@pytest.mark.parametrize(
    "statement", ["SELEC 1", "SELECT tip FROM yellow_taxi_trips", "TABLE x"]
)
def test_invalid_statement_raises_single_line_error(warehouse, statement):
    with pytest.raises(StatementError) as exc_info:
        run_query(warehouse, statement)
    assert len(str(exc_info.value).splitlines()) == 1


def test_sql_rejects_writes_with_hint_but_allows_describe(warehouse):
    insert_sql = "WITH t AS (TABLE {0}) INSERT INTO {0} TABLE t"
    for command in ("DELETE FROM {0}", "TRUNCATE TABLE {0}", insert_sql):
        with pytest.raises(StatementError, match="Use load, delete or truncate"):
            run_query(warehouse, command.format("yellow_taxi_trips"))
    assert warehouse.trips.read().count() == len(TRIPS)
    assert FARE_COL in row_multiset(
        run_query(warehouse, "DESCRIBE yellow_taxi_trips"), "col_name"
    )
