"""Tests for the data skew helpers that spread a hot key across tasks."""

import pytest
from pyspark.sql import functions as F

from tests.builders import row_multiset, frame, make_trip
from tests.plans import max_groups_per_task, largest_partition_share, get_query_plan
from tripdepot.operators import duplicates, joins
from tripdepot.operators.joins import broadcast_full_join, skew_join_groups
from tripdepot.operators.numbering import add_row_numbers
from tripdepot.schema import PICKUP_COL


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Disable auto-broadcast and partition coalescing, which would mask a poor plan on small data."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1 << 20], ids=["many groups", "few groups"]
)
@pytest.mark.parametrize(
    "hot_key", ["7", "NULL", "id"], ids=["hot key", "hot null", "even"]
)
def test_skew_join_matches_groups_and_balances_partitions(
    spark, monkeypatch, hot_key, broadcast_bytes
):
    monkeypatch.setattr(joins, "HOT_GROUPS", 10)
    key_expr = f"IF(id % 3 = 0, {hot_key}, id DIV 2) AS key"
    df = spark.range(0, 3000, numPartitions=8).selectExpr("id", key_expr)
    groups_df = df.groupBy("key").agg(F.count("*").alias("size"))
    joined_df = skew_join_groups(df, groups_df, ["key"], "size", broadcast_bytes)
    group_sizes = row_multiset(df, "key")
    assert row_multiset(joined_df) == {
        (row_id, key, group_sizes[key]): 1 for row_id, key in df.collect()
    }
    assert largest_partition_share(joined_df) < 0.2
    assert ("BroadcastExchange" in get_query_plan(joined_df)) == bool(
        broadcast_bytes or hot_key != "id"
    )


def make_numbered_trips(
    spark, num_rows: int, key_expr: str = "id", partitions: int = 1
):
    """Build ``num_rows`` trips with SQL ``key_expr`` as ``vendorid``; equal keys give duplicate rows."""
    df = spark.range(0, num_rows, 1, partitions).crossJoin(
        F.broadcast(frame(spark, [make_trip()]))
    )
    pickup = F.expr(f"{PICKUP_COL} + ({key_expr}) * INTERVAL 1 SECOND")
    return df.withColumns({"vendorid": F.expr(key_expr), PICKUP_COL: pickup}).drop("id")


@pytest.mark.parametrize("count", [600, 2400])
def test_trips_per_task_stay_bounded_as_table_grows(
    spark, monkeypatch, configure, count
):
    monkeypatch.setattr(duplicates, "TRIPS_PER_TASK", 200)
    configure("spark.sql.adaptive.enabled", False)
    trips_df = make_numbered_trips(spark, count + 1, f"id % {count}")
    distinct_df = duplicates.distinct_trips(trips_df)
    counts_df = duplicates.deduplicate_with_counts(trips_df)
    diff_df = duplicates.diff_trips(
        trips_df, make_numbered_trips(spark, count, "id + 1")
    )
    for result_df in (distinct_df, counts_df, diff_df):
        assert 0 < max_groups_per_task(result_df) <= 200
        assert get_query_plan(result_df).count("hashpartitioning") == 1
    assert row_multiset(distinct_df, "vendorid") == dict.fromkeys(range(count), 1)
    assert row_multiset(counts_df, "copies") == {1: count - 1, 2: 1}
    assert row_multiset(diff_df, "vendorid", "change_kind") == {
        (0, "removed"): 1,
        (count, "added"): 1,
    }


def test_duplicates_of_one_trip_are_counted_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "TRIPS_PER_TASK", 200)
    trips_df = make_numbered_trips(spark, 3000, "IF(id % 2 = 0, 0, id)", partitions=16)
    assert largest_partition_share(duplicates._repartition_by_trip(trips_df)) < 0.2
    assert row_multiset(duplicates.deduplicate_with_counts(trips_df), "copies") == {
        1: 1500,
        1500: 1,
    }


def test_broadcast_full_join_matches_shuffle_join(spark):
    df = spark.range(0, 10).selectExpr("id", "id * 2 AS double")
    small_df = spark.range(8, 12).selectExpr("id", "id * 3 AS triple")
    assert row_multiset(broadcast_full_join(df, small_df, "id")) == row_multiset(
        df.join(small_df, "id", "full")
    )


def test_row_numbers_are_globally_ordered_across_partitions(spark):
    df = spark.range(0, 4000, 1, 5).selectExpr(
        "IF(id % 3 = 0, id, xxhash64(id)) AS key"
    )
    numbered_df = add_row_numbers(df, "key", "place")
    assert [row_number for _, row_number in sorted(numbered_df.collect())] == list(
        range(4000)
    )
    assert largest_partition_share(numbered_df) < 0.25
