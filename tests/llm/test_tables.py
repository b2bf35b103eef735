"""Test that lookups against stored tables match a plain join and spread hot keys across partitions."""

import pytest

from tests.builders import row_multiset
from tests.faults import fail_first_task_attempt
from tests.plans import largest_partition_share
from tripdepot.llm import tables
from tripdepot.llm.sampling import sample_per_label
from tripdepot.llm.tables import lookup, lookup_with_bloom_filter, store


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_and_bloom_filter_lookups_match_plain_join(
    spark, without_broadcasts, how
):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 5001 ELSE id END AS key"
    df = spark.range(3000).selectExpr(
        "id", key_expr, "'mine' AS salt", "'mine' AS table_key"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("nullif(id, 0) AS key", "id AS fact")
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert row_multiset(
        lookup(df, store(lookup_df), ["key"], how, spread="id")
    ) == row_multiset(expected_df)
    assert row_multiset(
        lookup_with_bloom_filter(df, store(lookup_df), ["key"], how)
    ) == row_multiset(expected_df)


def test_bloom_filter_prunes_unmatched_rows_before_shuffle(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(tables, "lookup", lambda filtered_df, *_: filtered_df)
    df = spark.range(50_000).selectExpr("int(id)")
    table = store(spark.range(0, 50_000, 10))
    assert 5000 <= lookup_with_bloom_filter(df, table, ["id"]).count() < 6500


def test_salting_spreads_hot_key_across_partitions(
    spark, without_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, 1, id) AS key")
    key_counts = store(df.groupBy("key").count())
    assert largest_partition_share(lookup(df, key_counts, ["key"])) > 0.33
    assert (
        largest_partition_share(
            lookup(df, key_counts, ["key"], spread="id", sizes=key_counts.frame)
        )
        < 0.17
    )


def test_store_writes_and_counts_rows_once_after_task_retry(spark):
    stored = store(fail_first_task_attempt(spark.range(0, 100, numPartitions=2)))
    assert stored.rows == stored.frame.count() == 100
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stored.frame.inputFiles()
    )


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "IF(id < 3, 'rare', 'common') AS label")
    counts = {"rare": 3, "common": 4997}
    sample_df = sample_per_label(df, "id", counts, 50)
    assert row_multiset(sample_df, "label") == {"rare": 3, "common": 50}
    assert row_multiset(sample_df) == row_multiset(
        sample_per_label(df.repartition(3), "id", counts, 50)
    )
