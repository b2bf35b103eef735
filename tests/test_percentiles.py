"""Tests for exact percentiles and outlier trimming against a sort-based Python reference."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import row_multiset, frame, make_trip
from tests.plans import find_plan_line, get_query_plan
from tripdepot.errors import TableNotFound
from tripdepot.frames import from_rows
from tripdepot.operators import percentiles as search
from tripdepot.operators.long_trips import rank_longest_trips
from tripdepot.operators.outliers import trim_outliers
from tripdepot.operators.percentiles import (
    exact_fraction,
    compute_percentiles,
    compute_cumulative_percentiles,
)
from tripdepot.queries.percentiles import (
    long_trips,
    long_trips_preview,
    longest_trips_top,
)
from tripdepot.schema import DISTANCE_COL

FRACTIONS = ["0", "0.1", "0.5", "0.9", "0.999", "1"]


def interpolate_percentile(values: list, fraction) -> Fraction:
    sorted_values = sorted(map(Fraction, values))
    position = Fraction(fraction) * (len(sorted_values) - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return low + (high - low) * (position % 1)


def assert_stats_match(row, values: list) -> None:
    non_null_values = [value for value in values if value is not None]
    assert (row.row_count, row.value_count) == (len(values), len(non_null_values))
    if not non_null_values:
        assert (row.threshold, row.cutoff, row.reached_count) == (None, None, 0)
        return
    threshold = interpolate_percentile(non_null_values, row.fraction)
    at_or_above = [value for value in non_null_values if Fraction(value) >= threshold]
    assert float(row.threshold) == pytest.approx(float(threshold), rel=1e-14)
    assert (row.cutoff, row.reached_count) == (min(at_or_above), len(at_or_above))


def assert_group_percentiles(spark, groups: dict, data_type: str) -> None:
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = from_rows(spark, rows, f"key int, x {data_type}")
    actual = compute_percentiles(df, "x", FRACTIONS, ["key"]).collect()
    assert len(actual) == len(groups) * len(FRACTIONS)
    for row in actual:
        assert_stats_match(row, groups[row.key])


CENTS = st.one_of(
    st.integers(-300, 300), st.integers(10**9, 10**9 + 9), st.integers(0, 10**18 - 1)
)
AMOUNTS = st.none() | CENTS.map(lambda cents: Decimal(cents).scaleb(-2))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(AMOUNTS, min_size=1, max_size=30), min_size=6, max_size=6))
def test_grouped_decimal_percentiles(spark, groups):
    assert_group_percentiles(
        spark, dict(zip([None, 0, 1, 2, 3, 4], groups)), "decimal(18,2)"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_tightly_clustered_values_resolve_over_multiple_passes(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(search, "SLICES", 16)
    monkeypatch.setattr(search, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    groups = {
        None: [1 + rng.random() * 1e-9 for _ in range(600)],
        1: [5.0] * 300 + [math.nextafter(5, 6)] * 300 + [None],
        2: [rng.gauss(0, 1e6) for _ in range(300)],
        3: [0.0, -0.0, 5e-324, 1e-300] * 10,
    }
    assert_group_percentiles(spark, groups, "double")


def test_fraction_is_treated_as_exact_decimal(spark):
    # In double precision, 0.07 * 100 is slightly above 7, which would exclude the value at that position.
    row = compute_percentiles(spark.range(101), "id", [0.07]).first()
    assert (row.threshold, row.cutoff, row.reached_count) == (7, 7, 94)


def test_nan_sorts_above_infinity(spark):
    df = from_rows(
        spark, [[math.nan], [math.inf], [1.0], [2.0], [-math.inf]], "x double"
    )
    rows = compute_percentiles(df, "x", [0, 0.5, 0.75, 1]).orderBy("fraction").collect()
    assert [str(row.threshold) for row in rows] == ["-inf", "2.0", "inf", "nan"]


@pytest.mark.parametrize("fraction", [-0.1, 90, math.nan])
def test_rejects_fraction_outside_zero_to_one(fraction):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_fraction(fraction)


def test_cumulative_percentiles_include_all_earlier_steps(spark):
    rng = random.Random(3)
    rows = [
        (0, None),
        *((rng.choice([1, 2, 4]), rng.random() / 50) for _ in range(300)),
    ]
    df = from_rows(spark, rows, "step int, x double")
    actual = compute_cumulative_percentiles(
        df, "x", [0.9], "step", last_step=5
    ).collect()
    assert sorted(row.step for row in actual) == list(range(6))
    for row in actual:
        assert_stats_match(row, [value for step, value in rows if step <= row.step])


def brute_force_trim(values: list, max_passes: int) -> tuple:
    remaining, passes = values, 0
    while passes < max_passes:
        q1, q3 = interpolate_percentile(remaining, "0.25"), interpolate_percentile(
            remaining, "0.75"
        )
        inliers = [
            value for value in remaining if Fraction(value) <= q3 + 3 * (q3 - q1)
        ]
        if inliers == remaining:
            break
        remaining, passes = inliers, passes + 1
    threshold = pytest.approx(
        float(interpolate_percentile(remaining, "0.9")), rel=1e-14
    )
    return (
        passes,
        len(remaining),
        len(values) - len(remaining),
        max(remaining),
        threshold,
    )


def test_trims_outliers_iteratively_up_to_max_passes(spark):
    rows = [(None, Decimal(3**power)) for power in range(30)]
    rows += [(1, Decimal(value)) for value in (1, 2, 3, 4, 10)]
    rows += [(2, Decimal(value)) for value in ("-9", "-8", "-7", "-6", "0.01")]
    rows += [(3, Decimal(5))] * 9 + [(3, Decimal(6)), (3, None), (4, None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    df = from_rows(spark, rows, "key int, x decimal(18,2)")
    actual = trim_outliers(df, "x", "key", 0.9, max_passes=3).collect()
    assert {row.key: row[1:] for row in actual} == {
        key: brute_force_trim(groups[key], 3) for key in groups
    }


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_preview_is_subset_of_long_trips_limited_to_1000_rows(spark, data_dirs, data):
    all_rows, preview_rows = (
        row_multiset(job(spark, data_dirs[data]))
        for job in (long_trips, long_trips_preview)
    )
    assert preview_rows <= all_rows
    assert preview_rows.total() == min(all_rows.total(), 1000)


def test_preview_raises_when_table_is_missing(spark, tmp_path):
    with pytest.raises(TableNotFound, match="Run the load first"):
        long_trips_preview(spark, tmp_path)


def test_long_trips_pushes_down_filter_and_avoids_shuffle(spark, data_dirs):
    trips_df = long_trips(spark, data_dirs["sf0.001"])
    assert "GreaterThanOrEqual(trip_distance" in find_plan_line(
        trips_df, "PushedFilters"
    )
    assert "Exchange" not in get_query_plan(trips_df)


@pytest.mark.parametrize(
    ("count", "expected"), [(1, 1), (3, 3), (9, 9), (10, 10), (200, 10)]
)
def test_longest_trips_are_limited_by_count_and_percentile_threshold(
    spark, count, expected
):
    trips_df = frame(spark, [make_trip(miles=miles) for miles in range(100)])
    actual = sorted(
        row_multiset(
            rank_longest_trips(trips_df, 0.9, count), "trip_rank", DISTANCE_COL
        )
    )
    assert actual == [(rank, 100 - rank) for rank in range(1, expected + 1)]


def test_longest_trips_avoids_full_sort(spark, data_dirs):
    assert "TakeOrderedAndProject" in get_query_plan(
        longest_trips_top(spark, data_dirs["sf0.001"])
    )
