"""Tests for source mixing: hand-computed targets and the Pareto sampling that meets them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, extract_words
from tripdepot.frames import from_rows
from tripdepot.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    type_token_ratio,
)


def make_weights_df(spark, weights: dict):
    return from_rows(spark, weights.items(), "source string, weight double")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", "aa", source) for source in ("😀", "a", None, "B", "￿", "a")]
    )
    expected = {"B": 3, "a": 1, "￿": 2, "😀": 3, None: 1}
    assert dict(assign_cyclic_weights(docs, (3, 1, 2)).collect()) == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(
    spark, without_broadcasts
):
    """Of the 120,000-word budget, 'a' is capped at 4,000, then 'b' at 36,000; the rest splits 1:3."""
    doc_counts = {"a": 100, "b": 900, "c": 1200, None: 1600, "unwanted": 200}
    lengths = (3, 10, 20, 25, 42)
    rows = [
        (n, "w " * lengths[n % 5], "aa", source)
        for source in doc_counts
        for n in range(doc_counts[source])
    ]
    weights_df = make_weights_df(
        spark, {"a": 9, "b": 2, "c": 1, None: 3, "absent": 5, "unwanted": 0}
    )
    plan_rows = plan_mix(documents(spark, rows), weights_df, 1.5, 2).collect()
    expected_targets = {
        "a": 4000,
        "b": 36_000,
        "c": 20_000,
        None: 60_000,
        "unwanted": 0,
    }
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        expected_targets
    )
    sampled_words = Counter()
    for row in plan_rows:
        sampled_words[row.source] += row.size * row.copies
        assert row.source_size == 20 * doc_counts[row.source]
        assert abs(row.copies - row.target / row.source_size) < 1
    assert sampled_words == pytest.approx(expected_targets, abs=3)


def test_samples_have_fixed_size_and_follow_inclusion_probabilities(spark):
    docs = documents(spark, [(n, "w") for n in range(6000)])
    weights_df = make_weights_df(spark, {"web": 1})
    preference = F.col("doc_id") % 3 / 2

    def sample_ids(df, seed: int) -> set[int]:
        plan_df = plan_mix(df, weights_df, 0.4, 1, preference, seed)
        return set(row_multiset(plan_df.filter("copies = 1"), "doc_id"))

    first_sample = sample_ids(docs, 1)
    second_sample = sample_ids(docs, 2)
    assert (
        len(first_sample) == len(second_sample) == 2400
        and first_sample != second_sample
    )
    assert first_sample == sample_ids(docs.repartition(5), 1)
    inclusion_rates = {
        group: count / 2000
        for group, count in Counter(n % 3 for n in first_sample).items()
    }
    assert inclusion_rates == pytest.approx({0: 0.2, 1: 0.4, 2: 0.6}, abs=0.03)


def test_resamples_edge_cases_and_preserves_columns(odd_docs):
    plan_df = plan_mix(
        odd_docs, assign_cyclic_weights(odd_docs, (3, 1, 2)), 1.5, 2, type_token_ratio()
    )
    expected_sizes = Counter(
        (row[0], len(extract_words(row[1]))) for row in EDGE_CASE_ROWS
    )
    assert row_multiset(plan_df, "doc_id", "size") == expected_sizes
    mixed_df = apply_mix(odd_docs, plan_df)
    assert mixed_df.columns == odd_docs.columns and set(row_multiset(mixed_df)) <= set(
        row_multiset(odd_docs)
    )
    copies = Counter(row.doc_id for row in plan_df.collect() for _ in range(row.copies))
    assert row_multiset(mixed_df, "doc_id") == copies and copies[6] and not copies[3]


def test_returns_empty_when_input_has_no_rows_or_words(spark, no_docs):
    for docs in (no_docs, documents(spark, [(1, None), (2, " ")])):
        assert apply_mix(
            docs, plan_mix(docs, assign_cyclic_weights(docs, [1]), 1.5, 2)
        ).isEmpty()
