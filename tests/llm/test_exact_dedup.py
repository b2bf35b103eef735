"""Tests for the minimal perfect hash and for exact deduplication with and without a history."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.plans import get_query_plan
from tripdepot.llm import exact_dedup
from tripdepot.llm.digest_index import DigestIndex
from tripdepot.llm.exact_dedup import (
    DedupHistory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tripdepot.llm.perfect_hash import PerfectHash, digests_to_keys

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(rows) -> Counter:
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids
        )
    return expected


def make_digest_keys(numbers):
    return digests_to_keys(
        b"".join(hashlib.sha256(b"%d" % number).digest() for number in numbers)
    )


@pytest.mark.parametrize("count", [1, 2, 3, 20_000])
def test_hash_is_minimal_and_perfect(count):
    perfect_hash = PerfectHash.build(make_digest_keys(range(count)))
    assert sorted(perfect_hash.slots(make_digest_keys(range(count)))) == list(
        range(count)
    )
    assert set(perfect_hash.slots(make_digest_keys(range(-100, 0)))) <= set(
        range(count)
    )
    assert 8 * len(perfect_hash.bits) <= 3.5 * count + 32


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(make_digest_keys([1, 1]))


def test_handles_many_shards_and_hot_key_skew(spark, without_broadcasts):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 2501}") for n in range(6000)]
    rows += [(-1, "Hot"), (-2, "hot ")]
    assert row_multiset(
        find_exact_duplicates(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_dedup(rows)


def test_deduplicates_known_texts_against_history_and_new_texts_within_batch(
    spark, tmp_path
):
    history_df = documents(
        spark, [(1, "old"), (2, "old"), (3, "withdrawn"), (4, "seen again")]
    )
    DedupHistory.build(history_df, path := str(tmp_path / "index"))
    history = DedupHistory(
        history_df.filter("doc_id != 3"), DigestIndex.read(spark, path)
    )
    batch_rows = [
        (4, "seen again"),
        (10, "old"),
        (11, "new"),
        (12, "new"),
        (13, "withdrawn"),
        (14, "x"),
    ]
    assert row_multiset(
        find_exact_duplicates(documents(spark, batch_rows), history), *RESULT_COLUMNS
    ) == Counter(
        [(4, 4, 1, True), (10, 2, 1, False), (11, 12, 2, False), (12, 12, 2, True)]
        + [(13, 13, 1, True), (14, 14, 1, True)]
    )


def test_extending_history_preserves_existing_winner_ids(spark, tmp_path):
    history_rows = [(n, f"text {n}") for n in range(2500)] + [
        (None, "no id"),
        (-1, None),
    ]
    history = DedupHistory.build(
        documents(spark, history_rows), str(tmp_path / "first")
    )
    batch_df = documents(
        spark, [(3000, "text 7"), (3001, "new"), (3002, "new"), (3003, "no id")]
    )
    extended_history = history.extended(batch_df, str(tmp_path / "second"))
    assert row_multiset(
        extended_history.index.entries().select(F.lower(F.hex("digest")), "winner_id")
    ) == Counter(
        (hashlib.sha256((text or "").encode()).hexdigest(), doc_id)
        for doc_id, text in [*history_rows, (3002, "new")]
    )
    next_batch_df = documents(
        spark, [(4000, "text 7"), (4001, "new"), (4002, ""), (4003, "newer")]
    )
    actual = row_multiset(
        find_exact_duplicates(next_batch_df, extended_history), "doc_id", "keep_id"
    )
    assert actual == Counter([(4000, 7), (4001, 3002), (4002, -1), (4003, 4003)])


def test_extending_history_does_not_reread_indexed_texts(spark, no_docs, tmp_path):
    history_df = documents(spark, [(1, "old")])
    index = DedupHistory.build(history_df, str(tmp_path / "first")).index
    unreadable_df = history_df.withColumn(
        "text", F.raise_error("read again").cast("string")
    )
    extended_history = DedupHistory(unreadable_df, index).extended(
        no_docs, str(tmp_path / "second")
    )
    assert row_multiset(extended_history.index.entries(), "winner_id") == {1: 1}


def test_digest_collisions_do_not_drop_distinct_texts(spark, monkeypatch):
    length_digest = F.unhex(F.sha2(F.length("text").cast("string"), 256))
    monkeypatch.setattr(exact_dedup, "text_digest", lambda: length_digest)
    rows = list(enumerate(["aa", "bb", "aa", "cc", "bb", "bb", "long"]))
    assert row_multiset(
        find_exact_duplicates(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_dedup(rows)


def test_deduplicates_edge_cases_and_preserves_columns(odd_docs):
    assert row_multiset(
        find_exact_duplicates(odd_docs), *RESULT_COLUMNS
    ) == brute_force_dedup(EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(odd_docs.union(odd_docs))
    assert deduped_df.columns == odd_docs.columns and row_multiset(
        deduped_df
    ) <= row_multiset(odd_docs)
    distinct_texts = {row[1] or "" for row in EDGE_CASE_ROWS}
    assert sorted(row.text or "" for row in deduped_df.collect()) == sorted(
        distinct_texts
    )


def test_handles_empty_input_and_empty_history(spark, no_docs, tmp_path):
    assert find_exact_duplicates(no_docs).isEmpty()
    rows = [(1, "a"), (2, "a")]
    history = DedupHistory.build(no_docs, str(tmp_path / "index"))
    assert row_multiset(
        find_exact_duplicates(documents(spark, rows), history), *RESULT_COLUMNS
    ) == brute_force_dedup(rows)


def test_verifies_duplicates_with_single_text_shuffle(
    spark, without_broadcasts, monkeypatch
):
    plans, original_store = [], exact_dedup.store

    def capture_plan_and_store(df):
        plans.append(get_query_plan(df))
        stored = original_store(df)
        assert "text" not in df.columns or stored.rows == 0
        return stored

    monkeypatch.setattr(exact_dedup, "store", capture_plan_and_store)
    rows = [(n, f"text {n % 40}") for n in range(100)] + [
        (None, None),
        (1, ""),
        (1, ""),
    ]
    assert row_multiset(
        find_exact_duplicates(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_dedup(rows)
    assert len(re.findall(r"hashpartitioning\(digest#\d+, text#", "".join(plans))) == 1


def test_ignores_stale_index_entries(spark, without_broadcasts, tmp_path):
    history_rows = [(None, "gone"), (5, "edited"), (11, "still there"), (None, "no id")]
    index = DedupHistory.build(
        documents(spark, history_rows), str(tmp_path / "index")
    ).index
    history = DedupHistory(
        documents(spark, [(5, "edited since"), *history_rows[2:]]), index
    )
    batch_rows = [(1, "gone"), (2, "gone"), (3, "edited"), (4, "no id")]
    batch_rows += [(10, "still there"), (12, "still there"), (None, "still there")]
    assert row_multiset(
        find_exact_duplicates(documents(spark, batch_rows), history),
        "doc_id",
        "keep_id",
    ) == Counter([(1, 2), (2, 2), (3, 3), (4, None), (10, 11), (12, 11), (None, 11)])
