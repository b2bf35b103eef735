"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, extract_words
from tripdepot.frames import from_rows
from tripdepot.llm import near_dedup, prefixes
from tripdepot.llm.bitmaps import overlap_upper_bound, compute_parity_bitmaps
from tripdepot.llm.components import connected_components
from tripdepot.llm.minhash import LshBanding, JaccardSimilarity
from tripdepot.llm.near_dedup import near_duplicates
from tripdepot.threads import run_concurrently


def shingles(text: str | None, width: int = 5) -> set:
    words = [word.encode().lower() for word in extract_words(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(rows, threshold_pct: int = 75, width: int = 5) -> Counter:
    shingle_sets = [(row[0], shingles(row[1], width)) for row in rows]
    component = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        overlap = len(a & b)
        if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            low, high = sorted((component[id_a], component[id_b]))
            component = {
                key: low if value == high else value for key, value in component.items()
            }
    return Counter(
        (doc_id, len(shingle_set), component[doc_id])
        for doc_id, shingle_set in shingle_sets
    )


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple]:
    """Build clusters above and below the similarity threshold, transitive chains and shared passages."""
    rng = random.Random(5)
    texts = [
        apply_random_edits(generate_text(n % 3, 100), rng.randint(1, 3), rng)
        for n in range(120)
    ]
    texts += [make_numbered_text(start, start + 60) for start in range(0, 120, 6)]
    texts += [
        f"{generate_text(n, rng.randint(1, 25))} {generate_text('passage', 60)}"
        for n in range(100, 160)
    ]
    texts += [
        make_numbered_text(*span)
        for span in [(1000, 1034), (1000, 1044), (2000, 2033), (2000, 2043)]
    ]
    texts += [
        "One Two",
        "one\ttwo ",
        "one two three",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force_when_all_some_or_no_buckets_overflow(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(prefixes, "BATCH_BYTES", 10_000)
    docs = documents(spark, rows := make_near_duplicate_rows())
    jobs = (
        partial(near_duplicates, docs, bucket_limit=limit) for limit in (1, 12, 1000)
    )
    for result_df in run_concurrently(spark, *jobs):
        assert row_multiset(result_df) == brute_force_components(rows)


def test_custom_shingle_width_and_threshold(spark):
    rows = make_near_duplicate_rows()[:100]
    similarity = JaccardSimilarity(Fraction(9, 10), width=2)
    assert row_multiset(
        near_duplicates(documents(spark, rows), similarity)
    ) == brute_force_components(rows, 90, 2)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each full-text comparison."""
    counts = []
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(pairs, *args):
        counts.append(pairs.rows)
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    return counts


def test_large_clusters_and_shared_passages_need_few_comparisons_per_document(
    spark, compared
):
    rng = random.Random(1)
    rows = [
        (n, apply_random_edits(generate_text("hot", 150), 1, rng)) for n in range(500)
    ]
    rows += [
        (n, f"{generate_text(n, 40)} {generate_text('passage', 60)}")
        for n in range(500, 1000)
    ]
    rows += [(n, generate_text("copied")) for n in range(1000, 1500)]
    component_sizes = row_multiset(
        near_duplicates(documents(spark, rows)), "component_id"
    )
    assert component_sizes == {0: 500, 1000: 500} | dict.fromkeys(range(500, 1000), 1)
    assert sum(compared) < 3 * len(rows)


def test_finds_sparse_matches_among_template_variants_without_comparing_all_pairs(
    spark, compared
):
    rng = random.Random(3)
    template = generate_text("template", 300)
    texts = [apply_random_edits(template, 8, rng) for _ in range(300)]
    texts += [apply_random_edits(text, 2, rng) for text in texts[:40]]
    rows = list(enumerate(texts))
    assert row_multiset(
        near_duplicates(documents(spark, rows))
    ) == brute_force_components(rows)
    assert sum(compared) < 5 * len(rows)


def test_overlap_upper_bound_holds_and_is_tight_for_wide_bitmaps(spark):
    rows = [*make_near_duplicate_rows()[:40], (40, None), (41, "")]
    docs = documents(spark, rows).withColumn("words", F.explode(F.lit([1, 512])))
    bitmaps_df = compute_parity_bitmaps(docs, JaccardSimilarity())
    pairs_df = bitmaps_df.join(
        bitmaps_df.toDF("other_id", "words", "other_size", "other_bitmap"), "words"
    )
    bound_col = overlap_upper_bound(
        "n_shingles", "bitmap", "other_size", "other_bitmap"
    )
    results = pairs_df.select("doc_id", "other_id", "words", bound_col).collect()
    shingle_sets = [shingles(text) for _, text in rows]
    assert len(results) == 2 * len(rows) ** 2
    for doc_id, other_id, bitmap_words, upper_bound in results:
        slack = upper_bound - len(shingle_sets[doc_id] & shingle_sets[other_id])
        assert slack >= 0 and (bitmap_words == 1 or slack <= 5)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert row_multiset(near_duplicates(odd_docs)) == brute_force_components(
        EDGE_CASE_ROWS
    )
    assert near_duplicates(no_docs).isEmpty()


def test_long_shuffled_path_forms_one_component(spark):
    nodes = random.Random(2).sample(range(200), 200)
    edges = [*pairwise(nodes), (300, 301), (302, 302)]
    edges_df = from_rows(spark, edges, "doc_id long, other_id long")
    expected = dict.fromkeys(range(1, 200), 0) | {301: 300}
    assert dict(connected_components(edges_df).frame.collect()) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbÉ \n\v\x1c ", max_size=40), min_size=1, max_size=5)
)
def test_hashed_set_sizes_match_shingle_counts(texts):
    hashed_sets = JaccardSimilarity().hashed_sets(
        pa.array(["before", *texts], pa.string())[1:]
    )
    assert [len(hashes) for hashes in hashed_sets] == [
        len(shingles(text)) for text in texts
    ]


def test_half_key_collision_rate_matches_theory():
    spans = [
        (start, start + length)
        for start in range(0, 200_000, 100)
        for length in (34, 44)
    ]
    keys = LshBanding().half_keys(
        JaccardSimilarity().hashed_sets(
            pa.array([make_numbered_text(*s) for s in spans])
        )
    )
    collisions = keys[::2] == keys[1::2]
    assert collisions.mean() == pytest.approx(0.75**3, abs=0.01)
    assert collisions.sum(axis=1).var() == pytest.approx(
        48 * 0.75**3 * (1 - 0.75**3), rel=0.15
    )
    assert all(half.any(axis=1).all() for half in np.split(collisions, 2, axis=1))
    assert LshBanding().miss_rate(0.75) < 4e-6
