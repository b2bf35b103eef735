"""Test that k-d tree shards cover all rows, are balanced in bytes, and are clustered by metadata."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tripdepot.llm.sharding import ShardPlan


def collect_shards(plan: ShardPlan, rows) -> dict[int, list]:
    """Return each shard's rows in slot order, asserting that all rows are assigned contiguous slots."""
    assignments = sorted(plan.placement().collect(), key=lambda row: row.slot)
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded
    )
    shards = defaultdict(list)
    for row in assignments:
        assert row.slot == len(shards[row.shard]) and 0 <= row.shard < plan.shard_count
        shards[row.shard].append(row)
    return shards


def test_shards_stay_balanced_when_a_third_of_rows_are_duplicates(spark):
    rows = [(n, "the same text", "aa", "hot") for n in range(600)]
    rows += [
        (n, generate_text(n, n % 5), "bb", f"source {n % 7}") for n in range(600, 1800)
    ]
    plan = ShardPlan(documents(spark, rows), ["source", "n_chars"], shard_count=7)
    sizes = [
        [row.size for row in shard] for shard in collect_shards(plan, rows).values()
    ]
    mean_shard_size = sum(map(sum, sizes)) / 7
    max_row_size = max(map(max, sizes))
    assert len(sizes) == 7 and all(
        abs(sum(shard) - mean_shard_size) <= max_row_size for shard in sizes
    )


def test_shards_meet_target_size_and_are_written_clustered_by_metadata(spark, tmp_path):
    rows = [(n, "x" * 84, f"lang {n % 2}", f"source {n // 2 % 2}") for n in range(400)]
    plan = ShardPlan(
        documents(spark, rows), ["lang", "source", "n_chars"], target_bytes=10_000
    )
    shards = collect_shards(plan, rows)
    assert sorted(
        list({row.doc_id % 4 for row in shard}) for shard in shards.values()
    ) == [[group] for group in range(4)]
    plan.write(str(tmp_path / "shards"))
    for shard_id, shard in shards.items():
        written = pyarrow.parquet.read_table(tmp_path / "shards" / f"shard_={shard_id}")
        assert written["doc_id"].to_pylist() == [row.doc_id for row in shard]
        assert set(written["shard"].to_pylist()) == {"mine"}


def test_assigns_edge_case_rows_with_non_finite_metadata(odd_docs):
    non_finite_col = F.when(F.col("doc_id") < 3, math.nan).when(
        F.col("doc_id") < 6, math.inf
    )
    collect_shards(
        ShardPlan(odd_docs, ["source", "doc_id", non_finite_col], shard_count=4),
        EDGE_CASE_ROWS,
    )


def test_accepts_empty_input_and_rejects_invalid_shard_count(no_docs):
    assert ShardPlan(no_docs, ["source"], shard_count=3).placement().isEmpty()
    assert ShardPlan(no_docs, ["source"]).shard_count == 1
    with pytest.raises(ValueError, match="positive"):
        ShardPlan(no_docs, ["source"], shard_count=0)
