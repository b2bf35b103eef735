"""Test tokenization against the reference tokenizer, and best-fit packing against a linear search."""

import math
import os
import random
from collections import Counter
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS
from tripdepot.errors import SPARK_ERRORS
from tripdepot.frames import from_rows
from tripdepot.llm import recipe, tokens
from tripdepot.llm.packing import OpenBins, assemble_sequences, pack_pieces
from tripdepot.llm.tokens import CachingEncoder, tokenize_to_pieces


def tokenizer_path(name: str = recipe.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(lengths, max_open_bins):
    bins, fill_levels = OpenBins(20, max_open_bins), []
    for length in lengths:
        best_fill = max(
            (fill for fill in fill_levels if fill + length <= 20), default=0
        )
        if best_fill or len(fill_levels) == max_open_bins:
            fill_levels.remove(best_fill or max(fill_levels))
        fill_levels += [best_fill + length] if best_fill + length < 20 else []
        assert bins.place(length)[1] == best_fill
        assert bins.open == len(fill_levels) <= max_open_bins


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 5000)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = CachingEncoder(Path(tokenizer_path(name)).read_text())
    fragments = [*"aB1.,' \t\n\v\x1c\x85 ́ İΣ😀\x00", "'s", "the", " ", "<|endoftext|>"]
    for _ in range(20):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(30)),
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_sequences_contain_every_token_of_edge_case_rows_exactly_once(odd_docs):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, piece) for piece in batched(ids, 512))
    actual = Counter()
    packed_df = pack_pieces(
        tokenize_to_pieces(odd_docs, tokenizer_path(), 1, 512), 512, lane_pieces=300
    )
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= 512 and sequence.offsets[0] == 0
        pieces = (
            tuple(piece.tolist()) for piece in np.split(ids, sequence.offsets[1:])
        )
        actual.update(zip(sequence.doc_ids, pieces))
    assert actual == expected


def test_packing_is_near_optimal_and_independent_of_row_order(spark):
    rng = random.Random(1)
    lengths = [min(4096, 1 + int(rng.lognormvariate(6.5, 1))) for _ in range(12_000)]
    lengths[::3] = [700] * 4000
    pieces_df = from_rows(spark, enumerate(lengths), "row long, length long")
    packed_df = pack_pieces(pieces_df, 4096, lane_pieces=4000)
    assert len(row_multiset(packed_df, "sequence_id")) <= 1.01 * math.ceil(
        sum(lengths) / 4096
    )
    assert row_multiset(packed_df) == row_multiset(
        pack_pieces(pieces_df.repartition(5), 4096, lane_pieces=4000)
    )


def test_duplicate_rows_are_distributed_across_lanes(spark):
    packed_df = pack_pieces(
        spark.range(8000).selectExpr("10L AS length"), 100, lane_pieces=1000
    )
    lane_counts = row_multiset(
        packed_df.selectExpr("shiftright(sequence_id, 32) AS lane"), "lane"
    )
    assert lane_counts.total() == 8000 and max(lane_counts.values()) < 1200
    assert max(row_multiset(packed_df, "sequence_id", "offset").values()) == 1


def test_accepts_empty_input_and_rejects_oversized_piece(spark, no_docs):
    assert recipe.build_packing_manifest(no_docs).isEmpty()
    with pytest.raises(SPARK_ERRORS, match="from 1 to 10 tokens"):
        pack_pieces(from_rows(spark, [[11]], "length long"), 10).collect()
