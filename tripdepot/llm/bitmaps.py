"""Bitmap filter giving a guaranteed upper bound on shingle set overlap (Sandes et al., 2017).

Each shingle toggles one bit of its document's bitmap. Shared shingles cancel out when two bitmaps
are XORed, so each differing bit implies a shingle that occurs in only one of the documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdepot.llm.minhash import JaccardSimilarity
from tripdepot.llm.workers import map_chunks

_WORD_BITS = 64
_BITS_PER_SHINGLE = 4


def bitmap_word_count(set_size: Column) -> Column:
    """Return the bitmap length in 64-bit words, as a power of two so similar sizes share it."""
    exponent = F.greatest(
        F.ceil(F.log2(set_size * _BITS_PER_SHINGLE / _WORD_BITS)), F.lit(0)
    )
    return F.pow(F.lit(2), exponent).cast("int")


def compute_parity_bitmaps(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute ``n_shingles`` and ``bitmap`` for each row of ``doc_id``, ``text`` and ``words``."""
    schema = "doc_id long, words int, n_shingles long, bitmap array<long>"
    return map_chunks(docs, partial(_compute_bitmap_batches, similarity), schema)


def overlap_upper_bound(
    size_col: str, bitmap_col: str, other_size_col: str, other_bitmap_col: str
) -> Column:
    """Return an upper bound on the overlap of two shingle sets, given equal-length bitmaps."""
    xor_words = F.zip_with(
        bitmap_col, other_bitmap_col, lambda left, right: left.bitwiseXOR(right)
    )
    hamming_distance = F.aggregate(
        xor_words, F.lit(0), lambda acc, word: acc + F.bit_count(word)
    )
    return F.shiftright(F.col(size_col) + F.col(other_size_col) - hamming_distance, 1)


def _build_parity_bitmap(shingles: np.ndarray, words: int) -> np.ndarray:
    num_bits = words * _WORD_BITS
    toggle_counts = np.bincount(
        (shingles % num_bits).astype(np.int64), minlength=num_bits
    )
    return np.packbits(toggle_counts & 1).view(np.int64)


def _compute_bitmap_batches(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hash_sets = similarity.hashed_sets(batch["text"])
        bitmaps = list(map(_build_parity_bitmap, hash_sets, batch["words"].to_pylist()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "words": batch["words"],
                "n_shingles": pa.array(map(len, hash_sets), pa.int64()),
                "bitmap": pa.array(bitmaps, pa.list_(pa.int64())),
            }
        )
