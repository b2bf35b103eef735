"""Sparse unit vectors of hashed character n-grams, and spherical k-means clustering over them."""

import sys
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripdepot.llm.words import lengths_to_bounds

FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
# The row index and feature index are packed into 32 bits, which limits the texts per batch.
MAX_TEXTS = 1 << (32 - FEATURE_BITS)
_BLOCK = 1 << 20
# 2**32 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseVectors(NamedTuple):
    """A sparse matrix in CSR format: row ``i`` holds entries ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per feature."""
        product = np.zeros((len(self.bounds) - 1, matrix.shape[1]))
        for row, (start, stop) in enumerate(pairwise(self.bounds.tolist())):
            product[row] = self.values[start:stop] @ matrix.take(
                self.features[start:stop], axis=0
            )
        return product


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        table[ord(letter)] = ord(letter.lower()[0])
    return table


def _compute_ngram_keys(code_points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return packed (row, feature) keys for the unigram, bigram and trigram at each letter.

    The bigram includes the preceding character, and the trigram includes both neighbours.
    """
    letters = _build_lowercase_table().take(code_points)
    # Hash in place, since allocating an array for every step costs more than the arithmetic.
    keys = np.empty((3, len(rows)), np.uint32)
    unigram, bigram, trigram = keys
    np.multiply(letters[1:-1], _GOLDEN_RATIO_MULTIPLIER, out=unigram)
    for shorter, neighbour, longer in (
        (unigram, letters[:-2], bigram),
        (bigram, letters[2:], trigram),
    ):
        np.right_shift(shorter, 15, out=longer)
        longer ^= shorter
        longer ^= neighbour
        longer *= _GOLDEN_RATIO_MULTIPLIER
    keys >>= 32 - FEATURE_BITS
    # Set all bits for non-letters so that their keys sort last.
    keys |= rows | -(letters[1:-1] == 0).astype(np.uint32)
    return keys.ravel()


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts. Unlike ``np.unique``, sorts ``keys`` in place."""
    keys.sort()
    run_ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]), len(keys) - 1)
    return keys.take(run_ends), np.diff(run_ends, prepend=-1)


def count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count the hashed n-grams of one to three letters in each text, including word boundaries."""
    if len(texts) >= MAX_TEXTS:
        raise ValueError(f"Count fewer than {MAX_TEXTS} texts at a time.")
    strings = texts.fill_null("").to_numpy(zero_copy_only=False)
    code_points = np.frombuffer(
        " ".join(["", *strings, " "]).encode("utf-32-le"), np.uint32
    )
    row_prefixes = np.arange(len(strings) + 1, dtype=np.uint32) << FEATURE_BITS
    rows = np.repeat(row_prefixes[:-1], [len(text) + 1 for text in strings])
    blocks = [
        _count_keys(
            _compute_ngram_keys(
                code_points[start : start + _BLOCK + 2], rows[start : start + _BLOCK]
            )
        )
        for start in range(0, len(rows), _BLOCK)
    ]
    keys, counts = map(np.concatenate, zip(*blocks))
    if len(blocks) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    bounds = np.searchsorted(keys, row_prefixes)
    features = (keys[: bounds[-1]] & (NUM_FEATURES - 1)).astype(np.int32)
    return SparseVectors(features, counts[: bounds[-1]].astype(np.float32), bounds)


def tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalized TF-IDF vectors, using sublinear (logarithmic) term frequency."""
    weights = (1 + np.log(counts.values)) * idf[counts.features]
    rows = counts.rows()
    norms = np.sqrt(np.bincount(rows, weights**2))
    return counts._replace(values=(weights / norms[rows]).astype(np.float32))


def vectors_from_lists(features: pa.ListArray, values: pa.ListArray) -> SparseVectors:
    bounds = lengths_to_bounds(features.value_lengths().to_numpy())
    return SparseVectors(
        features.flatten().to_numpy(), values.flatten().to_numpy(), bounds
    )


def fit_spherical_kmeans(
    vectors: SparseVectors, count: int, min_members: int, steps: int = 10
) -> np.ndarray:
    """Fit up to ``count`` unit-length centroids and return them as matrix columns.

    Each centroid is the normalized mean of at least ``min_members`` rows. If there are too few rows
    for that, they all form a single cluster.
    """
    num_rows = len(vectors.bounds) - 1
    rows = vectors.rows()
    assignments = np.arange(num_rows) % max(1, min(count, num_rows // min_members))
    for _ in range(steps):
        cluster_sizes = np.bincount(assignments)
        flat_indices = (
            vectors.features.astype(np.int64) * len(cluster_sizes) + assignments[rows]
        )
        sums = np.bincount(
            flat_indices, vectors.values, NUM_FEATURES * len(cluster_sizes)
        ).reshape(NUM_FEATURES, -1)
        sums = sums[:, cluster_sizes >= min(min_members, cluster_sizes.max())]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        assignments = vectors.times(centroids).argmax(axis=1)
    return centroids
