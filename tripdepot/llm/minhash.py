"""Word shingling, tensored MinHash LSH keys, and exact Jaccard similarity verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripdepot.llm.hashing import mix64
from tripdepot.llm.words import lengths_to_bounds, split_words


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, and a text
    with no words has none.
    """

    threshold: Fraction = Fraction(3, 4)
    width: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and the width must be positive."
            )

    def reached(self, overlap, size, other_size):
        """Return whether sets of these sizes that share ``overlap`` shingles meet the threshold.

        The arguments are integers or integer columns, so there is no rounding error.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (denominator + numerator) >= (size + other_size) * numerator

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def confirm(
        self, pair_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the pairs whose ``text`` and ``other_text`` match on their unhashed shingles."""
        cached_shingles = lru_cache(maxsize=4)(self.shingles)
        for batch in pair_batches:
            match_mask = []
            for text, other_text in zip(batch["text"], batch["other_text"]):
                left = cached_shingles(text.as_py())
                right = cached_shingles(other_text.as_py())
                match_mask.append(
                    bool(left)
                    and self.reached(len(left & right), len(left), len(right))
                )
            yield batch.select(["doc_id", "other_id"]).filter(match_mask)

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        # Zero-pad each text so shingles never span two texts and a short text fills one shingle.
        padded_hashes = np.insert(
            word_hashes, np.repeat(words.bounds[1:], self.width), 0
        )
        window_hashes = np.zeros(len(padded_hashes) - self.width + 1, np.uint64)
        for offset, multiplier in enumerate(
            _generate_odd_multipliers(self.width, seed=0)
        ):
            window_hashes += (
                padded_hashes[offset : offset + len(window_hashes)] * multiplier
            )
        window_hashes = mix64(window_hashes)

        hash_sets = []
        for row, (start, word_count) in enumerate(
            zip(words.bounds, np.diff(words.bounds).tolist())
        ):
            padded_start = start + row * self.width
            hashes = np.sort(
                window_hashes[
                    padded_start : padded_start
                    + max(word_count - self.width + 1, min(word_count, 1))
                ]
            )
            hash_sets.append(
                np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
            )
        return hash_sets


def _generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


@dataclass(frozen=True)
class LshBanding:
    """Tensored LSH with ``halves`` left and ``halves`` right half-keys of ``rows`` minhashes each.

    Each combination of a left and a right half-key is the key of one hash table. The defaults give
    576 tables of six minhashes from 144 minhashes, whereas independent bands would need 3,456.
    """

    halves: int = 24
    rows: int = 3
    seed: int = 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets this similar share no table key (4e-6 at 0.75)."""
        side_miss_rate = (1 - similarity**self.rows) ** self.halves
        return side_miss_rate * (2 - side_miss_rate)

    def half_keys(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of left then right half-keys per set. Empty sets get placeholder keys."""
        bounds = lengths_to_bounds([len(hashes) for hashes in hash_sets])
        is_nonempty = np.diff(bounds) > 0
        values = np.concatenate(hash_sets).astype(np.uint32)
        starts = bounds[:-1][is_nonempty]
        multipliers = _generate_odd_multipliers(
            2 * self.halves * self.rows, self.seed
        ).astype(np.uint32)
        minhashes = np.zeros((len(multipliers), len(hash_sets)), np.uint64)
        permuted = np.empty_like(values)
        for minhash_row, multiplier in zip(minhashes, multipliers):
            minhash_row[is_nonempty] = np.minimum.reduceat(
                np.multiply(values, multiplier, permuted), starts
            )
        keys = _generate_odd_multipliers(2 * self.halves, self.seed + 1)[:, None]
        for minhash_block in minhashes.reshape(
            self.rows, 2 * self.halves, len(hash_sets)
        ):
            keys = mix64(keys + minhash_block)
        return keys.T.astype(np.int64)


def _build_base_columns(
    batch: pa.RecordBatch, hash_sets: list[np.ndarray]
) -> dict[str, pa.Array]:
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": pa.array([len(hashes) for hashes in hash_sets], pa.int64()),
    }


SKETCH_SCHEMA = "doc_id long, n_shingles long, set_digest binary, halves array<long>"
SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, shingles array<long>"


def sketches(
    similarity: JaccardSimilarity,
    banding: LshBanding,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a batch of MinHash sketches (:data:`SKETCH_SCHEMA`) per batch of documents."""
    for batch in batches:
        hash_sets = similarity.hashed_sets(batch["text"])
        keys = banding.half_keys(hash_sets)
        half_keys = pa.ListArray.from_arrays(
            np.arange(len(hash_sets) + 1) * keys.shape[1], keys.ravel()
        )
        digests = [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets]
        yield pa.record_batch(
            {
                **_build_base_columns(batch, hash_sets),
                "set_digest": digests,
                "halves": half_keys,
            }
        )


def shingle_sets(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a batch of hashed shingle sets (:data:`SHINGLE_SET_SCHEMA`) per batch of documents."""
    for batch in batches:
        hash_sets = similarity.hashed_sets(batch["text"])
        bounds = lengths_to_bounds([len(hashes) for hashes in hash_sets])
        shingles = pa.ListArray.from_arrays(
            bounds, np.concatenate(hash_sets).view(np.int64)
        )
        yield pa.record_batch(
            {**_build_base_columns(batch, hash_sets), "shingles": shingles}
        )
