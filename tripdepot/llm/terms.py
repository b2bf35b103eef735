"""Extract word and stem features for text classification."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripdepot.llm.words import TokenizedTexts, split_words

STEM_LENGTHS = (4, 6)
# Term frequency thresholds. A term emits one binary feature per threshold it reaches in a text.
COUNT_LEVELS = (1, 2, 4)
# Non-ASCII punctuation to trim from both ends of a word.
_PUNCTUATION = "¡«»¿–—‘’‚“”„…‹›"
_LETTERS_ONLY_TABLE = bytes(
    n if n > 127 or chr(n).isalpha() else ord(" ") for n in range(256)
)


class FeatureHits(NamedTuple):
    """Distinct (row index, feature id) pairs: a sparse binary feature matrix in COO format."""

    rows: np.ndarray
    features: np.ndarray


def _split_letter_words(texts: pa.Array) -> TokenizedTexts:
    lowercased = pc.utf8_lower(texts.fill_null(""))
    validity, offsets, data = lowercased.buffers()
    letters_only = pa.py_buffer(data.to_pybytes().translate(_LETTERS_ONLY_TABLE))
    words = split_words(
        pa.Array.from_buffers(
            lowercased.type, len(lowercased), [validity, offsets, letters_only]
        )
    )
    return words._replace(
        vocabulary=pc.utf8_trim(words.vocabulary, _PUNCTUATION).cast(pa.string())
    )


def _expand_with_stems(vocabulary: pa.Array) -> pa.Array:
    """Append the ``*``-suffixed stems of each length to the vocabulary, null for shorter words."""
    lengths = pc.utf8_length(vocabulary)
    arrays = [vocabulary]
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(vocabulary, length, 1 << 31, "*")
        arrays.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return pa.concat_arrays(arrays)


def _compute_feature_hits(words: TokenizedTexts, term_ids: pa.Array) -> FeatureHits:
    """Compute each text's features, with ids encoded as ``term_id * len(COUNT_LEVELS) + level``."""
    keys = []
    for ids in np.split(term_ids.fill_null(-1).to_numpy(), 1 + len(STEM_LENGTHS)):
        positions = np.flatnonzero((ids >= 0)[words.codes])
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        keys.append((rows << 32) + ids[words.codes[positions]])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    key_indices, levels = np.nonzero(counts[:, None] >= COUNT_LEVELS)
    rows, terms = np.divmod(keys[key_indices], 1 << 32)
    return FeatureHits(rows, terms * len(COUNT_LEVELS) + levels)


def extract_all_features(texts: pa.Array) -> tuple[pa.Array, FeatureHits]:
    """Return the term vocabulary of ``texts`` and each text's features, indexed against it."""
    words = _split_letter_words(texts)
    terms = _expand_with_stems(words.vocabulary).dictionary_encode()
    return terms.dictionary, _compute_feature_hits(words, terms.indices)


def extract_known_features(texts: pa.Array, terms: pa.Array) -> FeatureHits:
    """Return each text's features, restricted to the vocabulary ``terms``."""
    words = _split_letter_words(texts)
    return _compute_feature_hits(
        words, pc.index_in(_expand_with_stems(words.vocabulary), terms)
    )
