"""Word tokenization on ASCII whitespace (space, and tab through carriage return)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def words_column(text: Column) -> Column:
    """Tokenize ``text`` into an array column of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize and dictionary-encode texts in a task, so later steps run once per distinct word."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)
