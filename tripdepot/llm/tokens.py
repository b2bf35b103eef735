"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripdepot.llm.words import lengths_to_bounds, split_words
from tripdepot.llm.workers import map_chunks

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_DTYPE = np.dtype("<u4")
CACHE_BYTES = 96 << 20
_CHUNK_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_WHITESPACE_PROBE = " It's  one,\ttwo\r\n3 \v\f(café) "


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when doing so gives the same output.

    Caching applies if the tokenizer splits on whitespace and discards it. Other tokenizers fall
    back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = chain.from_iterable(map(self._ids, _WHITESPACE_PROBE.split()))
        self._by_word = self._ids(_WHITESPACE_PROBE) == list(per_word_ids)
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: pa.Array) -> None:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_DTYPE))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        id_lists = pa.ListArray.from_arrays(
            lengths_to_bounds(np.concatenate(lengths)), np.concatenate(ids)
        )
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = pa.concat_arrays([self._word_ids, id_lists])

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > CACHE_BYTES:
            self._forget()
        # Build the hash table on the chunk's vocabulary, which is much smaller than the cache.
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        if (is_miss := cache_indices < 0).any():
            cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
            self._learn(vocabulary.filter(is_miss))
        return self._word_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, treating null as empty."""
        if not self._by_word:
            yield from (
                np.array(self._ids(text.as_py() or ""), TOKEN_DTYPE) for text in texts
            )
            return
        words = split_words(texts)
        id_lists = self._look_up(words.vocabulary.cast(pa.string())).take(words.codes)
        end_offsets = id_lists.offsets.to_numpy()[words.bounds[1:-1]]
        yield from np.split(id_lists.values.to_numpy(), end_offsets)


# Spark reuses its Python workers, so the word cache persists across tasks.
_get_encoder = lru_cache(maxsize=1)(CachingEncoder)


def _tokenize_batches(
    tokenizer_json: str,
    eos_token_id: int,
    max_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = _get_encoder(tokenizer_json)
    eos_bytes = np.array([eos_token_id], TOKEN_DTYPE).tobytes()
    max_piece_bytes = max_length * TOKEN_DTYPE.itemsize
    for batch in batches:
        row_indices, piece_indices, pieces = [], [], []
        for row_index, ids in enumerate(encoder.encode(batch["text"])):
            token_bytes = ids.tobytes() + eos_bytes
            for piece_index, start in enumerate(
                range(0, len(token_bytes), max_piece_bytes)
            ):
                row_indices.append(row_index)
                piece_indices.append(piece_index)
                pieces.append(token_bytes[start : start + max_piece_bytes])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": pa.array(piece_indices, pa.int32()),
                "start": np.array(piece_indices, np.int64) * max_length,
                "length": [len(piece) // TOKEN_DTYPE.itemsize for piece in pieces],
                "ids": pieces,
            }
        )
        pa.default_memory_pool().release_unused()


def tokenize_to_pieces(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into pieces of up to ``max_length`` ids.

    The output follows :data:`PIECE_SCHEMA`. ``ids`` holds little-endian unsigned 32-bit integers,
    and ``start`` is the piece's token offset within the document. The tokenizer's JSON file is read
    on the driver and shipped with the tasks. A null or empty text produces one piece containing
    only the EOS token. Every row is encoded, regardless of its ``doc_id``.
    """
    if max_length < 1:
        raise ValueError("A piece must hold at least one token.")
    encode = partial(
        _tokenize_batches,
        Path(tokenizer_path).read_text("utf-8"),
        eos_token_id,
        max_length,
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_chunks(texts, encode, PIECE_SCHEMA, _CHUNK_BYTES)
