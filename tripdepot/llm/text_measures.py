"""Per-row text quality metrics, computed with Spark SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdepot.llm.words import WORD_PATTERN, text_or_empty, words_column

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_POSITION_BITS = 32


def _filter_duplicate_keys(sorted_col: str, key: Callable[[Column], Column]) -> Column:
    """Keep the entries of a sorted array column whose key occurs more than once."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = F.get(sorted_col, index - 1)
        next_entry = F.get(sorted_col, index + 1)
        return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

    return F.filter(sorted_col, is_duplicate)


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Replace the ``words`` array with the number of words covered by repeated n-grams.

    N-grams are first sorted as longs, with a hash in the high bits and the position in the low
    bits. Only those that share a hash are then compared as strings, which is exact and several
    times faster than sorting all n-grams as strings.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [
            F.get("words", position + offset) for offset in range(REPEAT_NGRAM_SIZE)
        ]

    def pack_ngram_hash(_: Column, position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(position)), _POSITION_BITS).bitwiseOR(
            position
        )

    def resolve_ngram(entry: Column) -> Column:
        position = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(position)).alias("window"),
            position.alias("place"),
        )

    ngram_starts = F.slice(
        "words", 1, F.greatest(F.size("words") - REPEAT_NGRAM_SIZE + 1, F.lit(0))
    )
    candidates = _filter_duplicate_keys(
        "hashes", lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    duplicates = _filter_duplicate_keys("suspects", lambda entry: entry["window"])
    covered_positions = F.transform(
        duplicates["place"],
        lambda start: F.sequence(start, start + REPEAT_NGRAM_SIZE - 1),
    )
    return (
        df.withColumn(
            "hashes", F.sort_array(F.transform(ngram_starts, pack_ngram_hash))
        )
        .withColumn("suspects", F.sort_array(F.transform(candidates, resolve_ngram)))
        .withColumn(
            "n_repeat_words",
            F.size(F.array_distinct(F.flatten(covered_positions))).cast("long"),
        )
        .drop("words", "hashes", "suspects")
    )


def compute_text_metrics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and quality metrics for each full text, treating null as empty.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: number of symbol characters.
    - ``n_lines``: number of lines that contain a word.
    - ``n_dup_lines``: number of those lines that duplicate an earlier one.
    - ``n_repeat_words``: number of words covered by trigrams that occur more than once.
    - ``base_failed``: whether the text is too short or repetitive for any use.
    """
    text = text_or_empty()
    tokenized_df = docs.select(
        *passthrough_cols,
        words_column(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    metrics_df = tokenized_df.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return _with_repeat_word_count(metrics_df.drop("lines")).withColumn(
        "base_failed", failed
    )
