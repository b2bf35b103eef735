"""Counterfactual sentence pairs that swap identity terms, and a penalty on their logit gap."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripdepot.llm.terms import COUNT_LEVELS, extract_known_features
from tripdepot.llm.workers import map_chunks

# Neutral identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    ("male", "female", "transgender", "nonbinary"),
    ("man", "woman"),
    ("men", "women"),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indigenous",
    ),
    ("american", "mexican", "chinese", "indian", "nigerian", "turkish"),
    ("immigrants", "refugees", "citizens"),
    ("blind", "deaf", "disabled", "autistic"),
    ("young", "elderly"),
)

# Split very long sentences into chunks, because each substitution copies the sentence.
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]{1,1000}\w{0,100}")
_PAIRS_PER_BATCH = 256
_PAIR_COUNT_KEY = (-1, -1)


def _build_alternation(terms: Sequence[str]) -> str:
    return "|".join(map(re.escape, terms))


def generate_counterfactual_pairs(
    text: str, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield ``(sentence, counterfactual)`` for each swap of an identity term within its group."""
    substitutes = {term: set(group) - {term} for group in groups for term in group}
    pattern = re.compile(rf"\b(?:{_build_alternation(list(substitutes))})\b")
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        for term in sorted(set(pattern.findall(sentence)) & substitutes.keys()):
            parts = re.split(rf"\b{re.escape(term)}\b", sentence)
            yield from (
                (sentence, substitute.join(parts))
                for substitute in sorted(substitutes[term])
            )


def _sum_delta_outer_products(
    terms: pa.Array, groups: Sequence[Sequence[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of the counterfactual feature deltas within one task."""
    sums = Counter()
    identity_pattern = _build_alternation([term for group in groups for term in group])
    for batch in batches:
        texts = batch["text"].filter(
            pc.match_substring_regex(batch["text"], f"(?i){identity_pattern}")
        )
        pairs = (
            pair
            for text in texts
            for pair in generate_counterfactual_pairs(text.as_py(), groups)
        )
        for pair_batch in batched(pairs, _PAIRS_PER_BATCH):
            deltas = [Counter() for _ in pair_batch]
            for sign, sentences in zip((1, -1), zip(*pair_batch)):
                for row, feature in zip(
                    *extract_known_features(pa.array(sentences), terms)
                ):
                    deltas[row][int(feature)] += sign
            for delta in deltas:
                for first, second in product(
                    [key for key in delta if delta[key]], repeat=2
                ):
                    sums[first, second] += delta[first] * delta[second]
            sums[_PAIR_COUNT_KEY] += len(pair_batch)
    if sums:
        first_indices, second_indices = zip(*sums)
        yield pa.record_batch(
            {
                "first": first_indices,
                "second": second_indices,
                "total": list(sums.values()),
            }
        )


def compute_counterfactual_penalty(
    labelled_df: DataFrame, terms: pa.Array, groups: Sequence[Sequence[str]]
) -> list[dict[int, float]]:
    """Return the sparse rows of G, where ``w^T G w`` is the mean squared logit change per swap.

    Only identity term features change, so their count bounds the data collected to the driver.
    """
    penalty_rows = [{} for _ in range(len(terms) * len(COUNT_LEVELS))]
    sum_products = partial(_sum_delta_outer_products, terms, groups)
    partial_sums = map_chunks(
        labelled_df.select("text"), sum_products, "first long, second long, total long"
    )
    totals = partial_sums.groupBy("first", "second").sum("total").collect()
    sums = {(first, second): total for first, second, total in sorted(totals)}
    pair_count = sums.pop(_PAIR_COUNT_KEY, 0)
    for (first, second), total in sums.items():
        penalty_rows[first][second] = total / pair_count
    return penalty_rows
