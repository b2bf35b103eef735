"""Test text metrics against a Python reference, and the calibrated cutoffs' statistical guarantee."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, takewhile

from pyspark.sql import functions as F

from tests.builders import row_multiset
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    extract_words,
)
from tripdepot.frames import from_rows
from tripdepot.llm.quality import QualityRule, evaluate_quality, compute_max_failures
from tripdepot.llm.text_measures import compute_text_metrics

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOL_RULES = [QualityRule("symbols", "n_symbols", step=1, steps=100)]


def brute_force_metrics(doc_id, text, *_) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * len(repeat_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        base_failed,
    )


def exact_max_failures(trials: int, rate: Fraction, alpha: Fraction) -> int:
    pmf = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(trials + 1)
    )
    return len(list(takewhile(lambda cdf: cdf <= alpha, accumulate(pmf)))) - 1


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "ab", "\n", "\r\n", "#<", "😀", " ", " \n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(250)
    ] + EDGE_CASE_ROWS
    rows += [
        (0, " ".join(map(str, [*range(13), *range(length)]))) for length in (36, 38, 39)
    ]
    metrics_df = compute_text_metrics(documents(spark, rows), "doc_id")
    assert row_multiset(metrics_df, *COUNT_COLUMNS, "base_failed") == Counter(
        brute_force_metrics(*row) for row in rows
    )


def test_binomial_bound_is_exact(spark):
    cases = [(n, rate) for n in (0, 1, 43, 44, 500, 2500) for rate in (0.01, 0.1, 0.5)]
    cases_df = from_rows(spark, cases, "n long, rate double")
    bounds_df = compute_max_failures(cases_df, ["n", "rate"], "n", "rate", 0.01)
    actual = {row[:2]: row.allowed for row in bounds_df.collect()}
    for n, rate in cases:
        assert actual.get((n, rate), -1) == exact_max_failures(
            n, Fraction(str(rate)), Fraction(1, 100)
        )


def test_cutoffs_are_calibrated_per_stratum(spark, without_broadcasts):
    """Good texts have 0 to 99 symbols, or 0 to 9 in 'tidy'. Bad texts favor an overly strict cutoff."""
    good = {"wide": [*range(100)] * 10, "tidy": [*range(10)] * 20, None: [0] * 9}
    bad = {"wide": [n % 100 for n in range(1100)], "tidy": [40] * 30, None: [90] * 30}
    classes = enumerate([bad, good])
    cases = [
        (lang, n, quality)
        for quality, counts in classes
        for lang in counts
        for n in counts[lang]
    ]
    rows = [
        (n, f"{generate_text(n, 60)} {'#' * case[1]}", case[0])
        for n, case in enumerate(cases)
    ]
    labels = [(n, case[2], None) for n, case in enumerate(cases)]
    # Duplicate texts count as one observation, so they must not qualify the null stratum for a cutoff.
    rows += [(-n, generate_text("copied"), None) for n in range(1, 300)]
    labels += [(-n, 1, None) for n in range(1, 300)]
    docs = documents(spark, rows)
    labels = from_rows(spark, labels, LABEL_SCHEMA)
    result = evaluate_quality(docs, labels, rules=SYMBOL_RULES, rejection_cost=1)

    max_failures = exact_max_failures(1000, Fraction(1, 10), Fraction(5, 100) / 3)
    cutoffs = {"wide": 99 - max_failures // 10, "tidy": 39}
    assert dict(result.cutoffs.select("stratum", "cutoff").collect()) == cutoffs
    rejected_ids = {
        n for n, case in enumerate(cases) if case[1] > cutoffs.get(case[0], math.inf)
    }
    assert (
        set(row_multiset(result.documents.where("NOT kept"), "doc_id")) == rejected_ids
    )


def test_risk_bound_holds_on_held_out_labels(spark, data_dirs):
    data_dir = data_dirs["sf0.1"]
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    is_held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    evaluated_df = evaluate_quality(docs, labels.where(~is_held_out)).documents.where(
        "NOT base_failed"
    )
    held_out_pdf = (
        evaluated_df.join(labels.where(is_held_out), "doc_id").toArrow().to_pandas()
    )
    good, bad = (held_out_pdf[held_out_pdf.quality == quality] for quality in (1, 0))
    assert good.groupby("stratum").kept.mean().min() >= 0.9
    assert bad.kept.mean() < 0.1


def test_only_base_checks_apply_without_usable_labels(spark, odd_docs, no_docs):
    labels = from_rows(
        spark,
        [(7, None, 0), (None, 0, 0), (9, 0, 0), (9, 1, 0), (99, 1, 0)],
        LABEL_SCHEMA,
    )
    evaluated_df = evaluate_quality(odd_docs, labels).documents
    expected = Counter(
        (row[0], not brute_force_metrics(*row)[-1]) for row in EDGE_CASE_ROWS
    )
    assert row_multiset(evaluated_df, "doc_id", "kept") == expected
    assert evaluate_quality(no_docs, labels.limit(0)).documents.isEmpty()
