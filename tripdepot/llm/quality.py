"""Quality filtering with cutoffs calibrated to bound the false rejection rate, in pure Spark SQL.

Implements Learn then Test (Angelopoulos et al., 2021). The rules and their cutoff grids are fixed
in advance, so the labelled documents are a true holdout set. For each stratum, rule and cutoff, an
exact binomial test certifies the cutoff if it rejects few enough good documents to rule out a true
rate above the rule's share of the risk. Significance levels are Bonferroni-corrected across strata
and rules. Tests along a rule's grid are nested, so they form a fixed sequence that needs no further
correction.

With the given confidence, all strata simultaneously lose at most a fraction ``risk`` of the good
documents that pass the base checks, whichever certified cutoffs are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdepot.llm.tables import lookup, store
from tripdepot.llm.text_measures import compute_text_metrics

_TEST_KEY = ["stratum", "rule"]


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects documents whose ``measure`` exceeds a cutoff.

    ``measure`` is a SQL expression over the counts from ``compute_text_metrics``. The candidate
    cutoffs are the first ``steps`` multiples of ``step``. The risk budget is split across rules in
    proportion to their ``weight``.
    """

    name: str
    measure: str
    step: float
    steps: int = 50
    weight: float = 1.0

    def level(self) -> Column:
        """Return the smallest multiple of ``step`` at which a text passes, capped at ``steps + 1``.

        A null measure passes every cutoff.
        """
        multiple = F.zeroifnull(F.ceil(F.expr(self.measure) / self.step))
        return F.least(F.greatest(multiple, F.lit(0)), F.lit(self.steps + 1))


DEFAULT_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.02, weight=4),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.02),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.01),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 0.5),
    QualityRule("short_words", "try_divide(n_words, word_chars)", 0.02),
)


class QualityResult(NamedTuple):
    """Per-row metrics and ``kept`` flag (``documents``), and calibration results (``cutoffs``)."""

    documents: DataFrame
    cutoffs: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    risk: float = 0.1,
    confidence: float = 0.95,
    rejection_cost: float = 4.0,
) -> QualityResult:
    """Calibrate ``rules`` on ``labels`` (``doc_id``, and ``quality`` 1 or 0) and apply them.

    Each rule uses the certified cutoff that maximizes the number of bad documents rejected minus
    ``rejection_cost`` times the number of good ones rejected; ties go to the most lenient. A rule
    is disabled in a stratum if no certified cutoff has a positive gain. Without labels, only the
    base checks apply. These always reject null and empty texts.

    A null stratum is treated like any other. Null labels and ids are excluded from calibration.
    Duplicate texts count as one observation, which is good if any of its labels is. Every input row
    appears in the result, including duplicates.
    """
    if not (0 < risk < 1 and 0 < confidence < 1 and rules):
        raise ValueError(
            "Risk and confidence must lie between 0 and 1, and a rule is needed."
        )
    passthrough_cols = (
        "doc_id",
        F.col(stratum).alias("stratum"),
        F.xxhash64("text").alias("text_hash"),
    )
    metrics = store(compute_text_metrics(docs, *passthrough_cols)).frame
    cutoff_stats = store(_evaluate_cutoffs(metrics, labels, rules, risk))
    num_strata = cutoff_stats.rows // sum(rule.steps for rule in rules)
    alpha = (1 - confidence) / max(num_strata * len(rules), 1)

    tests = cutoff_stats.frame.select(*_TEST_KEY, "good", "risk").distinct()
    max_failures = store(compute_max_failures(tests, _TEST_KEY, "good", "risk", alpha))
    gain = F.col("bad_rejected") - rejection_cost * F.col("good_rejected")
    certified = lookup(cutoff_stats.frame, max_failures, _TEST_KEY).filter(
        "good_rejected <= allowed"
    )
    gain_window = Window.partitionBy(_TEST_KEY).orderBy(gain.desc(), F.desc("multiple"))
    ranked = certified.filter(gain > 0).withColumn(
        "choice", F.row_number().over(gain_window)
    )
    cutoffs = store(ranked.filter("choice = 1").drop("choice")).frame

    limits = F.map_from_entries(F.collect_list(F.struct("rule", "multiple"))).alias(
        "limits"
    )
    limits_by_stratum = store(cutoffs.groupBy("stratum").agg(limits))
    violations = F.array([rule.level() > F.col("limits")[rule.name] for rule in rules])
    passes_checks = ~F.col("base_failed") & ~F.array_max(violations).eqNullSafe(True)
    with_limits = lookup(
        metrics, limits_by_stratum, ["stratum"], "left", spread="doc_id"
    )
    return QualityResult(
        with_limits.withColumn("kept", passes_checks).drop("limits", "text_hash"),
        cutoffs,
    )


def _evaluate_cutoffs(
    metrics: DataFrame, labels: DataFrame, rules: Sequence[QualityRule], risk: float
) -> DataFrame:
    """Count the good, rejected good and rejected bad texts per stratum, rule and cutoff."""
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max("quality").cast("long").alias("is_good"))
    labelled_texts = (
        metrics.filter("NOT base_failed")
        .join(valid_labels, "doc_id")
        .groupBy(
            "stratum",
            "text_hash",
            F.array([rule.level() for rule in rules]).alias("levels"),
        )
        .agg(F.max("is_good").alias("is_good"))
    )
    histogram = (
        labelled_texts.select(
            "stratum", "is_good", F.posexplode("levels").alias("number", "level")
        )
        .groupBy("stratum", "number", "level")
        .agg(F.sum("is_good").alias("good"), F.sum(1 - F.col("is_good")).alias("bad"))
    )

    def get_rule_value(values: list) -> Column:
        return F.lit(values)[F.col("number")]

    total_weight = sum(rule.weight for rule in rules)
    multiples = F.explode(
        F.sequence(F.lit(1), get_rule_value([rule.steps for rule in rules]))
    )
    is_rejected = (F.col("level") > F.col("multiple")).cast("long")
    return (
        histogram.withColumn("multiple", multiples)
        .groupBy(
            "stratum",
            get_rule_value([rule.name for rule in rules]).alias("rule"),
            get_rule_value([risk * rule.weight / total_weight for rule in rules]).alias(
                "risk"
            ),
            "multiple",
            (
                F.col("multiple") * get_rule_value([float(rule.step) for rule in rules])
            ).alias("cutoff"),
        )
        .agg(
            F.sum("good").alias("good"),
            F.sum(is_rejected * F.col("good")).alias("good_rejected"),
            F.sum(is_rejected * F.col("bad")).alias("bad_rejected"),
        )
    )


def compute_max_failures(
    tests: DataFrame, keys: Sequence[str], trials_col: str, rate_col: str, alpha: float
) -> DataFrame:
    """Compute ``allowed`` per test: the largest k with P(Binomial(trials, rate) <= k) <= ``alpha``.

    Tests with no such k are omitted. Probabilities are computed from the ratio of consecutive
    binomial terms. Terms more than 12 standard deviations plus 30 from the mean are below double
    precision and are skipped, so the cost grows only with the square root of the number of trials.
    """
    n = F.col(trials_col)
    p = F.col(rate_col)
    k = F.col("failures")
    margin = 12 * F.sqrt(n * p * (1 - p)) + 30
    low = F.greatest(F.floor(n * p - margin), F.lit(0))
    high = F.least(F.ceil(n * p + margin), n)
    test_window = Window.partitionBy(*keys)
    running_window = test_window.orderBy(k)
    log_ratio = F.when(k > low, F.log((n - k + 1) / k * p / (1 - p))).otherwise(0.0)
    terms = (
        tests.withColumn("failures", F.explode(F.sequence(low, high)))
        .withColumn("log_term", F.sum(log_ratio).over(running_window))
        .withColumn(
            "term", F.exp(F.col("log_term") - F.max("log_term").over(test_window))
        )
        .withColumn(
            "p_value",
            F.sum("term").over(running_window) / F.sum("term").over(test_window),
        )
    )
    return (
        terms.filter(F.col("p_value") <= alpha)
        .groupBy(*keys)
        .agg(F.max(k).alias("allowed"))
    )
