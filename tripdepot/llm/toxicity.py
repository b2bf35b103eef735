"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions an identity group, so a naive classifier learns that the identity term
itself is toxic. To counter this, each labelled sentence with an identity term is paired with
counterfactuals that mention other groups, and the loss penalizes their squared logit difference.

The model is a logistic regression on words and stems. Weights are constrained to be non-negative,
so non-toxic text around an insult cannot dilute the score, regardless of document length. Insults
tend to co-occur, and regularizing towards zero would assign weight to only a few of them. Each
weight is instead regularized towards a prior that grows with the feature's likelihood-ratio
statistic, so texts that contain only the weaker features are also detected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdepot.llm.counterfactuals import IDENTITY_TERMS, compute_counterfactual_penalty
from tripdepot.llm.logistic import fit_logistic, sigmoid
from tripdepot.llm.sampling import sample_per_label
from tripdepot.llm.tables import store
from tripdepot.llm.terms import (
    COUNT_LEVELS,
    extract_all_features,
    extract_known_features,
)
from tripdepot.llm.words import text_or_empty
from tripdepot.llm.workers import map_chunks, text_function

# Critical value of the likelihood-ratio (G-test) statistic at p = 0.005.
MIN_EVIDENCE = 7.9
# Upper limit of a feature's prior weight, approached as its G statistic grows.
_FULL_PRIOR = 1.5
_LASSO, _RIDGE = 0.05, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. ``weights`` has one entry per term and count level."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        fairness: float = 1.0,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        sample_per_class: int = 8000,
        max_features: int = 2048,
    ) -> Self:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        Up to ``sample_per_class`` distinct full texts are sampled per class and reweighted to the
        original class proportions. Terms are counted in Spark, and each text is collected to the
        driver only as a bitmap of the top ``max_features`` features. ``fairness`` is the weight of
        the mean squared logit difference between counterfactual pairs, relative to mean log loss.

        Null labels and ids are ignored, and an id with both labels is treated as toxic. If only one
        class is present, the model always predicts that class; with no labels, it always predicts
        non-toxic.
        """
        sample_df, class_counts = _build_training_sample(docs, labels, sample_per_class)
        sample_counts = dict(sample_df.groupBy("label").count().collect())
        if len(sample_counts) < 2:
            return cls(
                pa.array([], pa.string()),
                np.zeros(0),
                np.inf if 1 in sample_counts else -np.inf,
            )
        terms, g_stats = _select_top_features(sample_df, sample_counts, max_features)
        features = list(g_stats)
        schema = "label int, place int, bits binary"
        bitmaps = map_chunks(
            sample_df, partial(_encode_feature_bitmaps, terms, features), schema
        )
        bitmaps = bitmaps.toArrow().sort_by(
            [("label", "ascending"), ("place", "ascending")]
        )
        bits = np.frombuffer(b"".join(bitmaps["bits"].to_numpy()), np.uint8).reshape(
            len(bitmaps), -1
        )
        rows_by_feature = {
            feature: np.flatnonzero(bits[:, index // 8] & (128 >> index % 8)).astype(
                np.int32
            )
            for index, feature in enumerate(features)
        }

        targets = bitmaps["label"].to_numpy()
        sample_weights = np.array(
            [class_counts[label] / sample_counts[label] for label in (0, 1)]
        )[targets]
        penalty_scale = 2 * fairness * len(targets)
        quadratic_penalty = [
            {feature: penalty_scale * value for feature, value in row.items()}
            for row in compute_counterfactual_penalty(sample_df, terms, identity_terms)
        ]
        sample_weights /= sample_weights.mean()
        prior = {
            feature: _FULL_PRIOR * (1 - MIN_EVIDENCE / g_stat)
            for feature, g_stat in g_stats.items()
        }
        weights, bias = fit_logistic(
            rows_by_feature,
            targets,
            sample_weights,
            quadratic_penalty,
            prior,
            _LASSO,
            _RIDGE,
        )
        return cls(terms, weights, bias)

    def score(self, text: Column | str) -> Column:
        """Return the probability that each full text is toxic. Null and empty texts score lowest."""
        return text_function(text, self._score_all, "double")

    def _score_all(self, texts: pa.Array) -> pa.Array:
        hits = extract_known_features(texts, self.terms)
        weight_sums = np.bincount(hits.rows, self.weights[hits.features], len(texts))
        return pa.array(sigmoid(self.bias + weight_sums))


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return a materialized sample of labelled texts and the labelled document count per class."""
    labelled_df = labels.filter(F.col("toxic").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    labelled_df = store(
        labelled_df.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    ).frame
    class_counts = dict(labelled_df.groupBy("label").count().collect())
    # The sample has at most 2 * limit rows, so broadcast it to avoid shuffling the texts.
    sampled_ids = F.broadcast(
        sample_per_label(labelled_df, "doc_id", class_counts, limit)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_ids, "doc_id"
    )
    deduped_by_id = texts.groupBy("label", "place").agg(F.max("text").alias("text"))
    deduped_by_text = deduped_by_id.groupBy("label", "text").agg(
        F.min("place").alias("place")
    )
    return store(deduped_by_text).frame, class_counts


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, hits = extract_all_features(batch["text"])
        doc_counts = np.bincount(hits.features)
        toxic_counts = np.bincount(
            hits.features, batch["label"].to_numpy()[hits.rows]
        ).astype(np.int64)
        features = np.flatnonzero(doc_counts)
        term_ids, levels = np.divmod(features, len(COUNT_LEVELS))
        columns = [
            terms.take(term_ids),
            levels,
            toxic_counts[features],
            doc_counts[features] - toxic_counts[features],
        ]
        yield pa.record_batch(columns, ["term", "level", "toxic", "harmless"])


def _log_likelihood(toxic: Column, non_toxic: Column) -> Column:
    """Return the Bernoulli log-likelihood of the counts at their maximum-likelihood rate."""
    summands = (
        count * F.log(F.try_divide(count, toxic + non_toxic))
        for count in (toxic, non_toxic)
    )
    return sum(map(F.zeroifnull, summands))


def _select_top_features(
    sample_df: DataFrame, sample_counts: dict[int, int], limit: int
) -> tuple[pa.Array, dict[int, float]]:
    """Select the features most strongly associated with the toxic class, using a G-test.

    Returns their term vocabulary and a mapping from feature id to G statistic, highest first.
    """
    schema = "term string, level long, toxic long, harmless long"
    counts_df = map_chunks(sample_df, _count_features, schema)
    toxic = F.sum("toxic")
    non_toxic = F.sum("harmless")
    g_stat = 2 * (
        _log_likelihood(toxic, non_toxic)
        + _log_likelihood(sample_counts[1] - toxic, sample_counts[0] - non_toxic)
        - _log_likelihood(F.lit(sample_counts[1]), F.lit(sample_counts[0]))
    )
    toxic_g_stat = F.when(
        toxic * sample_counts[0] > non_toxic * sample_counts[1], g_stat
    ).alias("evidence")
    significant_df = (
        counts_df.groupBy("term", "level")
        .agg(toxic_g_stat)
        .filter(F.col("evidence") >= MIN_EVIDENCE)
    )
    top_rows = (
        significant_df.orderBy(F.desc("evidence"), "term", "level")
        .limit(limit)
        .collect()
    )
    term_ids = {
        term: term_id
        for term_id, term in enumerate(sorted({row.term for row in top_rows}))
    }
    g_stats = {
        term_ids[row.term] * len(COUNT_LEVELS) + row.level: row.evidence
        for row in top_rows
    }
    return pa.array(list(term_ids), pa.string()), g_stats


def _encode_feature_bitmaps(
    terms: pa.Array, features: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as a bitmap with one bit per entry of ``features``."""
    for batch in batches:
        feature_matrix = np.zeros((len(batch), len(terms) * len(COUNT_LEVELS)), bool)
        feature_matrix[extract_known_features(batch["text"], terms)] = True
        bitmaps = [
            row.tobytes() for row in np.packbits(feature_matrix[:, features], axis=1)
        ]
        yield pa.record_batch(
            {"label": batch["label"], "place": batch["place"], "bits": bitmaps}
        )
