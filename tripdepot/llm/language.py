"""Nearest-centroid language identification with multiple centroids per language.

Texts are encoded as L2-normalised TF-IDF vectors of letter n-grams and scored against the centroids
by cosine similarity. A text is rejected if its best score is below a threshold. Short texts score
lower against every centroid, so a separate threshold is learnt for each length band.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdepot.llm import ngrams
from tripdepot.llm.sampling import sample_per_label
from tripdepot.llm.workers import map_chunks, text_function

UNDETERMINED = "und"
# Limits the size of the model sent to every executor. Each centroid takes 128 KB.
MAX_CENTROIDS = 1024
CLOSENESS = 0.5
PREDICTION_SCHEMA = "lang string, score double, rejected boolean, band int"
_CHUNK_BYTES = 256 << 10
_NUM_BANDS = ngrams.FEATURE_BITS + 1


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    ``centroids`` has one column per entry of ``languages``. ``floors`` holds the rejection
    threshold (minimum cosine similarity) for each length band.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    floors: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label: str = "lang",
        centroids_per_language: int = 4,
        sample_per_language: int = 2000,
        closeness: float | None = CLOSENESS,
    ) -> Self:
        """Fit a model on the rows of ``docs`` that have a ``label`` and at least one letter.

        Document frequencies and rejection thresholds use all of those rows. Centroids are fitted on
        at most ``sample_per_language`` distinct texts per language. A text is rejected if its score
        is below ``closeness`` times the 10th percentile score of labelled texts in its length band.
        With no training data, every text is undetermined, and only texts without letters are
        rejected.

        Computing the thresholds takes an extra pass to score every labelled text. Callers that
        score those texts anyway can pass ``closeness=None`` and give the predictions to
        :meth:`with_floors`.
        """
        labelled_df = docs.select(
            F.col(label).cast("string").alias("label"), "text"
        ).dropna()
        idf, label_counts = _compute_corpus_statistics(
            labelled_df, MAX_CENTROIDS // centroids_per_language
        )
        if not label_counts:
            return cls(
                idf,
                np.zeros((len(idf), 1), np.float32),
                (UNDETERMINED,),
                np.zeros(_NUM_BANDS),
            )
        training_df = labelled_df.filter(F.col("text").rlike(r"\p{L}"))
        sample_df = sample_per_label(
            training_df, "text", label_counts, sample_per_language
        )
        model = cls(
            idf,
            *_fit_centroids(sample_df, idf, centroids_per_language),
            np.zeros(_NUM_BANDS),
        )
        if closeness is None:
            return model
        predictions = labelled_df.select(model.identify("text").alias("seen")).select(
            "seen.*"
        )
        return model.with_floors(predictions, closeness)

    def with_floors(self, predictions: DataFrame, closeness: float = CLOSENESS) -> Self:
        """Return this model with thresholds fitted to its ``predictions`` on all labelled texts."""
        band_percentiles = (
            predictions.groupBy("band")
            .agg(F.percentile(F.round("score", 2), 0.1))
            .collect()
        )
        if not band_percentiles:
            return self
        bands, p10_scores = zip(*sorted(band_percentiles))
        return replace(
            self, floors=closeness * np.interp(range(_NUM_BANDS), bands, p10_scores)
        )

    def rejects(self, prediction: Column) -> Column:
        """Return whether to reject a ``prediction`` made before the thresholds were set."""
        threshold = F.lit(self.floors.tolist())[prediction["band"]]
        return prediction["rejected"] | (prediction["score"] < threshold)

    def identify(self, text: Column | str) -> Column:
        """Classify each full text independently, returning a :data:`PREDICTION_SCHEMA` struct.

        ``lang`` is the nearest language even if the text is ``rejected``, with ties broken
        alphabetically. ``score`` is the cosine similarity. A text that is null or has no letters
        is rejected with language ``und`` and score 0.
        """
        return text_function(text, self._judge, PREDICTION_SCHEMA, _CHUNK_BYTES)

    def _judge(self, texts: pa.Array) -> pa.Array:
        vectors = ngrams.tf_idf(ngrams.count_ngrams(texts), self.idf)
        similarities = vectors.times(self.centroids)
        feature_counts = np.diff(vectors.bounds)
        scores = similarities.max(axis=1).clip(0, 1).round(6)
        bands = np.log2(np.maximum(feature_counts, 1)).astype(np.int32)
        nearest_indices = np.where(
            feature_counts > 0, similarities.argmax(axis=1), len(self.languages)
        )
        languages = pa.array([*self.languages, UNDETERMINED]).take(nearest_indices)
        is_rejected = (feature_counts == 0) | (scores < self.floors[bands])
        field_names = ["lang", "score", "rejected", "band"]
        return pa.StructArray.from_arrays(
            [languages, scores, is_rejected, bands], field_names
        )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows of ``docs`` whose text ``model`` rejects, preserving all columns."""
    return docs.filter(~model.identify("text")["rejected"])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count documents per feature and per label within one task, skipping texts without letters."""
    doc_frequencies = np.zeros(ngrams.NUM_FEATURES, np.int64)
    label_counts = Counter()
    for batch in batches:
        ngram_counts = ngrams.count_ngrams(batch["text"])
        doc_frequencies += np.bincount(
            ngram_counts.features, minlength=ngrams.NUM_FEATURES
        )
        label_counts.update(
            batch["label"].filter(np.diff(ngram_counts.bounds) > 0).to_pylist()
        )
    nonzero_features = np.flatnonzero(doc_frequencies)
    yield pa.record_batch(
        {
            "feature": pa.array(
                [*nonzero_features, *[None] * len(label_counts)], pa.int64()
            ),
            "label": pa.array(
                [*[None] * len(nonzero_features), *label_counts], pa.string()
            ),
            "texts": pa.array(
                [*doc_frequencies[nonzero_features], *label_counts.values()], pa.int64()
            ),
        }
    )


def _compute_corpus_statistics(
    labelled_df: DataFrame, max_labels: int
) -> tuple[np.ndarray, dict[str, int]]:
    """Return the smoothed IDF of each feature and the document count of each label."""
    partial_counts = map_chunks(
        labelled_df,
        _count_document_frequencies,
        "feature long, label string, texts long",
        _CHUNK_BYTES,
    )
    totals = partial_counts.groupBy("feature", "label").sum("texts")
    doc_frequencies = np.zeros(ngrams.NUM_FEATURES)
    label_counts = {}
    for feature, label, doc_count in totals.limit(
        ngrams.NUM_FEATURES + max_labels + 1
    ).collect():
        if feature is None:
            label_counts[label] = doc_count
        else:
            doc_frequencies[feature] = doc_count
    if len(label_counts) > max_labels:
        raise ValueError(
            f"There are more than {max_labels} languages. Use fewer centroids each."
        )
    idf = 1 + np.log((1 + sum(label_counts.values())) / (1 + doc_frequencies))
    return idf.astype(np.float32), label_counts


def _vectorise(
    idf: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = ngrams.tf_idf(ngrams.count_ngrams(batch["text"]), idf)
        list_arrays = [
            pa.ListArray.from_arrays(vectors.bounds, flat_array)
            for flat_array in vectors[:2]
        ]
        column_names = ["label", "place", "features", "values"]
        vector_batch = pa.record_batch(
            [batch["label"], batch["place"], *list_arrays], column_names
        )
        yield vector_batch.filter(np.diff(vectors.bounds) > 0)


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, count: int
) -> tuple[np.ndarray, tuple[str, ...]]:
    """Run spherical k-means on each language's sample as a separate group."""

    def cluster_language(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        list_arrays = (rows[name].combine_chunks() for name in ("features", "values"))
        vectors = ngrams.vectors_from_lists(*list_arrays)
        # Enforce a minimum cluster size: a centroid of a few outliers would attract outliers from
        # every language.
        centroids = ngrams.fit_spherical_kmeans(
            vectors, count, min_members=max(5, len(rows) // (4 * count))
        )
        return pa.table(
            {"label": rows["label"][:1], "centroids": [centroids.tobytes()]}
        )

    schema = "label string, place int, features array<int>, values array<float>"
    vectors_df = map_chunks(sample_df, partial(_vectorise, idf), schema, _CHUNK_BYTES)
    by_language = vectors_df.groupBy("label")
    centroids_df = by_language.applyInArrow(
        cluster_language, "label string, centroids binary"
    )
    centroid_matrices, languages = [], []
    for language, centroid_bytes in sorted(centroids_df.collect()):
        centroid_matrices.append(
            np.frombuffer(centroid_bytes, np.float32).reshape(ngrams.NUM_FEATURES, -1)
        )
        languages += [language] * centroid_matrices[-1].shape[1]
    return np.hstack(centroid_matrices), tuple(languages)
