"""Tests for language identification, using held-out texts in synthetic languages."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tripdepot.llm import language, ngrams, queries
from tripdepot.llm.language import LanguageModel, drop_rejected


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where language 'two' uses two scripts and so needs more than one centroid."""
    labels = {"aa": "one", "bb": "two", "cc": "two"}
    rows = [
        (n, generate_text(n, 5 + n, lang), label)
        for lang, label in labels.items()
        for n in range(80)
    ]
    rows += [
        (0, None, "one"),
        (0, "123", "digits"),
        (0, generate_text(0, lang="dd"), None),
    ]
    return LanguageModel.fit(documents(spark, rows), sample_per_language=70)


def collect_predictions(model, docs) -> list:
    predictions_df = docs.select("doc_id", model.identify("text").alias("verdict"))
    return predictions_df.select("doc_id", "verdict.*").collect()


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, model):
    langs = ["aa", "bb", "cc", "dd"] * 20
    docs = documents(
        spark, [(n, generate_text(-n, 4 + 9 * n, lang)) for n, lang in enumerate(langs)]
    )
    for prediction in collect_predictions(model, docs):
        assert prediction.rejected == (langs[prediction.doc_id] == "dd")
        assert prediction.rejected or prediction.lang == (
            "one" if langs[prediction.doc_id] == "aa" else "two"
        )
        assert prediction.rejected or prediction.doc_id < 8 or prediction.score > 0.8
    accepted_df = drop_rejected(docs, model)
    assert accepted_df.columns == docs.columns and accepted_df.count() == 60


def test_scores_full_text_without_truncation(spark, model):
    text = f"{generate_text(1, 3, 'bb')} {'0 ' * 700_000}{generate_text(1, 300)}"
    assert [
        row.lang for row in collect_predictions(model, documents(spark, [(1, text)]))
    ] == ["one"]


def test_only_texts_without_letters_are_undetermined(model, odd_docs):
    predictions = collect_predictions(model, odd_docs)
    assert {row.doc_id for row in predictions if row.lang == "und"} == {
        1,
        2,
        3,
        4,
        None,
    }
    assert all(
        row.rejected and row.score == 0 for row in predictions if row.lang == "und"
    )
    assert all(0 <= row.score <= 1 for row in predictions) and set(model.languages) == {
        "one",
        "two",
    }


def test_fit_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert set(LanguageModel.fit(odd_docs).languages) == {"aa", "bb"}
    empty_model = LanguageModel.fit(no_docs)
    assert {row.lang for row in collect_predictions(empty_model, odd_docs)} == {"und"}
    assert row_multiset(drop_rejected(odd_docs, empty_model), "doc_id").total() == 10
    assert drop_rejected(no_docs, empty_model).isEmpty()


def test_ngram_counts_are_independent_of_batching_and_block_size(monkeypatch):
    texts = ["Ab, ab", None, generate_text(1), "", "b"]
    per_text_counts = [
        ngrams.count_ngrams(pa.array([text], pa.string())) for text in texts
    ]
    assert per_text_counts[0].values.tolist() == [2] * 6
    monkeypatch.setattr(ngrams, "_BLOCK", 7)
    batch_counts = ngrams.count_ngrams(pa.array(texts))
    for attr in ("features", "values"):
        expected = np.concatenate([getattr(counts, attr) for counts in per_text_counts])
        assert np.array_equal(getattr(batch_counts, attr), expected)


def test_job_scores_each_text_once(spark, tmp_path, monkeypatch):
    docs = documents(spark, [(n, generate_text(n)) for n in range(60)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scored_count = spark.sparkContext.accumulator(0)
    original_text_function = language.text_function

    def counting_text_function(text, function, *args):
        def count_and_apply(texts):
            scored_count.add(len(texts))
            return function(texts)

        return original_text_function(text, count_and_apply, *args)

    monkeypatch.setattr(language, "text_function", counting_text_function)
    assert len(queries.document_languages(spark, str(tmp_path)).collect()) == 60
    assert scored_count.value == 60


@pytest.mark.parametrize(
    "wanted", ["true", "lang IS NULL", "doc_id BETWEEN 1 AND 5", "false"]
)
def test_job_rejections_match_fully_fitted_model(spark, tmp_path, wanted):
    rows = [(n, generate_text(n, n - 97)) for n in range(100, 160)]
    rows += [(n, generate_text(n, n - 197, "dd"), None) for n in range(200, 240)]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS, (300, None)]).filter(wanted)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    is_held_out = queries._in_fold(1, 3)
    prediction = LanguageModel.fit(docs.filter(~is_held_out)).identify("text")
    expected_df = docs.select(
        "doc_id", is_held_out, prediction.lang, prediction.score, prediction.rejected
    )
    assert row_multiset(
        queries.document_languages(spark, str(tmp_path))
    ) == row_multiset(expected_df)


def test_ngram_counting_peak_memory_is_bounded():
    text = " ".join(100 * [generate_text(1, 500)])
    texts = pa.array([text])
    key_bytes = 3 * 4 * len(text)
    ngrams.count_ngrams(pa.array(["The first call builds the table of letters."]))
    tracemalloc.start()
    ngrams.count_ngrams(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3 * key_bytes
