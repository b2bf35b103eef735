"""Test that an interrupted pipeline resumes from its completed stages and never returns stale results."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import row_multiset
from tests.llm.corpus import documents
from tripdepot.llm.resuming import load_or_compute


def test_partial_output_is_ignored_and_left_in_place(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "attempt-1"))
    (tmp_path / "attempt-1" / "_SUCCESS").unlink()
    partial_files = sorted((tmp_path / "attempt-1").iterdir())
    assert load_or_compute(spark, str(tmp_path), lambda: spark.range(5)).count() == 5
    assert load_or_compute(spark, str(tmp_path), lambda: spark.range(9)).count() == 5
    assert sorted((tmp_path / "attempt-1").iterdir()) == partial_files


def test_completed_stages_rerun_only_when_input_changes(spark, tmp_path, monkeypatch):
    calls = []

    def drop_first(spark, docs, sf_dir):
        calls.append("drop")
        return docs.filter("doc_id > 1")

    def uppercase_on_retry(spark, docs, sf_dir):
        calls.append("shout")
        if calls.count("shout") == 1:
            raise ConnectionError("cut short")
        return docs.withColumn("text", F.upper("text"))

    def append_documents(*rows):
        documents(spark, rows).write.mode("append").parquet(
            str(tmp_path / "documents.parquet")
        )

    def run_and_collect_texts():
        results = corpus_pipeline.run_stages(
            spark, str(tmp_path), str(tmp_path / "work")
        )
        return {
            name: sorted(row_multiset(result, "text").elements())
            for name, result in results.items()
        }

    stages = [("drop", drop_first), ("shout", uppercase_on_retry)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    append_documents((1, "a"), (2, "b"))
    with pytest.raises(ConnectionError):
        run_and_collect_texts()
    assert (
        run_and_collect_texts()
        == run_and_collect_texts()
        == {"drop": ["b"], "shout": ["B"]}
    )
    assert calls == ["drop", "shout", "shout"]
    append_documents((3, "c"))
    assert run_and_collect_texts() == {"drop": ["b", "c"], "shout": ["B", "C"]}
