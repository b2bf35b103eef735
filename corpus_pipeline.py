"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns, including any extra ones, and all stages
accept an empty table. This module is part of ``tripdepot.llm``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripdepot.llm import recipe
from tripdepot.llm.exact_dedup import drop_exact_duplicates
from tripdepot.llm.language import LanguageModel, drop_rejected
from tripdepot.llm.mixing import apply_mix
from tripdepot.llm.near_dedup import drop_near_duplicates
from tripdepot.llm.resuming import fingerprint_input_files, load_or_compute
from tripdepot.scratch import create_scratch_dir
from tripdepot.sources.input_folder import read_input


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Rows with a null ``lang`` are classified by their text like any other row.
    """
    return drop_rejected(docs, LanguageModel.fit(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest ID per text."""
    return drop_exact_duplicates(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster, plus rows with a null ID or no words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the training mix, emitting each row zero, one or two times."""
    return apply_mix(docs, recipe.build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence. Repeated documents are packed once per copy."""
    return recipe.build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_per_group),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared scratch storage."""
    *_, packed_df = run_stages(spark, sf_dir, create_scratch_dir(spark)).values()
    return packed_df


def run_stages(spark: SparkSession, sf_dir: str, work_dir: str) -> dict[str, DataFrame]:
    """Run all stages and return their results by name, checkpointed under ``work_dir``.

    Checkpoints outlive the application, so a later call resumes after the last completed stage
    unless the input files have changed. Use a new ``work_dir`` after changing the stages themselves.
    """
    docs = read_input(spark, sf_dir, "documents")
    results = {}
    checkpoint_dir = f"{work_dir}/input-{fingerprint_input_files(docs)}"
    for name, stage in STAGES:
        compute = partial(stage, spark, docs, sf_dir)
        docs = results[name] = load_or_compute(
            spark, f"{checkpoint_dir}/{name}", compute
        )
    return results
