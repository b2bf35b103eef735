"""Predefined jobs, each applying one operator to a full table in the input directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdepot.llm import recipe, warc
from tripdepot.llm.exact_dedup import find_exact_duplicates
from tripdepot.llm.language import LanguageModel
from tripdepot.llm.near_dedup import near_duplicates
from tripdepot.llm.quality import evaluate_quality
from tripdepot.llm.sharding import ShardPlan
from tripdepot.llm.tables import store
from tripdepot.llm.toxicity import ToxicityModel
from tripdepot.scratch import create_scratch_dir
from tripdepot.sources import files
from tripdepot.sources.input_folder import read_input


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_shards(
    spark: SparkSession, data_dir: str, shard_count: int = 40
) -> DataFrame:
    """Assign documents to shards of similar byte size, split by language, source and length."""
    dimensions = ["lang", "source", F.log1p("n_chars")]
    plan = ShardPlan(
        read_input(spark, data_dir, "documents"), dimensions, shard_count=shard_count
    )
    return plan.placement().selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the smallest id in each group as ``kept``."""
    groups = near_duplicates(read_input(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, then read them back and return each record's metadata.

    For response records, the size and digest are computed from the payload. Revisit records have no
    payload, so only their headers are read.
    """
    archive_dir = files.to_qualified_uri(spark, f"{create_scratch_dir(spark)}/archives")
    warc.archive_pages(read_input(spark, data_dir, "pages"), archive_dir)

    def header_as_long(field: str) -> Column:
        return F.col("headers")[field].cast("long")

    def select_metadata(records: DataFrame, size: Column, digest: Column) -> DataFrame:
        return records.select(
            header_as_long(warc.PAGE_ID).alias("page_id"),
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            header_as_long(warc.REFERS_TO_PAGE_ID).alias("refers_to"),
        )

    responses = warc.read_warc(spark, archive_dir, "record_type = 'response'")
    revisits = warc.read_warc(
        spark, archive_dir, "record_type = 'revisit'", payloads=False
    )
    header_digest = F.substring_index("payload_digest", ":", -1)
    return select_metadata(
        responses, F.octet_length("payload"), F.sha2("payload", 256)
    ).union(
        select_metadata(revisits, header_as_long(warc.PAYLOAD_LENGTH), header_digest)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training.

    Each text is scored once. The materialized predictions are used both to calibrate the rejection
    thresholds and to build the result.
    """
    docs = read_input(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = LanguageModel.fit(docs.filter(~held_out), closeness=None)
    is_labelled = (F.isnotnull("lang") & F.isnotnull("text")).alias("labelled")
    prediction = model.identify("text").alias("found")
    scored = store(
        docs.select("doc_id", held_out.alias("held_out"), is_labelled, prediction)
    ).frame
    model = model.with_floors(
        scored.filter("labelled AND NOT held_out").select("found.*")
    )
    return scored.withColumn("rejected", model.rejects(F.col("found"))).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "rejected"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    groups = find_exact_duplicates(read_input(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return recipe.build_packing_manifest(read_input(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to the training mix, and its source's target."""
    plan = recipe.build_mix_plan(read_input(spark, data_dir, "documents"))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language's calibrated rules."""
    docs, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(docs, labels).documents.select(
        "doc_id", *metric_cols, "base_failed", "kept"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity, excluding the quarter marked ``held_out`` from training."""
    docs, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(2, 4)
    score = ToxicityModel.fit(docs, labels.filter(~held_out)).score("text")
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
