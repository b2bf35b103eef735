"""Exact deduplication against previously seen texts, using a minimal perfect hash index.

Rows are reduced to distinct SHA-256 digests, so even a heavily skewed text is looked up only once.
A text found in the history is a duplicate of the canonical document in its slot. The remaining
texts are deduplicated among themselves. No row is dropped on a digest match alone: its text is
first compared byte for byte with the canonical document's.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdepot.llm.digest_index import DigestIndex
from tripdepot.llm.tables import (
    MaterializedTable,
    lookup,
    lookup_with_bloom_filter,
    bloom_prefilter,
    store,
    unique_column_name,
)
from tripdepot.llm.words import text_or_empty
from tripdepot.scratch import create_scratch_dir

_ROW_KEY = ["doc_id", "digest"]
_WINNER_KEY = ["keep_id", "digest"]


def text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        text_digest().alias("digest"),
        text_or_empty().alias("text"),
    )


def _aggregate_groups(rows: DataFrame, key: str) -> MaterializedTable:
    aggregations = (F.max("doc_id").alias("last_id"), F.count("*").alias("count"))
    return store(rows.groupBy(key).agg(*aggregations))


@dataclass(frozen=True)
class DedupHistory:
    """Previously seen documents and their index. Load a saved index with ``DigestIndex.read``."""

    documents: DataFrame
    index: DigestIndex

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> Self:
        """Index ``documents`` at a new path. The largest id for each text is canonical."""
        return cls(
            documents,
            DigestIndex.write(
                _aggregate_groups(_with_digest(documents), "digest"), path
            ),
        )

    def extended(self, docs: DataFrame, path: str) -> Self:
        """Return this history plus ``docs``, indexed at a new path without rereading old texts.

        Existing texts keep their canonical id, and new texts use their largest id. The previous
        index is not modified, so jobs still reading it are unaffected.
        """
        existing_df = self.index.entries().selectExpr(
            "digest", "winner_id AS doc_id", "true AS known"
        )
        incoming_df = _with_digest(docs).selectExpr(
            "digest", "doc_id", "false AS known"
        )
        canonical_id = F.expr(
            "if(bool_or(known), max(doc_id) FILTER (WHERE known), max(doc_id))"
        )
        groups = store(
            existing_df.union(incoming_df)
            .groupBy("digest")
            .agg(canonical_id.alias("last_id"))
        )
        documents = self.documents.select("doc_id", "text").union(
            docs.select("doc_id", "text")
        )
        return type(self)(documents, DigestIndex.write(groups, path))


def find_exact_duplicates(
    docs: DataFrame, history: DedupHistory | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    ``keep_id`` is the history's canonical id if the text is in the history, and otherwise the
    largest id with that text. Without a ``history``, ``docs`` is indexed and deduplicated against
    itself. ``group_size`` only counts rows of ``docs``.

    Texts are compared in full, and null is treated as empty. A null id sorts before all other ids.
    Rows with the same id and text get the same result. Empty input produces empty output.
    """
    texts = _with_digest(docs).withColumn("earlier", F.lit(False))
    row_keys = store(texts.select(_ROW_KEY)).frame
    groups = _aggregate_groups(row_keys, "digest")
    if history:
        history_texts = _with_digest(history.documents).withColumn(
            "earlier", F.lit(True)
        )
        index = history.index
        texts = texts.union(history_texts)
    else:
        index = DigestIndex.write(
            groups, f"{create_scratch_dir(docs.sparkSession)}/index"
        )
    keep_id_expr = "if(member, winner_id, last_id) AS keep_id"
    keep_ids = store(
        index.find(groups.frame).selectExpr("digest", keep_id_expr, "count")
    )
    assignments = store(
        lookup(row_keys, keep_ids, ["digest"], spread="doc_id", sizes=keep_ids.frame)
    ).frame

    mismatches = store(_find_text_mismatches(assignments, texts))
    if mismatches.rows:
        assignments = _regroup_mismatches(assignments, mismatches)
    return assignments.selectExpr(
        "doc_id",
        "keep_id",
        "count AS group_size",
        "doc_id <=> keep_id AS kept",
        "digest",
    )


def _find_unverified_duplicates(duplicates: DataFrame, texts: DataFrame) -> DataFrame:
    """Exclude ``duplicates`` whose digest maps to one text that their canonical document also has.

    Grouping by text compares the bytes in one shuffle, and copies are combined map-side.
    """
    doc_ids = store(
        duplicates.select(
            F.explode(F.array("doc_id", "keep_id")).alias("doc_id")
        ).distinct()
    )
    by_text = bloom_prefilter(texts, doc_ids, "doc_id").groupBy("digest", "text")
    distinct_texts = by_text.agg(
        F.expr("max(doc_id) FILTER (WHERE earlier) AS earlier_id"),
        F.expr("max(doc_id) FILTER (WHERE NOT earlier) AS new_id"),
    )
    max_ids = F.array(F.max("earlier_id"), F.max("new_id")).alias("holders")
    collision_free = (
        distinct_texts.groupBy("digest")
        .agg(max_ids, F.count("*").alias("texts"))
        .filter("texts = 1")
    )
    verified_keys = store(
        collision_free.select(F.explode("holders").alias("keep_id"), "digest").dropna()
    )
    return store(
        lookup(duplicates, verified_keys, _WINNER_KEY, "anti", spread="doc_id")
    ).frame


def _find_text_mismatches(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return candidate duplicates whose canonical text differs or is no longer in the history."""
    unverified_df = _find_unverified_duplicates(
        assignments.filter("NOT doc_id <=> keep_id"), texts
    )
    lookup_keys = unverified_df.select(
        F.explode(F.array("doc_id", "keep_id")).alias("doc_id"), "digest"
    )
    matched_texts = lookup_with_bloom_filter(
        texts.drop("earlier"), store(lookup_keys.distinct()), _ROW_KEY, "semi"
    )
    fetched_texts = store(matched_texts.distinct())
    canonical_texts = fetched_texts.renamed(doc_id="keep_id", text="keep_text")
    group_sizes = unverified_df.groupBy(_WINNER_KEY).count()
    text_pairs = lookup(
        lookup(unverified_df, fetched_texts, _ROW_KEY),
        canonical_texts,
        _WINNER_KEY,
        "left",
        "doc_id",
        group_sizes,
    )
    return text_pairs.filter("NOT text <=> keep_text").select(*_ROW_KEY, "text")


def _regroup_mismatches(
    assignments: DataFrame, mismatches: MaterializedTable
) -> DataFrame:
    """Regroup the mismatched rows of ``assignments`` by text and recompute all group sizes."""
    groups = _aggregate_groups(mismatches.frame, "text")
    regrouped_df = lookup(
        mismatches.frame, groups, ["text"], spread="doc_id", sizes=groups.frame
    )
    verified_df = lookup(assignments, mismatches, _ROW_KEY, "anti").select(
        *_ROW_KEY, "keep_id"
    )
    combined_df = store(
        verified_df.union(regrouped_df.select(*_ROW_KEY, "last_id"))
    ).frame
    group_sizes = store(combined_df.groupBy("digest", "keep_id").count())
    return lookup(
        combined_df,
        group_sizes,
        ["digest", "keep_id"],
        spread="doc_id",
        sizes=group_sizes.frame,
    )


def drop_exact_duplicates(
    docs: DataFrame, history: DedupHistory | None = None
) -> DataFrame:
    """Deduplicate ``docs``, preserving all columns. Rows sharing an id and text collapse to one."""
    key_counts = find_exact_duplicates(docs, history).groupBy(*_ROW_KEY, "kept").count()
    digest_col = unique_column_name(docs, "digest")
    duplicate_keys = store(
        key_counts.filter("NOT kept OR count > 1").drop("count")
    ).renamed(digest=digest_col)
    keyed_df = docs.withColumn(digest_col, text_digest())
    join_keys = ["doc_id", digest_col]
    deduplicated_df = lookup_with_bloom_filter(
        keyed_df, duplicate_keys, join_keys, "anti"
    )
    repeated_keys = store(duplicate_keys.frame.filter("kept"))
    if repeated_keys.rows:
        repeated_df = lookup_with_bloom_filter(
            keyed_df, repeated_keys, join_keys, "semi"
        ).select(*join_keys, F.struct("*").alias("row"))
        collapsed_df = repeated_df.groupBy(join_keys).agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        deduplicated_df = deduplicated_df.union(collapsed_df.select("row.*"))
    return deduplicated_df.drop(digest_col)
