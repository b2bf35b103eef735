"""Exact candidate pair generation for documents in oversized MinHash buckets.

Buckets become oversized for three reasons, and each must be handled without all-pairs text
comparison.

Documents that only share a passage are pruned by prefix filtering. With shingles sorted by
ascending frequency, two similar documents must share a shingle in their prefixes.

Near-duplicates pass the prefix filter, but only need to end up in the same component. Each is
compared with the pivot (the most representative document) of each of its prefix shingles. Only
documents left outside the pivot's component are searched further.

Variants of one template also pass the prefix filter, though most are below the similarity
threshold. Parity bitmaps prune these pairs inside the join, so they are never shuffled and their
texts are never fetched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdepot.llm.bitmaps import (
    bitmap_word_count,
    overlap_upper_bound,
    compute_parity_bitmaps,
)
from tripdepot.llm.components import with_component_id
from tripdepot.llm.minhash import JaccardSimilarity
from tripdepot.llm.prefixes import build_prefix_postings
from tripdepot.llm.tables import MaterializedTable, lookup, store

_BLOCK = ["pivot", "words"]


def _select_representative(*fields: str) -> Column:
    """Select ``fields`` from the group's document with the fewest shingles rarer than this one."""
    return F.min(F.struct(F.col("n_shingles") - F.col("reach"), "doc_id", *fields))


def _join_on_shingle(postings: DataFrame, groups: MaterializedTable) -> DataFrame:
    return lookup(postings, groups, ["shingle"], spread="doc_id", sizes=groups.frame)


class PrefixFilterIndex:
    """Inverted index of the prefix shingles on which documents in ``texts`` could match."""

    def __init__(self, texts: DataFrame, similarity: JaccardSimilarity):
        self._texts, self._similarity = texts, similarity
        prefixes = store(build_prefix_postings(texts, similarity)).frame
        pivot = _select_representative("n_shingles", "reach")
        groups = prefixes.groupBy("shingle").agg(
            F.count("*").alias("count"),
            F.min("n_shingles").alias("smallest"),
            pivot["doc_id"].alias("other_id"),
            pivot["n_shingles"].alias("other_size"),
            pivot["reach"].alias("other_reach"),
        )
        postings = _join_on_shingle(prefixes, store(groups.filter("count > 1")))
        can_meet_threshold = similarity.reached(
            F.col("reach"), F.col("n_shingles"), F.col("smallest")
        )
        self._postings = store(
            postings.filter(can_meet_threshold).drop("count", "smallest")
        ).frame

    def _possible(self, overlap: Column) -> Column:
        return self._similarity.reached(
            overlap, F.col("n_shingles"), F.col("other_size")
        )

    def pairs_with_pivots(self) -> DataFrame:
        """Return candidate pairs of each document and the pivots of its prefix shingles."""
        can_meet_threshold = self._possible(F.least("reach", "other_reach"))
        return self._postings.filter(can_meet_threshold).select("doc_id", "other_id")

    def pairs_across(self, components: MaterializedTable) -> DataFrame:
        """Return all candidate pairs whose documents are in different ``components``."""
        unresolved_blocks = self._unsettled_blocks(components)
        if not unresolved_blocks.rows:
            return unresolved_blocks.frame.selectExpr("doc_id", "pivot AS other_id")
        members = self._with_bitmaps(unresolved_blocks.frame)
        outside_members = members.filter("outside").selectExpr(
            *_BLOCK,
            "doc_id AS other_id",
            "n_shingles AS other_size",
            "reach AS other_reach",
            "component_id AS other_component",
            "bitmap AS other_bitmap",
        )
        # Repartition regardless of data size, since a small input can produce many comparisons.
        repartitioned_df = members.repartition(
            members.sparkSession.sparkContext.defaultParallelism, "doc_id"
        )
        block_sizes = unresolved_blocks.frame.groupBy(_BLOCK).count()
        max_overlap = overlap_upper_bound(
            "n_shingles", "bitmap", "other_size", "other_bitmap"
        )
        return (
            lookup(
                repartitioned_df,
                store(outside_members),
                _BLOCK,
                spread="doc_id",
                sizes=block_sizes,
            )
            .filter("NOT outside OR component_id < other_component")
            .filter(self._possible(F.least("reach", "other_reach")))
            .filter(self._possible(max_overlap))
            .select("doc_id", "other_id")
        )

    def _unsettled_blocks(self, components: MaterializedTable) -> MaterializedTable:
        """Return documents on multi-component shingles, flagged if outside the pivot's component.

        Shingles with the same pivot form one block, to avoid generating a pair once per shingle.
        """
        postings = self._postings.select("shingle", "doc_id", "n_shingles", "reach")
        labelled_postings = store(with_component_id(postings, components)).frame
        pivot = _select_representative("component_id")
        groups = labelled_postings.groupBy("shingle").agg(
            F.count("*").alias("count"),
            pivot["doc_id"].alias("pivot"),
            pivot["component_id"].alias("main"),
            bitmap_word_count(F.avg("n_shingles")).alias("words"),
            (F.min("component_id") < F.max("component_id")).alias("mixed"),
        )
        is_outside = (F.col("component_id") != F.col("main")).alias("outside")
        return store(
            _join_on_shingle(labelled_postings, store(groups.filter("mixed")))
            .groupBy(*_BLOCK, "doc_id", "n_shingles", "component_id", is_outside)
            .agg(F.max("reach").alias("reach"))
        )

    def _with_bitmaps(self, members: DataFrame) -> DataFrame:
        bitmap_keys = store(members.select("doc_id", "words").distinct())
        bitmaps = compute_parity_bitmaps(
            lookup(self._texts, bitmap_keys, ["doc_id"]), self._similarity
        )
        return lookup(members, store(bitmaps), ["doc_id", "n_shingles", "words"])
