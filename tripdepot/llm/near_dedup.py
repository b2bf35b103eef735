"""Near-duplicate detection using MinHash LSH with tensored banding.

1. Sketch every text in a single pass, and deduplicate documents with identical shingle sets.
2. Drop half-keys that occur in only one document, since bucket keys built from them cannot collide.
   Combine each document's remaining left and right half-keys into its LSH bucket keys.
3. Generate candidate pairs from documents that share a bucket key. A key whose halves both occur in
   more than ``bucket_limit`` documents is not expanded into pairs; :mod:`tripdepot.llm.crowds` runs
   an exact search on those documents instead.
4. Verify a few candidates per document against the full texts and compute connected components.
   Then verify all candidates that still span two components, so that no edge that could change the
   result is skipped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdepot.llm.components import (
    connected_components,
    canonicalize_pairs,
    with_component_id,
)
from tripdepot.llm.crowds import PrefixFilterIndex
from tripdepot.llm.minhash import SKETCH_SCHEMA, LshBanding, JaccardSimilarity, sketches
from tripdepot.llm.tables import (
    MaterializedTable,
    lookup,
    lookup_with_bloom_filter,
    store,
)
from tripdepot.llm.workers import map_chunks


def near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    banding: LshBanding = LshBanding(),
    bucket_limit: int = 32,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component of near-duplicates. There
    are no false positive matches; a true match is missed with probability ``banding.miss_rate``.

    Texts are not truncated. Texts that are null or have no words match nothing. Rows with a null id
    also match nothing, and get a null component. Rows that share an id are treated as one document
    with the matches of all its texts. Empty input returns no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = store(
        map_chunks(docs, partial(sketches, similarity, banding), SKETCH_SCHEMA)
    ).frame
    valid_docs = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = store(
        valid_docs.groupBy("set_digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("count"),
            F.first("halves").alias("halves"),
        )
    ).frame

    candidate_docs = store(
        _with_shared_half_keys(distinct_sets, banding, bucket_limit)
    ).frame
    candidate_ids = store(candidate_docs.select("doc_id", "crowded"))
    texts = store(lookup_with_bloom_filter(docs, candidate_ids, ["doc_id"]).distinct())
    candidate_pairs = store(_find_lsh_candidate_pairs(candidate_docs, similarity)).frame
    hot_bucket_docs = texts.frame.filter("crowded").select("doc_id", "text")
    prefix_index = (
        None
        if hot_bucket_docs.isEmpty()
        else PrefixFilterIndex(hot_bucket_docs, similarity)
    )

    min_id_pairs = candidate_pairs.groupBy("doc_id").agg(
        F.min("other_id").alias("other_id")
    )
    initial_pairs = store(
        canonicalize_pairs(min_id_pairs.union(prefix_index.pairs_with_pivots()))
        if prefix_index
        else min_id_pairs
    )
    edges = _confirmed(initial_pairs, texts, similarity).union(
        _link_identical_sets(valid_docs, distinct_sets)
    )
    components = connected_components(edges)

    cross_pairs = _filter_cross_component_pairs(candidate_pairs, components)
    if prefix_index:
        cross_pairs = canonicalize_pairs(
            cross_pairs.union(prefix_index.pairs_across(components))
        )
    unverified_pairs = store(
        lookup(cross_pairs, initial_pairs, ["doc_id", "other_id"], "anti")
    )
    if unverified_pairs.rows:
        edges = _confirmed(unverified_pairs, texts, similarity).union(components.frame)
        components = connected_components(edges)
    return with_component_id(sketched.select("doc_id", "n_shingles"), components)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the rows whose id is null or the smallest in its component, preserving all columns."""
    duplicate_ids = (
        near_duplicates(docs, **options)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return lookup_with_bloom_filter(docs, store(duplicate_ids), ["doc_id"], "anti")


def _link_identical_sets(valid_docs: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return an edge from each document with a duplicated shingle set to that set's smallest id."""
    representatives = distinct_sets.filter("count > 1").selectExpr(
        "set_digest", "doc_id AS other_id", "count"
    )
    doc_digests = valid_docs.select("doc_id", "set_digest")
    groups = store(representatives)
    duplicates = lookup(
        doc_digests, groups, ["set_digest"], spread="doc_id", sizes=groups.frame
    )
    return duplicates.select("doc_id", "other_id")


def _with_shared_half_keys(
    distinct_sets: DataFrame, banding: LshBanding, bucket_limit: int
) -> DataFrame:
    """Return documents that share both a left and a right half-key, with their shared half-keys."""
    half_keys = distinct_sets.select(
        "doc_id", "n_shingles", F.posexplode("halves").alias("place", "half")
    )
    shared_keys = store(half_keys.groupBy("half").count().filter("count > 1"))
    entry = F.struct("half", (F.col("count") > bucket_limit).alias("overfull"))
    is_left = F.col("place") < banding.halves
    documents = (
        lookup(
            half_keys, shared_keys, ["half"], spread="doc_id", sizes=shared_keys.frame
        )
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.collect_list(F.when(is_left, entry)).alias("lefts"),
            F.collect_list(F.when(~is_left, entry)).alias("rights"),
        )
    )
    in_hot_bucket = F.array_max("lefts.overfull") & F.array_max("rights.overfull")
    return documents.filter("size(lefts) > 0 AND size(rights) > 0").withColumn(
        "crowded", in_hot_bucket
    )


def _find_lsh_candidate_pairs(
    candidate_docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return pairs of similar size that share an LSH bucket that is guaranteed to be small.

    Pairs of two hot-bucket (``crowded``) documents are left to the prefix filter search, which is
    more selective.
    """
    bucket_keys = (
        candidate_docs.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .filter(~(F.col("left.overfull") & F.col("right.overfull")))
        .select(
            F.xxhash64("left.half", "right.half"), "doc_id", "n_shingles", "crowded"
        )
    )
    doc_keys = bucket_keys.toDF("key", "doc_id", "n_shingles", "crowded")
    other_keys = bucket_keys.toDF("key", "other_id", "other_size", "other_crowded")
    pairs = doc_keys.join(other_keys.hint("merge"), "key").filter(
        "NOT (crowded AND other_crowded)"
    )
    sizes = (F.col("n_shingles"), F.col("other_size"))
    is_candidate = (F.col("doc_id") > F.col("other_id")) & similarity.reached(
        F.least(*sizes), *sizes
    )
    return pairs.filter(is_candidate).select("doc_id", "other_id").distinct()


def _filter_cross_component_pairs(
    pairs: DataFrame, components: MaterializedTable
) -> DataFrame:
    """Keep the pairs whose documents belong to different components."""
    other_components = components.renamed(
        doc_id="other_id", component_id="other_component"
    )
    joined = lookup(
        with_component_id(pairs, components), other_components, ["other_id"], "left"
    )
    return joined.filter("component_id != coalesce(other_component, other_id)").select(
        pairs.columns
    )


def _confirmed(
    pairs: MaterializedTable, texts: MaterializedTable, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the pairs whose full texts meet the similarity threshold."""
    other_texts = texts.renamed(
        doc_id="other_id", text="other_text", crowded="other_crowded"
    )
    degrees = pairs.frame.groupBy("other_id").count()
    text_pairs = lookup(pairs.frame, texts, ["doc_id"], spread="other_id")
    text_pairs = lookup(
        text_pairs, other_texts, ["other_id"], spread="doc_id", sizes=degrees
    ).select(
        "doc_id",
        "other_id",
        F.col("text").cast("binary"),
        F.col("other_text").cast("binary"),
    )
    return map_chunks(text_pairs, similarity.confirm, "doc_id long, other_id long")
