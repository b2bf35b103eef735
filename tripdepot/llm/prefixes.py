"""Build prefix filter postings by ordering each document's shingles from rarest to most common.

A document's ``reach`` at a shingle is its suffix length: the number of its shingles from that one
onward. This is an upper bound on its overlap with any document whose first shared shingle it is.

Shingles are not exploded into rows for counting. They are pre-aggregated within batches of
documents, so a passage shared by all documents is shuffled once per batch. Counts are shuffled as
arrays, one per batch and hash partition (``range``), and only those of shared shingles are joined
back.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdepot.llm.minhash import SHINGLE_SET_SCHEMA, JaccardSimilarity, shingle_sets
from tripdepot.llm.tables import store
from tripdepot.llm.words import lengths_to_bounds
from tripdepot.llm.workers import map_chunks

BATCH_BYTES = 8 << 20
_COUNTS_SCHEMA = "batch long, range long, shingles array<long>, counts array<long>"
_POSTING_SCHEMA = "shingle long, doc_id long, n_shingles long, reach long"


def _flatten_column(rows: pa.Table, name: str) -> np.ndarray:
    return rows[name].combine_chunks().flatten().to_numpy()


def _shingle_row_indices(rows: pa.Table) -> np.ndarray:
    """Return the parent row index of each flattened shingle."""
    return rows["shingles"].combine_chunks().value_parent_indices().to_numpy()


def _count_batch_shingles(num_ranges: int, docs: pa.Table) -> pa.Table:
    shingles, counts = np.unique(_flatten_column(docs, "shingles"), return_counts=True)
    range_order = np.argsort(shingles % num_ranges)
    ranges, sizes = np.unique(shingles % num_ranges, return_counts=True)
    list_arrays = (
        pa.ListArray.from_arrays(lengths_to_bounds(sizes), a[range_order])
        for a in (shingles, counts)
    )
    batch_ids = pa.repeat(docs["batch"][0], len(ranges))
    return pa.table(
        [batch_ids, ranges, *list_arrays], ["batch", "range", "shingles", "counts"]
    )


def _sum_range_counts(parts: pa.Table) -> pa.Table:
    """Replace per-batch counts with totals over all batches, dropping shingles that occur once."""
    shingles = _flatten_column(parts, "shingles")
    _, inverse = np.unique(shingles, return_inverse=True)
    totals = np.bincount(inverse, _flatten_column(parts, "counts")).astype(np.int64)[
        inverse
    ]
    bounds = lengths_to_bounds(
        np.bincount(_shingle_row_indices(parts)[totals > 1], minlength=len(parts))
    )
    list_arrays = (
        pa.ListArray.from_arrays(bounds, a[totals > 1]) for a in (shingles, totals)
    )
    return pa.table([parts["batch"], parts["range"], *list_arrays], parts.column_names)


def _build_batch_postings(
    similarity: JaccardSimilarity, docs: pa.Table, totals: pa.Table
) -> pa.Table:
    shared = _flatten_column(totals, "shingles")
    shingles = _flatten_column(docs, "shingles")
    is_shared = np.isin(shingles, shared)
    sort_order = np.argsort(shared)
    shingles = shingles[is_shared]
    doc_indices = _shingle_row_indices(docs)[is_shared]
    counts = _flatten_column(totals, "counts")[
        sort_order[np.searchsorted(shared[sort_order], shingles)]
    ]
    shingles = shingles[np.lexsort((shingles, -counts, doc_indices))]
    suffix_lengths = (
        np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices) + 1
    )
    doc_ids, sizes = (
        docs[name].to_numpy()[doc_indices] for name in ("doc_id", "n_shingles")
    )
    postings = pa.table(
        {
            "shingle": shingles,
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "reach": suffix_lengths,
        }
    )
    return postings.filter(similarity.reached(suffix_lengths, sizes, suffix_lengths))


def build_prefix_postings(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each document's shared shingles whose ``reach`` can meet the similarity threshold."""
    shingled = store(
        map_chunks(texts, partial(shingle_sets, similarity), SHINGLE_SET_SCHEMA)
    )
    num_batches = shingled.bytes // BATCH_BYTES + 1
    batches = shingled.frame.withColumn(
        "batch", F.pmod(F.xxhash64("doc_id"), num_batches)
    ).groupBy("batch")
    counts = batches.applyInArrow(
        lambda docs: _count_batch_shingles(num_batches, docs), _COUNTS_SCHEMA
    )
    totals = (
        counts.groupBy("range")
        .applyInArrow(_sum_range_counts, _COUNTS_SCHEMA)
        .groupBy("batch")
    )
    return batches.cogroup(totals).applyInArrow(
        lambda docs, batch_totals: _build_batch_postings(
            similarity, docs, batch_totals
        ),
        _POSTING_SCHEMA,
    )
