"""Pack document pieces into training sequences using bounded-space online best-fit bin packing.

Pieces are hash-partitioned into groups (lanes) of a few thousand, so every lane has the same length
distribution regardless of input skew. Each lane is packed independently and leaves about one
sequence partially filled.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdepot.llm.tables import store, with_hot_key_flag
from tripdepot.llm.workers import ship_package

_LANE_SHIFT = 32


class OpenBins:
    """Best-fit packing state with at most ``limit`` open bins.

    Bins are indexed by a bitset in which bit ``n`` is set if some bin has ``n`` units free.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self.open = 0
        self.opened = 0

    def _take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``length`` and return its id and free space, or None."""
        fit_mask = self._bitset >> length
        if not fit_mask:
            return None
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.open -= 1
        return bins.pop(), free_space

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, and return the bin id and the item's offset.

        If no bin fits and the open bin limit has been reached, the fullest bin is closed first.
        """
        best_fit = self._take_tightest(length)
        if best_fit is None:
            if self.open == self._limit:
                self._take_tightest(0)
            best_fit = self.opened, self._capacity
            self.opened += 1
        bin_id, free_space = best_fit
        if remaining := free_space - length:
            self._bins_by_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self.open += 1
        return bin_id, self._capacity - free_space


def _pack_lane(capacity: int, open_bins: int, lane: pa.Table) -> pa.Table:
    lane = lane.sort_by([("draw", "ascending"), ("length", "ascending")])
    lengths = lane["length"].to_numpy()
    if not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    bins = OpenBins(capacity, open_bins)
    placements = np.empty((len(lane), 2), np.int64)
    # Batch pieces until they could fill the open bins, then place each batch longest first.
    batch_ids = np.cumsum(lengths) // (capacity * open_bins)
    for row in np.lexsort((-lengths, batch_ids)).tolist():
        placements[row] = bins.place(int(lengths[row]))
    sequence_ids = (lane["lane"].to_numpy() << _LANE_SHIFT) + placements[:, 0]
    return pa.table(
        {"row": lane["row"], "sequence_id": sequence_ids, "offset": placements[:, 1]}
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, open_bins: int = 1024, lane_pieces: int = 8192
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Pieces are never split and offsets leave no gaps. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all other columns are preserved. Duplicate rows are each placed
    separately, and empty input returns no rows. The result is independent of row order unless a row
    is duplicated hundreds of times.
    """
    if open_bins < 1:
        raise ValueError("At least one bin must be open.")
    materialized = store(pieces.drop("sequence_id", "offset"))
    num_lanes = max(1, math.ceil(materialized.rows / lane_pieces))
    hashed = materialized.frame.select(
        F.struct("*").alias("row"), "length", F.xxhash64("*").alias("draw")
    )
    # Identical rows have the same hash, so hash hot keys by row position instead to avoid skew.
    salted_hash = F.expr("IF(hot, xxhash64(monotonically_increasing_id()), draw)")
    hashed = with_hot_key_flag(hashed, ["draw"], "hot").withColumn("draw", salted_hash)
    hashed = hashed.withColumn("lane", F.pmod("draw", F.lit(num_lanes)))
    schema = f"row struct<{materialized.frame.schema.toDDL()}>, sequence_id long, offset long"
    pack_lane = partial(_pack_lane, capacity, open_bins)
    ship_package(pieces.sparkSession)
    packed = hashed.groupBy("lane").applyInArrow(lambda lane: pack_lane(lane), schema)
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
