"""Partition documents with a k-d tree into size-balanced shards with compact metadata ranges.

Each node is split along its widest dimension at the size-weighted median, until each leaf holds one
shard's worth of bytes. A node with an odd number of shards is split proportionally instead. All
medians of a level are found together by iteratively refining histograms over a table without the
text column. This needs no sort of the input rows, and only one row per node is collected.

Ties in metadata are broken by a hash of id and text, so skewed data, such as a source or duplicate
group with a third of all rows, splits like any other. Null text counts as zero bytes. Null, NaN and
infinite metadata values sort first. Null ids need no special handling. Duplicate rows go to the
same shard and get separate slots. A shard can be empty if there are few documents or one exceeds
the shard size. Empty input produces no rows.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tripdepot.llm.tables import store, unique_column_name
from tripdepot.llm.words import text_or_empty

ROW_OVERHEAD_BYTES = 16
# A row's key for a dimension is its quantized coordinate followed by the tie-breaker bits.
_COORDINATE_BITS, _TIE_BITS = 16, 46
_NO_SPLIT = 1 << (_COORDINATE_BITS + _TIE_BITS)
_HISTOGRAM_BINS = 4096


@dataclass
class _SplitSearch:
    """State of the search for one node's split key.

    The key range ``low`` to ``high`` contains ``inside`` bytes, and the target split point is
    ``goal`` bytes into that range.
    """

    axis: int = 0
    low: int = _NO_SPLIT
    high: int = _NO_SPLIT
    inside: int = 0
    goal: int = 0

    @property
    def cut(self) -> int:
        """The lowest key that goes to the right child."""
        return self.low if 2 * self.goal <= self.inside else self.high + 1


def _literal_array(values: Iterable[int]) -> Column:
    """Build an array that Spark constant-folds into a single literal, regardless of length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _lookup_by_node(values: Iterable[int]) -> Column:
    return _literal_array(values)[F.col("node")]


def _find_leaf_node(levels: Sequence[Sequence[_SplitSearch]]) -> Column:
    """Return each row's leaf index, traversing the tree with 1-based binary heap indexing."""
    heap = [_SplitSearch(), *chain.from_iterable(levels)]
    axes = _literal_array(node.axis for node in heap)
    split_keys = _literal_array(node.cut for node in heap)

    def select_child(node: Column, _: Column) -> Column:
        return 2 * node + (F.col("keys")[axes[node]] >= split_keys[node]).cast("int")

    return F.aggregate(
        F.array_repeat(F.lit(0), len(levels)), F.lit(1), select_child
    ) - len(heap)


def _init_split_searches(
    points: DataFrame, shard_counts: Sequence[int], num_axes: int
) -> list[_SplitSearch]:
    """Start a search over the full range of the widest dimension for each multi-shard node."""
    lows, highs = (
        F.array([agg_fn(F.col("keys")[i]) for i in range(num_axes)])
        for agg_fn in (F.min, F.max)
    )
    searches = [_SplitSearch() for _ in shard_counts]
    for node, size, low, high in (
        points.groupBy("node").agg(F.sum("size"), lows, highs).collect()
    ):
        if (num_shards := shard_counts[node]) > 1:
            axis = max(
                range(num_axes),
                key=lambda i: (high[i] >> _TIE_BITS) - (low[i] >> _TIE_BITS),
            )
            left_bytes = size * (num_shards // 2) // num_shards
            searches[node] = _SplitSearch(axis, low[axis], high[axis], size, left_bytes)
    return searches


def _narrow_searches(points: DataFrame, searches: Sequence[_SplitSearch]) -> None:
    """Narrow each search, in place, to the histogram bin that contains its target split point."""
    key = F.col("keys")[_lookup_by_node(search.axis for search in searches)]
    low = _lookup_by_node(s.low for s in searches)
    high = _lookup_by_node(s.high for s in searches)
    bin_width = _lookup_by_node(
        (search.high - search.low) // _HISTOGRAM_BINS + 1 for search in searches
    )
    bin_index = F.when(
        key.between(low, high), F.call_function("div", key - low, bin_width)
    )
    bins = points.groupBy("node", bin_index.alias("bin")).agg(
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        F.sum(F.when(bin_index.isNotNull(), F.col("size"))).alias("inside"),
    )
    preceding_bytes = F.sum("inside").over(
        Window.partitionBy("node").orderBy("bin")
    ) - F.col("inside")
    bins = bins.withColumn(
        "goal", _lookup_by_node(search.goal for search in searches) - preceding_bytes
    )
    for row in bins.filter("goal >= 0 AND goal < inside").collect():
        search = searches[row.node]
        search.low, search.high, search.inside, search.goal = row[2:]


def _compute_coordinates(docs: DataFrame, dimensions: Sequence[Column | str]) -> Column:
    """Build an array with one coordinate per dimension, hashing non-numeric values."""
    coordinates = []
    for dimension, field in zip(dimensions, docs.select(*dimensions).schema):
        value = F.col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(field.dataType, NumericType):
            value = F.when(value.isNotNull(), F.xxhash64(value))
        value = value.cast("double")
        coordinates.append(F.when(F.abs(value) < math.inf, value))
    return F.array(coordinates)


class ShardPlan:
    """A k-d tree that assigns a table's rows to shards, fitted on construction.

    Pass ``target_bytes`` to set the shard size, or ``shard_count`` to split the total size evenly.
    A median search converges once its remaining range contains at most ``tolerance`` of a shard's
    bytes, or a single document.
    """

    def __init__(
        self,
        docs: DataFrame,
        dimensions: Sequence[Column | str],
        target_bytes: int = 1 << 30,
        shard_count: int | None = None,
        tolerance: float = 0.001,
    ):
        if (
            not dimensions
            or target_bytes < 1
            or (shard_count is not None and shard_count < 1)
        ):
            raise ValueError(
                "Sharding needs a dimension and a positive size or number of shards."
            )
        text = text_or_empty()
        self._docs = docs
        self._point = [
            F.col("doc_id"),
            (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftrightunsigned(
                F.xxhash64("doc_id", F.crc32(text)), 64 - _TIE_BITS
            ).alias("tie"),
            _compute_coordinates(docs, dimensions).alias("position"),
        ]
        points = store(docs.select(self._point))
        self._points = points.frame
        self._rows = points.rows
        coordinates = [F.col("position")[axis] for axis in range(len(dimensions))]
        ranges = (
            F.struct(F.min(coordinate), F.max(coordinate)) for coordinate in coordinates
        )
        total_bytes, *self._ranges = self._points.agg(
            F.zeroifnull(F.sum("size")), *ranges
        ).first()
        self.shard_count = shard_count or max(1, math.ceil(total_bytes / target_bytes))
        self._levels: list[list[_SplitSearch]] = []
        self._leaves = [self.shard_count]
        while max(self._leaves) > 1:
            self._add_level(tolerance * total_bytes / self.shard_count)

    def _add_level(self, tolerance_bytes: float) -> None:
        points = self._routed(self._points)
        searches = _init_split_searches(points, self._leaves, len(self._ranges))
        while any(
            search.low < search.high and search.inside > tolerance_bytes
            for search in searches
        ):
            _narrow_searches(points, searches)
        self._levels.append(searches)
        child_shard_counts = [
            (n // 2, n - n // 2) if n > 1 else (n, 0) for n in self._leaves
        ]
        self._leaves = [count for pair in child_shard_counts for count in pair]

    def _routed(self, points: DataFrame) -> DataFrame:
        """Add each point's ``keys`` and its leaf ``node`` in the tree built so far."""
        keys = []
        for axis, (low, high) in enumerate(self._ranges):
            normalized = (
                F.lit(0)
                if low == high
                else (F.col("position")[axis] - low) / (high - low)
            )
            coordinate = F.zeroifnull(
                F.floor(normalized * ((1 << _COORDINATE_BITS) - 2)) + 1
            )
            keys.append(F.shiftleft(coordinate, _TIE_BITS) + F.col("tie"))
        keyed_df = points.withColumn("keys", F.array(keys))
        return keyed_df.withColumn("node", _find_leaf_node(self._levels))

    def _sharded(self, points: DataFrame) -> DataFrame:
        shard = _lookup_by_node(accumulate(self._leaves, initial=0)).cast("int")
        return self._routed(points).withColumn("shard", shard)

    def placement(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and 0-based ``slot``."""
        # Rows are numbered in two stages: one window over a shard's hash buckets (``run``) and one
        # over a bucket's rows. Each window partition goes to a single task, so use about
        # sqrt(rows per shard) buckets to keep both small.
        bucket_bits = math.isqrt(self._rows // self.shard_count).bit_length()
        bucket = F.shiftright("tie", _TIE_BITS - bucket_bits)
        bucketed_df = self._sharded(self._points).withColumn("run", bucket)
        shard_window = Window.partitionBy("shard").orderBy("run")
        offset = F.sum("count").over(shard_window) - F.col("count")
        offsets_df = (
            bucketed_df.groupBy("shard", "run").count().withColumn("start", offset)
        )
        bucket_window = Window.partitionBy("shard", "run").orderBy(
            "tie", "doc_id", "text_crc32"
        )
        slot = F.col("start") + F.row_number().over(bucket_window) - 1
        return bucketed_df.join(offsets_df, ["shard", "run"]).select(
            "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
        )

    def write(self, path: str) -> None:
        """Write the documents as Parquet, in slot order, to one new ``shard=N`` partition per shard.

        The partitions are named ``shard_=N`` if the documents already have a ``shard`` column.
        """
        partition_col = unique_column_name(self._docs, "shard")
        sharded_df = self._sharded(
            self._docs.select(F.struct("*").alias("row"), *self._point)
        )
        sorted_df = sharded_df.repartitionById(
            self.shard_count, "shard"
        ).sortWithinPartitions("shard", "tie", "doc_id", "text_crc32")
        sorted_df.select(
            "row.*", F.col("shard").alias(partition_col)
        ).write.partitionBy(partition_col).parquet(path)
