"""Global row numbering without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdepot.frames import from_rows
from tripdepot.scratch import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, key: str, output_col: str, partition_count: int | None = None
) -> DataFrame:
    """Add consecutive zero-based row numbers as ``output_col``, ascending by a unique ``key``.

    Each range partition is sorted and numbered independently, then offset by the row count of the
    preceding partitions. Range boundaries are sampled, so a checkpoint first makes them stable.
    """
    partitioned_df = df.repartitionByRange(
        *([partition_count] if partition_count else []), key
    )
    local_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    indexed_df = checkpoint(
        partitioned_df.sortWithinPartitions(key).withColumns(
            {"key_range": F.spark_partition_id(), output_col: local_index}
        )
    )
    # One row per partition, so this is safe to collect and broadcast.
    partition_sizes = dict(sorted(indexed_df.groupBy("key_range").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets_df = from_rows(df.sparkSession, offsets, "key_range int, range_start long")
    return indexed_df.join(F.broadcast(offsets_df), "key_range").select(
        *df.columns, (F.col("range_start") + F.col(output_col)).alias(output_col)
    )
