"""Repartition rows before a partitioned write to avoid producing many small files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdepot.functions.folder_names import to_folder_name

# A partition holding more than HOT_SHARE of a write's rows is salted into SALTS buckets.
HOT_SHARE, SALTS = 0.05, 64


def repartition_for_write(
    df: DataFrame,
    partition_exprs: Mapping[str, Column],
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Rebalance ``df`` by the partition directory names computed by ``partition_exprs``.

    Adaptive query execution splits partitions that are too large for one task. If ``row_counts``
    gives the number of rows per value of the first partition column, hot keys are also salted.
    """
    shuffle_keys = dict(partition_exprs)
    if row_counts:
        threshold = sum(row_counts.values()) * HOT_SHARE
        hot_keys = [
            to_folder_name(value)
            for value, count in row_counts.items()
            if count > threshold
        ]
        salt = F.pmod(F.xxhash64(*df.columns), SALTS)
        shuffle_keys["salt"] = F.when(
            next(iter(partition_exprs.values())).isin(hot_keys), salt
        )
    return (
        df.withColumns(shuffle_keys)
        .hint("rebalance", *shuffle_keys)
        .drop(*shuffle_keys)
    )
