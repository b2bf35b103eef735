"""Deterministic, size-bounded stratified sampling of labelled rows for classifier training."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 53


def sample_per_label(
    labelled_df: DataFrame, column: str, label_counts: Mapping[Any, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct values of ``column`` per ``label``, ranked in ``place``.

    Values are selected by hash. ``label_counts`` gives the row count of each label, which is used
    to prefilter the scan to about twice the limit, so the shuffle does not grow with the table.
    """
    unit_hash = F.pmod(F.xxhash64(column), F.lit(_HASH_RANGE)) / _HASH_RANGE
    rates = [
        F.lit(item)
        for label, count in label_counts.items()
        for item in (label, 2 * limit / count)
    ]
    rate = F.create_map(*rates)[F.col("label")] if rates else F.lit(0)
    candidates = labelled_df.filter(unit_hash < rate).select("label", column).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy(unit_hash, column))
    return candidates.withColumn("place", rank).filter(F.col("place") <= limit)
