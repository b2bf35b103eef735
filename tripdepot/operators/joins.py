"""Joins that avoid shuffling the large side where possible and otherwise guard against skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripdepot.scratch import checkpoint_with_metrics

BROADCAST_BYTES = 64 << 20
# A group is hot if it has more than 1 / HOT_GROUPS of all rows, which caps the number of hot groups.
HOT_GROUPS = 20_000


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Conservatively estimate a row's size in a hash table. All columns must be scalars."""
    string_cols = [
        field.name for field in frame.schema if isinstance(field.dataType, StringType)
    ]
    fixed_bytes = F.lit(32 + 16 * len(frame.columns))
    return sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols),
        fixed_bytes,
    )


def skew_join_groups(
    rows: DataFrame,
    groups_df: DataFrame,
    join_keys: Sequence[str],
    size: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Null-safe inner join ``rows`` to ``groups_df``, which has one row per join key.

    The ``size`` column of ``groups_df`` holds the row count for each key; keys missing from
    ``groups_df`` must be low-frequency. ``groups_df`` is broadcast if its estimated size fits in
    ``broadcast_bytes``. Otherwise only the hot groups are broadcast, so their rows are not
    shuffled, and the remaining, evenly distributed keys use a sort-merge join.
    """
    groups_df, metrics = checkpoint_with_metrics(
        groups_df,
        bytes=F.sum(estimate_row_bytes(groups_df)),
        rows=F.sum(size),
        largest=F.max(size),
    )
    key_aliases = {key: f"group_{key}" for key in join_keys}
    groups_df = groups_df.withColumnsRenamed(key_aliases)
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]

    if (metrics["bytes"] or 0) <= broadcast_bytes:
        joined_df = rows.join(F.broadcast(groups_df), join_condition)
    elif metrics["largest"] * HOT_GROUPS <= metrics["rows"]:
        joined_df = rows.join(groups_df.hint("merge"), join_condition)
    else:
        is_hot = F.col(size) > metrics["rows"] // HOT_GROUPS
        hot_groups_df = F.broadcast(groups_df.filter(is_hot))
        non_skewed_df = rows.join(hot_groups_df, join_condition, "left_anti")
        joined_df = rows.join(hot_groups_df, join_condition).unionByName(
            non_skewed_df.join(groups_df.filter(~is_hot).hint("merge"), join_condition)
        )
    return joined_df.drop(*key_aliases.values())


def semi_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs in ``other_df``, tolerating skew on either side."""
    key_counts_df = rows.groupBy(key).agg(F.count("*").alias("group_size"))
    matched_keys_df = key_counts_df.join(other_df.select(key).distinct(), key, "semi")
    return skew_join_groups(rows, matched_keys_df, [key], size="group_size").drop(
        "group_size"
    )


def broadcast_full_join(rows: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Full outer join ``rows`` to a broadcastable ``small_df``. ``key`` must be unique on each side.

    Spark always shuffles for a full outer join, so this unions a broadcast left join with the
    unmatched rows of ``small_df`` instead.
    """
    matched_keys_df = rows.select(key).join(
        F.broadcast(small_df.select(key)), key, "semi"
    )
    unmatched_df = small_df.join(F.broadcast(matched_keys_df), key, "anti")
    return rows.join(F.broadcast(small_df), key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
