"""Materialized intermediate tables that survive executor loss, and skew-resistant joins to them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField

from tripdepot.scratch import create_scratch_dir

# At most this many keys are salted, so any key beyond the cap accounts for under 0.1% of the rows.
MAX_HOT_KEYS = 1024
ROWS_PER_SALT = 128
MAX_SALTS = 2048
# Bloom filter size in 64-bit words: one word per KEYS_PER_WORD keys, capped at 8 MB.
KEYS_PER_WORD, MAX_FILTER_WORDS = 4, 1 << 20


@dataclass(frozen=True)
class MaterializedTable:
    """A table in the shared scratch directory, with its row count and estimated in-memory size."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.bytes <= self.frame.sparkSession._jconf.autoBroadcastJoinThreshold()

    def renamed(self, **names: str) -> Self:
        """Return a copy with columns renamed, each given as ``old="new"``."""
        return replace(self, frame=self.frame.withColumnsRenamed(names))


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 16 + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType | MapType):
        return 16 + 16 * F.zeroifnull(F.size(field.name))
    return F.lit(8)


def store(frame: DataFrame) -> MaterializedTable:
    """Compute ``frame`` once and write it below ``spark.checkpoint.dir``, measuring it on the way.

    The files are removed when the application ends.
    """
    spark = frame.sparkSession
    observation = Observation()
    path = f"{create_scratch_dir(spark)}/rows"
    row_bytes = sum(map(_estimate_field_bytes, frame.schema), F.lit(16).cast("long"))
    frame.observe(
        observation, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    ).write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    return MaterializedTable(
        materialized_df, observation.get["rows"], observation.get["bytes"] or 0
    )


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name += "_"
    return name


def lookup(
    rows: DataFrame,
    table: MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
    spread: Column | str | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Null-safe join of ``rows`` to ``table`` on ``keys``: inner, left, semi or anti.

    The table is broadcast if its measured size is within the session's broadcast threshold;
    otherwise a sort-merge join is used. If the join keys may be skewed in ``rows``, pass as
    ``spread`` a column that varies within a key. Its hash is used to salt the hot keys across many
    tasks. ``sizes`` optionally provides the keys and their precomputed ``count`` in ``rows``.
    """
    key_aliases = {key: unique_column_name(rows, f"table_{key}") for key in keys}
    right_df = table.frame.withColumnsRenamed(key_aliases)
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if table.is_small:
        return rows.join(F.broadcast(right_df), conditions, how).drop(
            *key_aliases.values()
        )
    if spread is None:
        return rows.join(right_df.hint("merge"), conditions, how).drop(
            *key_aliases.values()
        )

    hot_keys = _find_hot_keys(
        rows.groupBy(*keys).count() if sizes is None else sizes, keys
    )
    salt = unique_column_name(rows, "salt")
    table_salt = unique_column_name(rows, "table_salt")
    salted_df = _with_salt_count(rows, keys, hot_keys, salt)
    salted_df = salted_df.withColumn(salt, F.pmod(F.xxhash64(spread), F.col(salt)))
    replicated_df = _with_salt_count(
        right_df, list(key_aliases.values()), hot_keys, table_salt
    )
    replicated_df = replicated_df.withColumn(
        table_salt, F.explode(F.sequence(F.lit(0), F.col(table_salt) - 1))
    )
    conditions.append(F.col(salt) == F.col(table_salt))
    return salted_df.join(replicated_df.hint("merge"), conditions, how).drop(
        *key_aliases.values(), salt, table_salt
    )


def lookup_with_bloom_filter(
    rows: DataFrame, table: MaterializedTable, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup`, optimized for wide ``rows``, such as texts, with a low match rate.

    A size-bounded Bloom filter on the first key keeps nearly all unmatched rows out of the shuffle.
    Its false positive rate rises beyond roughly ten million keys, and for much larger tables the
    filter is skipped.
    """
    if table.is_small or table.rows > 64 * MAX_FILTER_WORDS:
        return lookup(rows, table, keys, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, table, keys[0])
    joined_df = lookup(candidates_df, table, keys, how)
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def bloom_prefilter(rows: DataFrame, table: MaterializedTable, key: str) -> DataFrame:
    """Filter ``rows`` to those whose ``key`` may be in ``table``, without shuffling them.

    The result can include false positives; see :func:`lookup_with_bloom_filter`.
    """
    if table.is_small:
        return lookup(rows, table, [key], "semi")
    if table.rows > 64 * MAX_FILTER_WORDS:
        return rows
    candidates_df, _ = _split_by_bloom_filter(rows, table, key)
    return candidates_df


def _split_by_bloom_filter(
    rows: DataFrame, table: MaterializedTable, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``table`` and those with no possible match."""
    key_hash = F.xxhash64(F.col(key).cast(table.frame.schema[key].dataType))
    word_index = F.pmod(
        F.shiftright(key_hash, 12),
        min(table.rows // KEYS_PER_WORD + 1, MAX_FILTER_WORDS),
    )
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(hash_bits, 64).cast("int")
        )
        for hash_bits in (key_hash, F.shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    bloom_df = table.frame.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed_df = rows.join(F.broadcast(bloom_df), word_index == F.col(word_col), "left")
    might_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(might_match).drop(word_col, bits_col), probed_df.filter(
        ~might_match
    ).drop(word_col, bits_col)


def with_hot_key_flag(rows: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Add a boolean column ``flag_col`` that marks rows whose key is among the most frequent."""
    counted_df = _with_salt_count(
        rows, keys, _find_hot_keys(rows.groupBy(*keys).count(), keys), flag_col
    )
    return counted_df.withColumn(flag_col, F.col(flag_col) > 1)


def _find_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each of the most frequent keys."""
    frequent_df = sizes.filter(F.col("count") > ROWS_PER_SALT)
    hashed_df = frequent_df.select(F.xxhash64(*keys).alias("key"), "count")
    salt_count = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    return (
        hashed_df.orderBy(F.desc("count"), "key")
        .limit(MAX_HOT_KEYS)
        .groupBy("key")
        .agg(F.max(salt_count))
    )


def _with_salt_count(
    frame: DataFrame, keys: Sequence[str], hot_keys: DataFrame, count_col: str
) -> DataFrame:
    hash_col = unique_column_name(frame, "hot_key")
    joined_df = frame.join(
        F.broadcast(hot_keys.toDF(hash_col, count_col)),
        F.xxhash64(*keys) == F.col(hash_col),
        "left",
    )
    return joined_df.drop(hash_col).withColumn(
        count_col, F.coalesce(count_col, F.lit(1))
    )
