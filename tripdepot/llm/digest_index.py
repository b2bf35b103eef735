"""A persistent index of distinct text digests, backed by minimal perfect hash functions.

Digests are hash-partitioned into small shards, so the index scales by adding rows and a task holds
only one shard at a time. Each row stores a shard's perfect hash function and, for every slot, the
full digest and the id of the canonical document. Perfect hash functions do not support inserts, so
an index is extended by writing the existing and new entries to a new path.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdepot.llm.perfect_hash import PerfectHash, digests_to_keys
from tripdepot.llm.tables import MaterializedTable
from tripdepot.llm.workers import ship_package

DIGESTS_PER_SHARD = 1024
_DIGEST_BYTES = 32
_SHARD_SCHEMA = "shard long, bits binary, level_sizes array<long>, digests binary, winners array<long>"


def _shard_id(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shard_count))


def _extract_digest_keys(rows: pa.Table) -> np.ndarray:
    return digests_to_keys(b"".join(rows["digest"].to_numpy()))


def _build_shard(rows: pa.Table) -> pa.Table:
    keys = _extract_digest_keys(rows)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    canonical_ids = rows["last_id"].combine_chunks().take(slot_order)
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "bits": [perfect_hash.bits],
            "level_sizes": [perfect_hash.level_sizes],
            "digests": [keys[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays([0, len(canonical_ids)], canonical_ids),
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    is_member = np.zeros(len(probes), bool)
    canonical_ids = pa.nulls(len(probes), pa.int64())
    if len(probes) and len(shard):
        keys = _extract_digest_keys(probes)
        slots = PerfectHash(
            shard["bits"][0].as_py(), shard["level_sizes"][0].as_py()
        ).slots(keys)
        is_member = (digests_to_keys(shard["digests"][0].as_py())[slots] == keys).all(
            axis=1
        )
        canonical_ids = shard["winners"][0].values.take(
            pa.array(slots, mask=~is_member)
        )
    return probes.append_column("member", pa.array(is_member)).append_column(
        "winner_id", canonical_ids
    )


@dataclass(frozen=True)
class DigestIndex:
    shards: DataFrame
    shard_count: int

    @classmethod
    def write(cls, groups: MaterializedTable, path: str) -> Self:
        """Write an index mapping each distinct ``digest`` to its ``last_id`` at a new path."""
        spark = groups.frame.sparkSession
        ship_package(spark)
        shard_count = max(1, math.ceil(groups.rows / DIGESTS_PER_SHARD))
        sharded_df = groups.frame.select(
            "digest", "last_id", _shard_id(shard_count).alias("shard")
        )
        shards = sharded_df.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
        shards.withColumn("shard_count", F.lit(shard_count)).write.parquet(path)
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(path), shard_count)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        first_row = spark.read.parquet(path).select("shard_count").first()
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet(path),
            first_row[0] if first_row else 1,
        )

    def entries(self) -> DataFrame:
        """Return every ``digest`` in the index with its ``winner_id``."""
        slots = self.shards.select(
            "digests", F.posexplode("winners").alias("slot", "winner_id")
        )
        digest = F.substring(
            "digests", F.col("slot") * _DIGEST_BYTES + 1, _DIGEST_BYTES
        )
        return slots.select(digest.alias("digest"), "winner_id")

    def find(self, probes: DataFrame) -> DataFrame:
        """Look up ``probes`` (one row per ``digest``), adding ``member`` and ``winner_id``."""
        ship_package(probes.sparkSession)
        sharded_df = probes.withColumn("shard", _shard_id(self.shard_count))
        schema = (
            f"{sharded_df.schema.toNullable().toDDL()}, member boolean, winner_id long"
        )
        cogrouped = sharded_df.groupBy("shard").cogroup(self.shards.groupBy("shard"))
        return cogrouped.applyInArrow(_probe_shard, schema).drop("shard")
