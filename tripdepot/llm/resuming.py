"""Checkpoint expensive stages so that an interrupted job can resume without recomputing them."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdepot.sources import files


def fingerprint_input_files(scan_df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the files that contain ``scan_df``'s rows."""
    fields = ("file_path", "file_size", "file_modification_time")
    hashes = scan_df.select(
        F.xxhash64(*(f"_metadata.{field}" for field in fields)).alias("file")
    )
    return hashes.distinct().agg(F.hex(F.zeroifnull(F.bit_xor("file")))).first()[0]


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the result from ``checkpoint_dir``, computing and writing it if no complete one exists.

    Each attempt writes to its own subdirectory. Partial output from failed attempts is neither read
    nor deleted.
    """
    for attempt in count(1):
        path = f"{checkpoint_dir}/attempt-{attempt}"
        if not files.exists(spark, path):
            compute().write.parquet(path)
        elif not files.exists(spark, f"{path}/_SUCCESS"):
            continue
        return spark.read.parquet(path)
