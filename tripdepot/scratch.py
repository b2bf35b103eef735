"""Scratch directories and checkpoints on shared storage that survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripdepot.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session can do without it."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(files.create_temp_dir(spark, f"file://{tempfile.gettempdir()}"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty, uniquely named directory that is deleted when the application exits."""
    return files.create_temp_dir(spark, get_scratch_root(spark))


def scoped_scratch_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Create an empty, uniquely named directory that is deleted when the ``with`` block exits."""
    return files.temporary_folder(spark, get_scratch_root(spark))


@contextmanager
def written_out(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`checkpoint`, but delete the files after the ``with`` block, for long-running jobs."""
    spark = frame.sparkSession
    with scoped_scratch_dir(spark) as scratch_dir:
        frame.write.parquet(f"{scratch_dir}/rows")
        yield spark.read.schema(frame.schema).parquet(f"{scratch_dir}/rows")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` once on shared storage so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_scratch_root(frame.sparkSession))
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get
