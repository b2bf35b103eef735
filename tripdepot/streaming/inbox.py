"""Shared streaming utilities: file sources for an inbox directory and idempotent batch writes.

Every job returns a ``DataStreamWriter``. The caller chooses the trigger: :func:`run_available_now`
for scheduled runs, or ``.trigger(processingTime=...).start()`` for a long-running job.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tripdepot.schema import SOURCE_FILE_COL
from tripdepot.sources.month_files import top_level_entry_name
from tripdepot.sources.table import Table

MAX_SMALL_STATE_PARTITIONS = 128


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure, Spark replays the same rows with the same batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream_id}-{self.number}"

    @property
    def receipt(self) -> dict[str, Any]:
        """The metadata to commit with this batch so that :meth:`is_in` can detect a replay."""
        return {f"stream-{self.stream_id}": self.number}

    def is_in(self, table: Table) -> bool:
        return table.version().notes.get(f"stream-{self.stream_id}", -1) >= self.number


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` with a shuffle partition count suited to small-state streams such as rollups.

    Every batch commits one state store per shuffle partition, and sessions tuned for large
    shuffles have thousands. The new session has at most one per core.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level configs cannot be set per session, and already apply to the new one.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, MAX_SMALL_STATE_PARTITIONS
    )
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def _create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    return (
        spark.readStream.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        .option("maxFileAge", "36500d")
    )


def read_inbox_stream(
    spark: SparkSession, inbox_path: str, schema: StructType
) -> DataFrame:
    """Stream the rows of the Parquet files that arrive under ``inbox_path``.

    A delivery is a file or a directory of files, and must be moved in only once fully written.
    """
    return _create_file_stream_reader(spark).schema(schema).parquet(str(inbox_path))


def read_file_name_stream(spark: SparkSession, inbox_path: str) -> DataFrame:
    """Like :func:`read_inbox_stream`, but stream only ``source_file`` names. No file is opened."""
    binary_file_schema = (
        "path string, modificationTime timestamp, length long, content binary"
    )
    files_df = (
        _create_file_stream_reader(spark)
        .schema(binary_file_schema)
        .format("binaryFile")
        .load(str(inbox_path))
    )
    return files_df.select(
        top_level_entry_name(spark, str(inbox_path)).alias(SOURCE_FILE_COL)
    )


def for_each_batch(
    stream_df: DataFrame, checkpoint_path: str, handler: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Pass each micro-batch to ``handler``, checkpointing to ``checkpoint_path``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts.
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(MicroBatch(batch_df, stream_id, batch_id))

    return stream_df.writeStream.option(
        "checkpointLocation", str(checkpoint_path)
    ).foreachBatch(process_batch)


def append_to_parquet_sink(
    stream_df: DataFrame, path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Append a stream to a Parquet directory exactly once, using Spark's built-in file sink."""
    return stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within the context. Lost blocks are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
