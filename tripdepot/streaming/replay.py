"""Replay stored rows through a streaming job to backfill its tables."""

from collections.abc import Sequence
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tripdepot.frames import collect_distinct_files
from tripdepot.functions.folder_names import to_folder_name
from tripdepot.scratch import create_scratch_dir
from tripdepot.sources import files
from tripdepot.streaming.inbox import run_available_now, read_inbox_stream


class StreamReplayer:
    """Replay all rows of a DataFrame, unchanged, as deliveries moved into ``inbox`` in order.

    Args:
        schema: The columns to deliver.
        delivery_index: Each row's delivery, as a zero-based index into ``delivery_names``.
        delivery_names: The names of the deliveries, in arrival order.
    """

    def __init__(
        self,
        rows: DataFrame,
        schema: StructType,
        delivery_index: Column,
        delivery_names: Sequence[str | None],
    ) -> None:
        self.spark = rows.sparkSession
        self.schema = schema
        scratch_dir = create_scratch_dir(self.spark)
        self.inbox = f"{scratch_dir}/inbox"
        self.progress = f"{scratch_dir}/progress"
        staging_dir = f"{scratch_dir}/outbox"

        files.create_dir(self.spark, self.inbox)
        rows.select(*schema.names, delivery_index.alias("turn")).write.partitionBy(
            "turn"
        ).parquet(staging_dir)
        staged_names = set(files.list_names(self.spark, staging_dir))
        self.waiting = [
            (f"{staging_dir}/turn={index}", f"{self.inbox}/{to_folder_name(name)}")
            for index, name in enumerate(delivery_names)
            if f"turn={index}" in staged_names
        ]

    @classmethod
    def by_file(cls, rows: DataFrame, schema: StructType, column: str) -> Self:
        """Create one delivery per distinct monthly file or tag in ``column``, in ascending order."""
        delivery_names = collect_distinct_files(rows, column)
        delivery_index = (
            F.array_position(F.lit(delivery_names).cast("array<string>"), F.col(column))
            - 1
        )
        return cls(rows, schema, F.coalesce(delivery_index, F.lit(0)), delivery_names)

    @classmethod
    def interleaved(
        cls, rows: DataFrame, schema: StructType, num_deliveries: int = 3
    ) -> Self:
        """Distribute rows round-robin, so deliveries contain late rows and duplicates of earlier ones."""
        delivery_index = F.pmod(F.monotonically_increasing_id(), num_deliveries)
        return cls(
            rows,
            schema,
            delivery_index,
            [str(index) for index in range(num_deliveries)],
        )

    def stream(self, session: SparkSession | None = None) -> DataFrame:
        """Read the deliveries as a stream, using ``session`` or the source DataFrame's session."""
        return read_inbox_stream(session or self.spark, self.inbox, self.schema)

    def deliver(self, count: int = 1) -> None:
        """Move the next ``count`` pending deliveries into the inbox."""
        to_deliver, self.waiting = self.waiting[:count], self.waiting[count:]
        for source, target in to_deliver:
            files.move(self.spark, source, target)

    def play(self, writer: DataStreamWriter, max_runs: int = 3) -> None:
        """Replay all pending deliveries in up to ``max_runs`` runs, stopping the query between runs."""
        deliveries_per_run = ceil(len(self.waiting) / max_runs)
        while self.waiting:
            self.deliver(deliveries_per_run)
            run_available_now(writer)
