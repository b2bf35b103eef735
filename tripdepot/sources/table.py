"""Versioned, partitioned Parquet tables with atomic commits.

Spark's built-in overwrite modes delete before they commit, and cannot empty a partition. Every
write here is therefore a plain ``partitionBy`` write to a new directory, followed by a small JSON
manifest that lists the partition directories in the table::

    <table>/data/write=<id>/part=<name>/[month=<first day>/]part-*.parquet
    <table>/versions/00000007.json

Readers pass the directories in the latest manifest to Spark, which handles partition discovery and
pruning. A failed or interrupted write never appears in a manifest, and job progress is committed in
the same manifest as the corresponding data. No files are deleted: replaced directories are simply
omitted from the next manifest. A table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from tripdepot.errors import TableChanged, TableNotFound
from tripdepot.frames import from_rows
from tripdepot.functions.folder_names import to_folder_name, folder_name_column
from tripdepot.functions.times import day_of, month_of, is_on_days
from tripdepot.operators.gathering import repartition_for_write
from tripdepot.periods import Period
from tripdepot.schema import build_schema
from tripdepot.sources import files

# Top-level partitions of a table, selected by value. None selects all partitions.
PartitionSelection = Iterable[str | None] | None
CommitMetadata = Mapping[str, Any]

# Spark's directory name for a null partition value.
_NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """Partitioning and sort order of a table.

    Attributes:
        part: SQL expression for the top-level partition key. Each partition can be read or
            replaced independently.
        time: Timestamp column used to subpartition by calendar month. A derived ``day`` column is
            also stored, since Spark cannot push TIMESTAMP_NTZ filters down to Parquet.
        dated: SQL predicate for the rows to subpartition by month. All other rows go to the
            null-month subpartition, which every time-range read scans.
        order: SQL expressions to sort each file by, enabling data skipping for filters on them.
        rebalance: Whether to repartition by the partition columns before every write. Leave it
            disabled for input that is already clustered that way.
    """

    part: str = "'all'"
    time: str | None = None
    dated: str = "true"
    order: Sequence[str] = ()
    rebalance: bool = False

    def partition_columns(self) -> dict[str, Column]:
        columns = {"part": folder_name_column(self.part)}
        if self.time:
            columns["month"] = F.when(F.expr(self.dated), month_of(self.time))
        return columns


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table as of one commit."""

    number: int
    definition: str
    folders: Sequence[str]
    notes: CommitMetadata

    @property
    def parts(self) -> set[str]:
        """The directory names of the non-empty top-level partitions."""
        return {
            _parse_partition_value(partition_dir, "part")
            for partition_dir in self.folders
        }

    def folders_of(self, partitions: PartitionSelection) -> set[str]:
        selected = (
            self.parts
            if partitions is None
            else {to_folder_name(value) for value in partitions}
        )
        return {
            partition_dir
            for partition_dir in self.folders
            if _parse_partition_value(partition_dir, "part") in selected
        }

    def folders_around(self, days: Iterable[date]) -> set[str]:
        """Return the partition directories that must be rewritten when ``days`` change."""
        months = {day.replace(day=1).isoformat() for day in days}
        selected = months | {_NULL_MONTH_PARTITION} if months else set()
        return {
            partition_dir
            for partition_dir in self.folders
            if _parse_partition_value(partition_dir, "month") in selected
        }

    def folders_changed_since(self, from_version: Self) -> set[str]:
        """Return the partition directories added or removed since ``from_version``."""
        return set(self.folders) ^ set(from_version.folders)


def folder_month(partition_dir: str) -> date | None:
    """Return the first day of a month partition, or None for the null (mixed-month) partition."""
    month = _parse_partition_value(partition_dir, "month")
    return None if month == _NULL_MONTH_PARTITION else date.fromisoformat(month)


def _parse_partition_value(partition_dir: str, column: str) -> str:
    return dict(segment.split("=") for segment in partition_dir.split("/"))[column]


class Table:
    """A versioned table with a fixed schema, stored at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: TableLayout = TableLayout(),
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.layout = layout
        time_clause = f" and by the day of {layout.time}" if layout.time else ""
        self._definition = (
            f"{schema.simpleString()} in parts by {layout.part}{time_clause}"
        )
        self._last_seen = -1

    def exists(self) -> bool:
        return self._newest() >= 0

    def create(self) -> Self:
        """Create an empty table, or validate that the existing one has the same definition."""
        if self.exists():
            self.version()
        else:
            self._publish(TableVersion(0, self._definition, [], {}))
        return self

    def version(self, number: int | None = None) -> TableVersion:
        """Return the version with the given number, or the latest version by default."""
        if number is None and (number := self._newest()) < 0:
            raise TableNotFound(self.path)
        version = TableVersion(
            **json.loads(files.read_text(self.spark, self._version_file(number)))
        )
        if (actual_definition := version.definition) != self._definition:
            raise ValueError(
                f"The table at {self.path} holds {actual_definition}, not {self._definition}."
            )
        return version

    def scan(self, partition_dirs: Collection[str]) -> DataFrame:
        """Read directories, including ``part`` and, if time-partitioned, ``month`` and ``day``."""
        date_fields = (
            {"day": DateType(), "month": DateType()} if self.layout.time else {}
        )
        schema = build_schema(
            *self.schema, **date_fields, write=StringType(), part=StringType()
        )
        if not partition_dirs:
            return from_rows(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*self.paths_of(partition_dirs))

    def read(
        self, partitions: PartitionSelection = None, version: TableVersion | None = None
    ) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later commits."""
        return self.read_folders((version or self.version()).folders_of(partitions))

    def read_days(
        self, days: Collection[date], version: TableVersion | None = None
    ) -> DataFrame:
        """Read the rows whose timestamp falls on one of ``days``, pruning other months."""
        month_filter = F.isnull("month") | is_on_days(
            "month", {day.replace(day=1) for day in days}
        )
        df = self.scan((version or self.version()).folders)
        return df.filter(month_filter & is_on_days("day", days)).select(
            *self.schema.names
        )

    def read_period(
        self, period: Period, version: TableVersion | None = None
    ) -> DataFrame:
        return self.read_days(period.days(), version)

    def read_folders(self, partition_dirs: Collection[str]) -> DataFrame:
        """Read the given partition directories, which may belong to any version."""
        return self.scan(partition_dirs).select(*self.schema.names)

    def paths(self, partitions: PartitionSelection = None) -> list[str]:
        """Return the data paths of the given partitions (default: all) for external readers."""
        return self.paths_of(self.version().folders_of(partitions))

    def paths_of(self, partition_dirs: Iterable[str]) -> list[str]:
        return [
            f"{self.path}/data/{partition_dir}"
            for partition_dir in sorted(partition_dirs)
        ]

    def append(
        self, df: DataFrame | None, metadata: CommitMetadata | None = None
    ) -> TableVersion:
        """Append ``df``, matching columns by name."""
        return self.replace([], df, metadata)

    def overwrite(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> TableVersion:
        """Overwrite the entire table with ``df``."""
        return self.replace(None, df, metadata)

    def delete(self, partitions: Iterable[str | None]) -> TableVersion:
        """Drop the given partitions. This is a metadata-only operation."""
        return self.replace(partitions, None)

    def truncate(self) -> TableVersion:
        """Remove all rows and keep the schema."""
        return self.replace(None, None)

    def replace(
        self,
        partitions: PartitionSelection,
        df: DataFrame | None,
        metadata: CommitMetadata | None = None,
    ) -> TableVersion:
        """Replace the given partitions with ``df``."""
        base_version = self.version()
        return self.swap(
            base_version, base_version.folders_of(partitions), df, metadata
        )

    def swap(
        self,
        base_version: TableVersion,
        removed_dirs: Iterable[str],
        df: DataFrame | None,
        metadata: CommitMetadata | None = None,
    ) -> TableVersion:
        """Atomically drop ``removed_dirs``, add ``df`` and merge ``metadata`` in a new version.

        Raises ``TableChanged`` if ``base_version`` is no longer the latest version.
        """
        active_dirs = set(base_version.folders).difference(removed_dirs)
        if df is not None:
            active_dirs.update(self.stage(df))
        metadata = {**base_version.notes, **(metadata or {})}
        version = TableVersion(
            base_version.number + 1,
            base_version.definition,
            sorted(active_dirs),
            metadata,
        )
        self._publish(version)
        return version

    def count_by_part(self, df: DataFrame) -> dict[str, int]:
        """Return the row count for each top-level partition present in ``df``."""
        return dict(
            df.groupBy(F.expr(self.layout.part).cast("string")).count().collect()
        )

    def rebalanced(
        self, df: DataFrame, row_counts: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Repartition ``df`` by partition columns, with ``row_counts`` from :meth:`count_by_part`."""
        return repartition_for_write(df, self.layout.partition_columns(), row_counts)

    def stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` to new, uncommitted partition directories and return their relative paths."""
        columns = [F.col(f"`{name}`") for name in self.schema.names]
        input_schema = df.select(*columns).schema.simpleString()
        if input_schema != self.schema.simpleString():
            raise TypeError(f"The table at {self.path} cannot take {input_schema}.")
        if self.layout.rebalance:
            df = self.rebalanced(df)
        if self.layout.time:
            columns.append(day_of(self.layout.time).alias("day"))
        partition_cols = self.layout.partition_columns()
        # Project the sort keys so they are evaluated once per row instead of once per comparison.
        sort_cols = {
            f"order_{i}": F.expr(sort_expr)
            for i, sort_expr in enumerate(self.layout.order)
        }
        write_dir = f"write={uuid.uuid4().hex}"
        (
            df.withColumns(partition_cols | sort_cols)
            .sortWithinPartitions(*partition_cols, *sort_cols)
            .select(*columns, *partition_cols)
            .write.partitionBy(*partition_cols)
            .parquet(f"{self.path}/data/{write_dir}")
        )
        return self.folders_in(write_dir)

    def folders_in(self, write_dir: str) -> list[str]:
        """List the partition directories created by a single write."""
        partition_glob = "part=*/month=*" if self.layout.time else "part=*"
        return files.find(
            self.spark, f"{self.path}/data", f"{write_dir}/{partition_glob}"
        )

    def _newest(self) -> int:
        """Return the latest version number, or -1. Versions are contiguous, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        latest, step = self._last_seen, 1
        while not is_missing(latest + step):
            latest, step = latest + step, 2 * step
        latest += bisect_left(range(latest + 1, latest + step), True, key=is_missing)
        self._last_seen = latest
        return latest

    def _publish(self, version: TableVersion) -> None:
        temp_path = f"{self.path}/versions/draft-{uuid.uuid4().hex}"
        files.write_text(self.spark, temp_path, json.dumps(asdict(version), indent=1))
        try:
            files.move(self.spark, temp_path, self._version_file(version.number))
        except FileExistsError as error:
            raise TableChanged(self.path) from error

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:08d}.json"
