"""Sources of monthly trip files for the load job."""

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tripdepot.errors import SPARK_ERRORS, summarize_error
from tripdepot.frames import from_rows
from tripdepot.operators.conform import detect_column_drift, conform_checked
from tripdepot.schema import SOURCE_FILE_COL, TRIP_SCHEMA, build_schema
from tripdepot.sources import files
from tripdepot.threads import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceReadResult:
    """The result of reading a set of source files.

    Attributes:
        rows: Trips conformed to the table schema, with ``source_file`` and ``fault`` columns.
        unreadable: Error message for each file that could not be opened.
    """

    rows: DataFrame
    unreadable: Mapping[str, str] = field(default_factory=dict)


class MonthlySource(Protocol):
    def available(self, file_names: Collection[str]) -> set[str]:
        """Return the subset of ``file_names`` that has been published."""

    def read(self, file_names: Collection[str]) -> SourceReadResult:
        """The rows of published files, all in one DataFrame."""


def top_level_entry_name(spark: SparkSession, directory: str) -> Column:
    """Return the name of the top-level entry in ``directory`` that each row was read from."""
    start_pos = len(files.to_qualified_uri(spark, directory).rstrip("/")) + 2
    return F.expr(
        f"substring_index(substring(_metadata.file_path, {start_pos}), '/', 1)"
    )


class MonthFolder:
    """A directory of monthly Parquet files. A month may also be a directory of part files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def available(self, file_names: Collection[str]) -> set[str]:
        return set(file_names).intersection(files.list_names(self.spark, self.path))

    def read(self, file_names: Collection[str]) -> SourceReadResult:
        """Read the files with one scan per schema, since column names, order and types drift."""
        file_names = sorted(file_names)
        schemas = run_concurrently(
            self.spark, *(partial(self._schema_of, name) for name in file_names)
        )
        files_by_schema = defaultdict(list)
        read_errors = {}
        for name, schema in zip(file_names, schemas):
            if isinstance(schema, Exception):
                read_errors[name] = summarize_error(schema)
            else:
                files_by_schema[schema].append(name)
        dfs = [self._scan(schema, names) for schema, names in files_by_schema.items()]
        dfs = dfs or [
            from_rows(
                self.spark, [], build_schema(*TRIP_SCHEMA, source_file=StringType())
            )
        ]
        return SourceReadResult(
            reduce(DataFrame.unionByName, map(conform_checked, dfs)), read_errors
        )

    def _schema_of(self, file_name: str) -> StructType | Exception:
        try:
            return self.spark.read.parquet(f"{self.path}/{file_name}").schema
        except SPARK_ERRORS as error:
            return error

    def _scan(self, schema: StructType, file_names: list[str]) -> DataFrame:
        if drift := detect_column_drift(schema):
            log.warning(
                "%s: missing %s, unknown %s", file_names, drift.missing, drift.unknown
            )
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in file_names)
        )
        return df.withColumn(
            SOURCE_FILE_COL, top_level_entry_name(self.spark, self.path)
        )


class LandingTableSource:
    """Monthly files stored in two landing tables.

    Args:
        listing: One row per published file, with a ``file_name`` column.
        rows: The rows of all files, with a ``source_file`` column.
    """

    def __init__(self, listing: DataFrame, rows: DataFrame) -> None:
        self.listing = listing
        self.rows = rows

    def available(self, file_names: Collection[str]) -> set[str]:
        published_df = self.listing.filter(
            F.col("file_name").isin(sorted(file_names))
        ).select("file_name")
        return {row.file_name for row in published_df.collect()}

    def read(self, file_names: Collection[str]) -> SourceReadResult:
        return SourceReadResult(
            conform_checked(
                self.rows.filter(F.col(SOURCE_FILE_COL).isin(sorted(file_names)))
            )
        )

    def to_folder(self, file_names: Collection[str], path: str) -> MonthFolder:
        """Export the published files in ``file_names`` as Parquet to the new directory ``path``."""
        spark = self.rows.sparkSession
        published_files = sorted(self.available(file_names))
        export_df = self.rows.filter(F.col(SOURCE_FILE_COL).isin(published_files))
        export_df.write.partitionBy(SOURCE_FILE_COL).parquet(path)
        written_dirs = files.list_names(spark, path)
        for name in published_files:
            if f"{SOURCE_FILE_COL}={name}" in written_dirs:
                files.move(spark, f"{path}/{SOURCE_FILE_COL}={name}", f"{path}/{name}")
            else:
                export_df.drop(SOURCE_FILE_COL).filter(F.lit(False)).write.parquet(
                    f"{path}/{name}"
                )
        return MonthFolder(spark, path)
