"""Streaming ingestion of monthly files as they arrive in a directory."""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripdepot.functions.tags import is_month_file, extract_tag
from tripdepot.operators.conform import conform_to_trip_schema
from tripdepot.plans.file_checks import (
    get_valid_files,
    read_and_validate,
    filter_by_files,
)
from tripdepot.schema import (
    DISTANCE_COL,
    DROPOFF_COL,
    LOCATION_COL,
    PICKUP_COL,
    SOURCE_FILE_COL,
    SOURCE_ROW_SCHEMA,
    select_fields,
)
from tripdepot.sources.month_files import MonthFolder
from tripdepot.sources.trip_table import TripTable
from tripdepot.streaming.inbox import MicroBatch, for_each_batch, read_file_name_stream

log = logging.getLogger(__name__)

# Commit metadata key for the mapping from each tag to the files ingested under it.
_INGESTED_FILES_KEY = "ingested_files"

# Output schema for incoming long trips.
TRIP_SUMMARY_SCHEMA = select_fields(
    SOURCE_ROW_SCHEMA,
    SOURCE_FILE_COL,
    "vendorid",
    PICKUP_COL,
    DROPOFF_COL,
    LOCATION_COL,
    "dolocationid",
    DISTANCE_COL,
)


def ingest_files(
    table: TripTable, inbox_path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Append each monthly file in ``inbox_path`` to ``table`` atomically and exactly once.

    The stream contains only file names. Files are conformed to the table schema and validated as in
    a batch load, so their schemas may vary, and corrupt or invalid files are reported without
    blocking the rest. Months already loaded are skipped. Files that do not match the monthly naming
    pattern are ignored.
    """
    table.create()
    source = MonthFolder(table.spark, inbox_path)
    file_names_df = read_file_name_stream(table.spark, inbox_path).filter(
        is_month_file(SOURCE_FILE_COL)
    )

    def load_batch(batch: MicroBatch) -> None:
        if batch.is_in(table):
            return
        base_version = table.version()
        ingested_by_tag = dict(base_version.notes.get(_INGESTED_FILES_KEY, {}))
        tag_by_file = dict(
            batch.rows.select(SOURCE_FILE_COL, extract_tag(SOURCE_FILE_COL))
            .distinct()
            .collect()
        )
        files_to_load = set()
        for name, tag in sorted(tag_by_file.items()):
            # Files dated a century apart share a tag, so check the file name as well.
            if tag in base_version.parts and name in ingested_by_tag.get(tag, [name]):
                log.info("%s: skipped", name)
            else:
                files_to_load.add(name)
        trips_df, validation_results = read_and_validate(source, files_to_load)
        valid_files = get_valid_files(validation_results)
        for name in valid_files:
            ingested_by_tag[tag_by_file[name]] = sorted(
                {name, *ingested_by_tag.get(tag_by_file[name], [])}
            )
        table.swap(
            base_version,
            [],
            filter_by_files(trips_df, valid_files),
            {**batch.receipt, _INGESTED_FILES_KEY: ingested_by_tag},
        )

    return for_each_batch(file_names_df, checkpoint_path, load_batch)


def filter_long_trips(source_df: DataFrame, min_distance: Decimal | None) -> DataFrame:
    """Return the trips whose distance, rounded as in a load, is at least ``min_distance``."""
    trips_df = conform_to_trip_schema(source_df, keep=[SOURCE_FILE_COL]).select(
        *TRIP_SUMMARY_SCHEMA.names
    )
    return trips_df.filter(F.col(DISTANCE_COL) >= F.lit(min_distance))
