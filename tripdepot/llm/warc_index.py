"""Build offset indexes for WARC files produced by other writers, such as a crawler.

Indexing takes one pass. Later reads can split those files and skip decompressing unneeded payloads.
"""

import io
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tripdepot.frames import from_rows
from tripdepot.llm.tables import store
from tripdepot.llm.warc_records import CorruptArchiveError, scan_record_offsets
from tripdepot.llm.warc_source import (
    INDEX_SUFFIX,
    OFFSET_DTYPE,
    READ_BUFFER_BYTES,
    list_archives,
    resolve_filesystem,
)
from tripdepot.llm.workers import ship_package

REPORT_SCHEMA = pa.schema(
    {"file": pa.string(), "records": pa.int64(), "problem": pa.string()}
)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Write a sidecar index for each unindexed archive at ``path``, using one task per archive.

    Returns one row per unindexed ``file``, with its number of ``records``, or a ``problem`` if it
    is corrupt or its records are not compressed individually. Such a file gets no index and is read
    as before. Archives are never modified, and each index is written atomically.
    """
    unindexed_paths = [
        archive_path for archive_path, _, indexed in list_archives(path) if not indexed
    ]
    pending_df = from_rows(
        spark, list(enumerate(unindexed_paths)), "task int, file string"
    )
    ship_package(spark)
    tasks_df = pending_df.repartitionById(max(len(unindexed_paths), 1), "task")
    return store(
        tasks_df.mapInArrow(
            partial(_index_batches, path), from_arrow_schema(REPORT_SCHEMA)
        )
    ).frame


def _index_batches(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, _ = resolve_filesystem(path)
    for batch in batches:
        reports = [
            _index_archive(filesystem, archive_path)
            for archive_path in batch["file"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(reports, REPORT_SCHEMA)


def _index_archive(
    filesystem: fs.FileSystem, archive_path: str
) -> dict[str, str | int]:
    with filesystem.open_input_file(archive_path) as file:
        offset_iter = scan_record_offsets(
            io.BufferedReader(file, READ_BUFFER_BYTES), archive_path.endswith(".gz")
        )
        try:
            offsets = np.fromiter(offset_iter, OFFSET_DTYPE)
        except (CorruptArchiveError, zlib.error) as error:
            return {"file": archive_path, "problem": str(error)}
    # Retries are safe: each task attempt writes the same bytes to its own temporary file.
    temp_path = f"{archive_path}.{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(temp_path, None) as index_file:
        index_file.write(offsets.tobytes())
    filesystem.move(temp_path, archive_path + INDEX_SUFFIX)
    return {"file": archive_path, "records": len(offsets)}
