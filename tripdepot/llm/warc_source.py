"""The ``warc`` Spark data source, for directories of ``.warc`` and ``.warc.gz`` files.

Executors open files through PyArrow, so paths may be local, ``hdfs://``, ``s3://`` or ``gs://``.

The writer adds a sidecar ``.idx`` file to each archive, holding its record offsets as little-endian
64-bit integers. Indexed archives are split by byte range. An unindexed archive is read by a single
task, because a payload may itself contain WARC records, which makes it unsafe to search for record
boundaries. Use ``warc_index.index_archives`` to index archives produced by other writers.

Read options: ``partitionBytes``; ``payloads`` (false to read headers only); and ``pushdown``, which
is best left for ``read_warc`` to set. Write options: ``compression`` (``gzip`` or ``none``) and
``fileBytes``, the size at which the writer rolls over to a new file.
"""

import io
import operator
import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tripdepot.llm.warc_records import (
    CorruptArchiveError,
    HeaderFields,
    encode_record,
    read_records,
    split_block,
)

# Header fields exposed as top-level columns. All others go in the ``headers`` map.
FIELD_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(FIELD_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
INDEX_SUFFIX = ".idx"
OFFSET_DTYPE = np.dtype("<i8")
READ_BUFFER_BYTES = 256 << 10
_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_HEADER_KEYS = {column: name.lower() for column, name in FIELD_COLUMNS.items()}
_HEADER_KEYS["content_length"] = "content-length"
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))


def list_archives(location: str) -> Iterator[tuple[str, int, bool]]:
    """Yield ``(path, size, indexed)`` for each archive at ``location``, a file or directory."""
    filesystem, root = resolve_filesystem(location)
    entries = filesystem.get_file_info([root, root + INDEX_SUFFIX])
    if not entries[0].is_file:
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    sizes = {entry.path: entry.size for entry in entries if entry.is_file}
    for path, size in sorted(sizes.items()):
        if size and path.endswith((".warc", ".warc.gz")):
            yield path, size, path + INDEX_SUFFIX in sizes


def _build_header_predicate(
    condition: api.Filter,
) -> Callable[[HeaderFields], bool] | None:
    """Translate ``condition`` into an equivalent header predicate, or None if it is unsupported."""
    negated = isinstance(condition, api.Not)
    inner = condition.child if negated else condition
    column = ".".join(getattr(inner, "attribute", ()))
    if column not in _HEADER_KEYS:
        return None
    key = _HEADER_KEYS[column]
    convert = int if column == "content_length" else str
    if isinstance(inner, api.IsNull | api.IsNotNull):
        expect_present = isinstance(inner, api.IsNotNull) != negated
        return lambda fields: (key in fields) == expect_present
    compare = _COMPARISONS.get(type(inner))
    if compare is None or None in (
        inner.value if isinstance(inner, api.In) else [inner.value]
    ):
        return None
    return (
        lambda fields: key in fields
        and compare(convert(fields[key]), inner.value) != negated
    )


class FileSplit(NamedTuple):
    """A byte range of a file, covering the records whose offsets are in ``[start, stop)``."""

    path: str
    start: int
    stop: int
    indexed: bool


class WarcReader(api.DataSourceReader):
    def __init__(self, options: dict[str, str], columns: list[str]):
        self._path = options["path"]
        self._columns = columns
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        needs_blocks = not {"payload", "http_head"}.isdisjoint(columns)
        self._with_blocks = (
            needs_blocks and options.get("payloads", "true").lower() == "true"
        )
        self._pushdown = options.get("pushdown", "false").lower() == "true"
        self._conditions: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        if not self._pushdown:
            return filters
        self._conditions = [
            condition for condition in filters if _build_header_predicate(condition)
        ]
        return [
            condition for condition in filters if not _build_header_predicate(condition)
        ]

    def _splits(self) -> Iterator[FileSplit]:
        for path, size, indexed in list_archives(self._path):
            step = self._partition_bytes if indexed else size
            for start in range(0, size, step):
                yield FileSplit(path, start, min(start + step, size), indexed)

    def partitions(self) -> list[api.InputPartition]:
        """Split large indexed files and pack small files into partitions of about ``partitionBytes``."""
        groups, group_bytes = [[]], 0
        for split in self._splits():
            split_bytes = split.stop - split.start
            if group_bytes and group_bytes + split_bytes > self._partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split_bytes
        return [api.InputPartition(group) for group in groups]

    def _records(
        self, filesystem: fs.FileSystem, split: FileSplit
    ) -> Iterator[tuple[HeaderFields, bytes | None]]:
        predicates = [
            _build_header_predicate(condition) for condition in self._conditions
        ]
        with filesystem.open_input_file(split.path) as file:
            offsets = None
            if split.indexed:
                with filesystem.open_input_file(
                    split.path + INDEX_SUFFIX
                ) as index_file:
                    all_offsets = np.frombuffer(index_file.read(), OFFSET_DTYPE)
                # The last split takes all remaining offsets, so that a truncated file is detected.
                before_stop = (all_offsets < split.stop) | (split.stop == file.size())
                offsets = all_offsets[
                    (all_offsets >= split.start) & before_stop
                ].tolist()
            try:
                yield from read_records(
                    io.BufferedReader(file, READ_BUFFER_BYTES),
                    split.path.endswith(".gz"),
                    lambda fields: all(predicate(fields) for predicate in predicates),
                    self._with_blocks,
                    offsets,
                )
            except (CorruptArchiveError, zlib.error) as error:
                raise CorruptArchiveError(f"{split.path}: {error}") from error

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_filesystem(self._path)
        rows, batch_bytes = [], 0
        for split in partition.value:
            for fields, block in self._records(filesystem, split):
                http_head, payload = (
                    (None, None) if block is None else split_block(fields, block)
                )
                row = {
                    column: fields.pop(key, None)
                    for column, key in _HEADER_KEYS.items()
                }
                row.update(
                    headers=fields,
                    http_head=http_head,
                    payload=payload,
                    file=split.path,
                )
                rows.append(row | {"content_length": int(row["content_length"])})
                batch_bytes += len(block or b"")
                if len(rows) == _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA).select(
                        self._columns
                    )
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA).select(self._columns)


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """The final paths of the files that one task wrote under temporary names."""

    paths: list[str]


def _temp_path(path: str) -> str:
    return f"{path}.open"


class WarcWriter(api.DataSourceArrowWriter):
    """Writes temporary files and renames them on job commit, so task retries add no duplicates."""

    def __init__(self, options: dict[str, str]):
        compression = options.get("compression", "gzip")
        if compression not in ("gzip", "none"):
            raise ValueError(
                f"The compression must be gzip or none, not {compression}."
            )
        self._path = options["path"]
        self._file_bytes = int(options.get("fileBytes", 1 << 30))
        self._level, self._suffix = (
            (1, ".warc.gz") if compression == "gzip" else (None, ".warc")
        )

    def _encoded(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        for row in batch.to_pylist():
            if any(row.get(column) is None for column in _REQUIRED_COLUMNS):
                raise ValueError(f"Every record needs {', '.join(_REQUIRED_COLUMNS)}.")
            column_fields = (
                (name, row.get(column)) for column, name in FIELD_COLUMNS.items()
            )
            fields = chain(column_fields, row.get("headers") or ())
            non_null_fields = {
                name: value for name, value in fields if value is not None
            }
            block = (row.get("http_head") or b"") + (row.get("payload") or b"")
            yield encode_record(non_null_fields, block, self._level)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        records = chain.from_iterable(map(self._encoded, iterator))
        paths = []
        for first_record in records:
            path = f"{output_dir}/part-{uuid.uuid4().hex}{self._suffix}"
            offsets = [0]
            with filesystem.open_output_stream(
                _temp_path(path), None, READ_BUFFER_BYTES
            ) as archive:
                for record in chain([first_record], records):
                    archive.write(record)
                    offsets.append(offsets[-1] + len(record))
                    if offsets[-1] >= self._file_bytes:
                        break
            with filesystem.open_output_stream(
                _temp_path(path + INDEX_SUFFIX), None
            ) as index_file:
                index_file.write(np.array(offsets[:-1], OFFSET_DTYPE).tobytes())
            paths += [path + INDEX_SUFFIX, path]
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(_temp_path(path), path)

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, _ = resolve_filesystem(self._path)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(_temp_path(path))


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten. Append, or name a new folder."
            )
        return WarcWriter(self.options)
