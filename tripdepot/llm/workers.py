"""Helpers for running this package's Arrow and NumPy code in a cluster's Python workers."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tripdepot
from tripdepot.scratch import create_scratch_dir
from tripdepot.sources import files

PACKAGE_ARCHIVE_NAME = "tripdepot-sources.zip"
CHUNK_BYTES = 2 << 20
# Added to every row's size, so that chunks of empty texts are bounded too.
ROW_OVERHEAD_BYTES = 64

_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    package_dir = Path(tripdepot.__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if not package_dir.is_dir() or any(
            name.endswith(PACKAGE_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{create_scratch_dir(spark)}/{PACKAGE_ARCHIVE_NAME}"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.to_qualified_uri(spark, path))


def chunk_ranges(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return row slices that each hold at most ``chunk_bytes`` of text, excluding their first row."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (
        slice(*bounds)
        for bounds in pairwise([0, *split_points, len(texts)])
        if bounds[0] < bounds[1]
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, limiting each batch by the byte size of its ``text`` column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_ranges(batch["text"], chunk_bytes)
        )

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def text_function(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF over size-bounded chunks, producing one value per text."""

    def run(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]) for row_slice in chunk_ranges(texts, chunk_bytes)
        ]
        return pa.concat_arrays(results)

    ship_package(SparkSession.active())
    return F.arrow_udf(run, return_type)(text)
