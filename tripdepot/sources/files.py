"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, URL-encoded URI, matching Spark's file metadata."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, qualified_path = _get_fs_and_path(
        spark, fs.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the files and subdirectories directly under ``directory``."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no folder {directory}.")
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _glob_status(spark: SparkSession, directory: str, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``directory``."""
    depth = pattern.count("/") + 1
    paths = [
        status.getPath().toString()
        for status in _glob_status(spark, directory, pattern)
    ]
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def list_data_files(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted absolute paths, without a scheme, of the part files in ``directory``."""
    return [
        status.getPath().toUri().getPath()
        for status in _glob_status(spark, directory, "part-*")
    ]


def get_data_file_sizes(spark: SparkSession, directory: str) -> list[int]:
    """Return the size in bytes of each part file in ``directory``."""
    return [status.getLen() for status in _glob_status(spark, directory, "part-*")]


def create_dir(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
    temp_dir = f"{parent.rstrip('/')}/tripdepot-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Like :func:`create_temp_dir`, but delete the directory when the ``with`` block exits."""
    temp_dir = create_temp_dir(spark, parent)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename ``source`` to ``target``. An existing target is never overwritten."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")
