"""Table maintenance: compacting small files and finding unreferenced directories."""

from collections import defaultdict

from tripdepot.sources import files
from tripdepot.sources.table import PartitionSelection, Table, TableVersion

SMALL_FILE_BYTES = 8 << 20


def compact(
    table: Table,
    partitions: PartitionSelection = None,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> TableVersion:
    """Compact each partition's small-file directories if they contain at least two files in total.

    All other directories are left untouched, so a second call is a no-op.
    """
    base_version = table.version()
    file_counts_by_partition = defaultdict(dict)
    partition_dirs = sorted(base_version.folders_of(partitions))
    for partition_dir, path in zip(partition_dirs, table.paths_of(partition_dirs)):
        file_sizes = files.get_data_file_sizes(table.spark, path)
        if sum(file_sizes) < small_file_bytes * len(file_sizes):
            _, partition = partition_dir.split("/", 1)
            file_counts_by_partition[partition][partition_dir] = len(file_sizes)
    dirs_to_compact = [
        partition_dir
        for counts in file_counts_by_partition.values()
        if sum(counts.values()) > 1
        for partition_dir in counts
    ]
    if not dirs_to_compact:
        return base_version
    return table.swap(
        base_version,
        dirs_to_compact,
        table.rebalanced(table.read_folders(dirs_to_compact)),
    )


def unused_paths(table: Table, since: int | None = None) -> list[str]:
    """Return directories not referenced by the latest version or any version from ``since`` on.

    These were either replaced or never committed. A retention job may delete them between writes.
    """
    if not table.exists():
        return []
    latest = table.version().number
    retained_versions = range(latest if since is None else since, latest + 1)
    referenced_dirs = {
        partition_dir
        for number in retained_versions
        for partition_dir in table.version(number).folders
    }
    unreferenced_dirs = []
    for write_dir in files.find(table.spark, f"{table.path}/data", "write=*"):
        written_dirs = table.folders_in(write_dir)
        unreferenced_dirs += (
            [write_dir]
            if referenced_dirs.isdisjoint(written_dirs)
            else set(written_dirs) - referenced_dirs
        )
    return table.paths_of(unreferenced_dirs)
