"""Merge-on-read table of CRM trip records, keyed by external ID, with upsert support.

A day's corrections are scattered across all IDs, so rewriting the affected files would rewrite the
whole table. Instead, changed records are appended to a delta partition of recent changes, which
takes precedence on read. They are compacted into the base partitions once enough have accumulated,
which limits amortized write amplification to about ten records per change.
"""

from collections import Counter
from collections.abc import Collection, Mapping
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tripdepot.functions.times import is_on_days
from tripdepot.operators.versions import upsert_versions
from tripdepot.schema import (
    CRM_RECORD_SCHEMA,
    EXTERNAL_ID_COL,
    PICKUP_COL,
    build_schema,
)
from tripdepot.sources.table import (
    TableLayout,
    CommitMetadata,
    PartitionSelection,
    Table,
    TableVersion,
)

# Lineage columns: the record's feed version, the runs that inserted and last wrote it, and, for a
# recent change, the table version that added it.
_LINEAGE_FIELDS = build_schema(
    change_id=LongType(),
    inserted_by=StringType(),
    synced_by=StringType(),
    revision=LongType(),
)
STORED_RECORD_SCHEMA = build_schema(*CRM_RECORD_SCHEMA, *_LINEAGE_FIELDS)

# Feed versions are fixed-width rows, and this many take about 50 MB.
MAX_BROADCAST_VERSIONS = 400_000
ID_BLOCK_SIZE = 1_000_000
NUM_PARTITIONS = 256
# Maximum number of partitions one task writes to. Any more would make its files too small.
PARTITIONS_PER_TASK = 8
# Recent changes are merged once they exceed this fraction of the records in their base partitions.
RECENT_FRACTION = 0.1
# Until then, they are compacted into one directory whenever they span this many directories.
RECENT_FOLDERS = 64

# Name of the delta partition, and the commit metadata key for its row counts per base partition.
_RECENT_PARTITION = "recent"


class CrmTable(Table):
    """CRM records partitioned by external ID.

    Args:
        by_month: Whether to subpartition by month, for reads by pickup date.
        block_size: Number of consecutive IDs per block. Blocks are assigned to partitions
            round-robin. IDs are issued in increasing order and recent trips change most often, so
            a day's changes leave most partitions untouched. A block should hold at least one
            day's IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_month: bool = False,
        block_size: int = ID_BLOCK_SIZE,
    ) -> None:
        self._block = f"CAST(pmod({EXTERNAL_ID_COL} DIV {block_size:d}, {NUM_PARTITIONS}) AS STRING)"
        partition_expr = f"IF(revision IS NULL, {self._block}, '{_RECENT_PARTITION}')"
        super().__init__(
            spark,
            path,
            STORED_RECORD_SCHEMA,
            TableLayout(partition_expr, PICKUP_COL if by_month else None),
        )

    def start_from(self, records: DataFrame) -> Self:
        """Seed the table with records exported from the CRM."""
        null_lineage = {
            field.name: F.lit(None).cast(field.dataType) for field in _LINEAGE_FIELDS
        }
        base_df = self._settled(
            records.withColumns(null_lineage), self.count_by_part(records)
        )
        self.create().overwrite(base_df, {_RECENT_PARTITION: {}})
        return self

    def count_by_part(self, rows: DataFrame) -> dict[str, int]:
        return dict(rows.groupBy(F.expr(self._block)).count().collect())

    def read(
        self, partitions: PartitionSelection = None, version: TableVersion | None = None
    ) -> DataFrame:
        version = version or self.version()
        partitions = None if partitions is None else list(partitions)
        base_dirs = version.folders_of(partitions) - version.folders_of(
            [_RECENT_PARTITION]
        )
        predicate = (
            F.lit(True) if partitions is None else F.expr(self._block).isin(partitions)
        )
        return self._with_recent(self.read_folders(base_dirs), version, predicate)

    def read_days(
        self, days: Collection[date], version: TableVersion | None = None
    ) -> DataFrame:
        version = version or self.version()
        base_df = super().read_days(days, version).filter("revision IS NULL")
        return self._with_recent(base_df, version, is_on_days(PICKUP_COL, days))

    def read_ids(
        self, ids: DataFrame, partition_counts: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Read the records matching ``ids``. ``partition_counts`` comes from :meth:`count_by_part`."""
        partition_counts = (
            self.count_by_part(ids) if partition_counts is None else partition_counts
        )
        return self.read(partition_counts).join(
            _select_ids_with_broadcast_hint(ids, partition_counts),
            EXTERNAL_ID_COL,
            "semi",
        )

    def records(self) -> DataFrame:
        return self.read().select(*CRM_RECORD_SCHEMA.names)

    def records_after(self, run: str) -> DataFrame:
        """Return the records with the latest run's sync action: 'inserted', 'updated' or 'kept'."""
        action = (
            F.when(F.col("inserted_by") == run, "inserted")
            .when(F.col("synced_by") == run, "updated")
            .otherwise("kept")
        )
        return self.read().select(*CRM_RECORD_SCHEMA.names, action.alias("sync_action"))

    def upsert(
        self,
        updates_df: DataFrame,
        run: str,
        newer_only: bool = False,
        notes: CommitMetadata | None = None,
        broadcast_versions: int = MAX_BROADCAST_VERSIONS,
    ) -> TableVersion:
        """Atomically upsert one feed version per ID.

        Batches of up to ``broadcast_versions`` rows are broadcast to avoid shuffling stored records.
        ``updates_df`` is read more than once, so it should be materialized or cached. See
        :func:`~tripdepot.operators.versions.upsert_versions` for ``newer_only``.
        """
        snapshot = self.version()
        partition_counts = self.count_by_part(updates_df)
        if not partition_counts:
            return self.swap(snapshot, [], None, notes)
        should_broadcast = sum(partition_counts.values()) <= broadcast_versions
        recent_counts = Counter(snapshot.notes.get(_RECENT_PARTITION)) + Counter(
            partition_counts
        )
        if (
            recent_counts.total()
            > RECENT_FRACTION
            * self.read_folders(snapshot.folders_of(recent_counts)).count()
        ):
            merged_df = upsert_versions(
                self.read(recent_counts, snapshot),
                updates_df,
                run,
                newer_only,
                should_broadcast,
            )
            return self._rewrite(snapshot, recent_counts, merged_df, notes)

        existing_df = self.read_ids(updates_df, partition_counts)
        upserted_df = upsert_versions(
            existing_df, updates_df, run, newer_only, should_broadcast
        )
        delta_df = upserted_df.withColumn(
            "revision", F.lit(snapshot.number + 1).cast("long")
        )
        dirs_to_compact = snapshot.folders_of([_RECENT_PARTITION])
        dirs_to_compact = (
            dirs_to_compact if len(dirs_to_compact) >= RECENT_FOLDERS else set()
        )
        delta_df = self.rebalanced(
            delta_df.unionByName(self.read_folders(dirs_to_compact))
        )
        return self.swap(
            snapshot,
            dirs_to_compact,
            delta_df,
            {**(notes or {}), _RECENT_PARTITION: dict(recent_counts)},
        )

    def delete_ids(
        self, ids: DataFrame, notes: CommitMetadata | None = None
    ) -> TableVersion:
        """Atomically delete the records matching ``ids``."""
        snapshot = self.version()
        partition_counts = self.count_by_part(ids)
        if not partition_counts:
            return self.swap(snapshot, [], None, notes)
        affected_partitions = Counter(snapshot.notes.get(_RECENT_PARTITION)) + Counter(
            partition_counts
        )
        remaining_df = self.read(affected_partitions, snapshot).join(
            _select_ids_with_broadcast_hint(ids, partition_counts),
            EXTERNAL_ID_COL,
            "anti",
        )
        return self._rewrite(snapshot, affected_partitions, remaining_df, notes)

    def _rewrite(
        self,
        snapshot: TableVersion,
        partitions: Mapping[str, int],
        rows: DataFrame,
        notes: CommitMetadata | None,
    ) -> TableVersion:
        """Replace ``partitions`` and all recent changes with ``rows``."""
        stale_dirs = snapshot.folders_of([*partitions, _RECENT_PARTITION])
        return self.swap(
            snapshot,
            stale_dirs,
            self._settled(rows, partitions),
            {**(notes or {}), _RECENT_PARTITION: {}},
        )

    def _settled(
        self, rows: DataFrame, partition_counts: Mapping[str, int]
    ) -> DataFrame:
        rows = rows.withColumn("revision", F.lit(None).cast("long"))
        return (
            rows
            if len(partition_counts) <= PARTITIONS_PER_TASK
            else self.rebalanced(rows, partition_counts)
        )

    def _with_recent(
        self, base_df: DataFrame, version: TableVersion, predicate: Column
    ) -> DataFrame:
        """Drop superseded records from ``base_df`` and add the latest changes matching ``predicate``."""
        if not (recent_dirs := version.folders_of([_RECENT_PARTITION])):
            return base_df
        changes_df = self.read_folders(recent_dirs)
        latest_df = changes_df.groupBy(EXTERNAL_ID_COL).agg(
            F.max_by(F.struct("*"), "revision").alias("row")
        )
        unchanged_df = base_df.join(
            _select_ids_with_broadcast_hint(
                changes_df, version.notes[_RECENT_PARTITION]
            ),
            EXTERNAL_ID_COL,
            "anti",
        )
        return unchanged_df.unionByName(latest_df.select("row.*").filter(predicate))


def _select_ids_with_broadcast_hint(
    rows: DataFrame, partition_counts: Mapping[str, int]
) -> DataFrame:
    """Select the ID column, with a broadcast hint if the total row count is within the limit."""
    ids = rows.select(EXTERNAL_ID_COL)
    return (
        F.broadcast(ids)
        if sum(partition_counts.values()) <= MAX_BROADCAST_VERSIONS
        else ids
    )
