"""Streaming jobs for the trip feed, whose record versions can be late, out of order or duplicated."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripdepot.frames import collect_distinct_days
from tripdepot.operators.versions import (
    get_latest_versions,
    pack_into_struct,
    supersedes_sql,
    without_id,
)
from tripdepot.plans.crm_sync import CrmSync
from tripdepot.schema import EXTERNAL_ID_COL, PICKUP_COL
from tripdepot.scratch import written_out
from tripdepot.sources.crm_table import CrmTable
from tripdepot.sources.feed_table import FeedTable
from tripdepot.sources.rollup_table import RollupTable
from tripdepot.sources.run_log import RUN_COLUMN
from tripdepot.sources.table import Table
from tripdepot.sources.upkeep import compact
from tripdepot.streaming.inbox import MicroBatch, for_each_batch

# Every micro-batch adds directories, so small files are compacted at this interval.
BATCHES_PER_COMPACTION = 50

_STALE_DAYS_KEY = "stale_days"


def _compact_periodically(table: Table, batch: MicroBatch) -> None:
    if (batch.number + 1) % BATCHES_PER_COMPACTION == 0:
        compact(table)


def append_deduplicated_versions(
    feed_df: DataFrame, table: FeedTable, checkpoint_path: str
) -> DataStreamWriter:
    """Append each record version to ``table`` exactly once, however late it or duplicates arrive."""
    table.create()

    def append_batch(batch: MicroBatch) -> None:
        table.add(batch.rows)
        _compact_periodically(table, batch)

    return for_each_batch(feed_df, checkpoint_path, append_batch)


def upsert_feed_to_crm(
    feed_df: DataFrame, crm: CrmSync, checkpoint_path: str
) -> DataStreamWriter:
    """Upsert each micro-batch into the CRM table.

    Each record stores its version, so no state is needed beyond the table itself, and
    late-arriving older versions are ignored.
    """
    crm.table.create()
    quarantine_table = crm.without_id.create()

    def upsert_batch(batch: MicroBatch) -> None:
        if batch.is_in(crm.table):
            return
        if not batch.is_in(quarantine_table):
            missing_id_df = without_id(batch.rows).withColumn(
                RUN_COLUMN, F.lit(batch.stream_id)
            )
            quarantine_table.append(missing_id_df, batch.receipt)
            _compact_periodically(quarantine_table, batch)
        with written_out(get_latest_versions(batch.rows)) as updates_df:
            crm.table.upsert(
                updates_df, batch.name, newer_only=True, notes=batch.receipt
            )

    return for_each_batch(feed_df, checkpoint_path, upsert_batch)


def maintain_rollup_from_feed(
    feed_df: DataFrame, trips_path: str, rollup_table: RollupTable, checkpoint_path: str
) -> DataStreamWriter:
    """Keep ``rollup_table`` in sync with the latest version of every trip.

    The latest versions are stored at ``trips_path``. A correction invalidates both the old and the
    new pickup day of a trip. Those days are committed as metadata with the upsert, so a batch
    replayed after a failure can still recompute them.
    """
    trip_table = CrmTable(rollup_table.spark, trips_path, by_month=True).create()
    rollup_table.create()

    def update_rollup(batch: MicroBatch) -> None:
        if not batch.is_in(trip_table):
            with written_out(get_latest_versions(batch.rows)) as updates_df:
                stale_days = sorted(
                    day.isoformat()
                    for day in _get_affected_days(trip_table, updates_df)
                )
                metadata = {**batch.receipt, _STALE_DAYS_KEY: stale_days}
                trip_table.upsert(
                    updates_df, batch.name, newer_only=True, notes=metadata
                )
        rollup_table.recompute(
            trip_table,
            set(map(date.fromisoformat, trip_table.version().notes[_STALE_DAYS_KEY])),
        )

    return for_each_batch(feed_df, checkpoint_path, update_rollup)


def _get_affected_days(trip_table: CrmTable, updates_df: DataFrame) -> set[date]:
    """Return the old and new pickup days of the trips that upserting ``updates_df`` would change."""
    existing_df = trip_table.read_ids(updates_df)
    joined_df = pack_into_struct(updates_df, "new").join(
        pack_into_struct(existing_df, "old"), EXTERNAL_ID_COL, "left"
    )
    changes_df = joined_df.filter(supersedes_sql("new", "old"))
    pickups_df = changes_df.select(
        F.explode(F.array(f"old.{PICKUP_COL}", f"new.{PICKUP_COL}")).alias(PICKUP_COL)
    )
    return collect_distinct_days(pickups_df, PICKUP_COL)
