"""Jobs that sync trips to the CRM without duplicates and validate the results."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdepot.operators.duplicates import find_duplicate_records
from tripdepot.operators.uploads import (
    compute_daily_health,
    summarize_errors,
    build_retry_extract,
)
from tripdepot.operators.versions import reconcile, summarize_version_history
from tripdepot.periods import Period, list_months
from tripdepot.plans.crm_extracts import (
    BATCH_SIZE,
    UploadBatches,
    process_backfill_requests,
)
from tripdepot.plans.crm_sync import CrmSync
from tripdepot.plans.load import Mode, load_months
from tripdepot.queries.inputs import (
    YEARS,
    read_crm_records,
    get_landing_tables,
    create_seeded_crm,
    create_seeded_warehouse,
    trip_feed,
)
from tripdepot.schema import EXTERNAL_ID_COL
from tripdepot.scratch import create_scratch_dir
from tripdepot.sources.input_folder import read_input

RUN_DAY = date(2023, 3, 15)


def crm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full trip feed into the CRM and return the resulting table.

    The latest version of each trip overwrites its record, including manual edits. Staff notes
    are preserved.
    """
    return create_seeded_crm(spark, data_dir).sync_all(trip_feed(spark, data_dir))


def crm_daily_sync(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Upsert one day's new and corrected trips and return the resulting CRM table.

    ``day`` filters on the change date, so corrections to older trips are also synced.
    """
    return create_seeded_crm(spark, data_dir).sync_day(trip_feed(spark, data_dir), day)


def crm_backfill_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 1, 10),
    end: date = date(2023, 2, 10),
) -> DataFrame:
    """Backfill trips picked up in ``[start, end)`` and return the resulting CRM table.

    Use this to recover from failed uploads. It is idempotent, and the range can safely be split
    across runs.
    """
    period = Period(start, end)
    return create_seeded_crm(spark, data_dir).backfill(
        trip_feed(spark, data_dir), period
    )


def crm_catch_up_runs(
    spark: SparkSession, data_dir: str, first_day: date = RUN_DAY, days: int = 7
) -> DataFrame:
    """Run a series of daily syncs in two invocations and return the run history.

    The second invocation resumes using only the state persisted by the first.
    """
    period = Period(first_day, first_day + timedelta(days=days))
    crm = create_seeded_crm(spark, data_dir)
    feed_df = trip_feed(spark, data_dir)
    crm.catch_up(feed_df, period, max_days=days // 2)
    return CrmSync(spark, crm.root).catch_up(feed_df, period)


def crm_sync_from_table(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] = YEARS,
    deleted_tag: str = "22-08",
) -> DataFrame:
    """Sync distinct trips before and after replacing and deleting months, and return the CRM copy.

    The second sync is incremental: it sends only added and removed trips, so unchanged trips
    keep ``sync_no`` 1.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    warehouse.crm_copy.sync(warehouse.trips)
    load_months(
        warehouse.trips,
        get_landing_tables(spark, data_dir),
        list_months(*years),
        Mode.REPLACE,
    )
    warehouse.trips.delete([deleted_tag])
    warehouse.crm_copy.sync(warehouse.trips)
    return warehouse.crm_copy.read()


def crm_delete_withdrawn(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Replace months, propagate trip deletions to the CRM, and label records as kept or deleted.

    A record is kept if any linked trip is still in the table, for example after a correction.
    """
    trip_table = create_seeded_warehouse(spark, data_dir).trips
    crm = create_seeded_crm(spark, data_dir)
    links_df = read_input(spark, data_dir, "trip_links")
    crm.delete_withdrawn(trip_table, links_df)
    load_months(
        trip_table,
        get_landing_tables(spark, data_dir),
        list_months(*years),
        Mode.REPLACE,
    )
    deleted_df = crm.delete_withdrawn(trip_table, links_df).withColumn(
        "sync_action", F.lit("deleted")
    )
    return (
        crm.table.records()
        .withColumn("sync_action", F.lit("kept"))
        .unionByName(deleted_df)
    )


def crm_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a single extract for all backfill requests and return a summary per request.

    Requested ranges can overlap, so trips are deduplicated and uploaded only once.
    """
    return process_backfill_requests(
        read_input(spark, data_dir, "backfill_requests"),
        trip_feed(spark, data_dir),
        read_crm_records(spark, data_dir),
        create_scratch_dir(spark),
    )


def crm_bulk_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write the latest trip versions to upload batches and return each trip's batch and position.

    Bulk uploads have a record limit. Batching also lets an interrupted upload resume from the
    batch where it stopped.
    """
    batches = UploadBatches(spark, create_scratch_dir(spark))
    batches.fill(trip_feed(spark, data_dir), batch_size)
    return batches.read().select(
        EXTERNAL_ID_COL, "change_id", "batch_no", "batch_position"
    )


def latest_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each trip with its version and delivery counts."""
    return summarize_version_history(trip_feed(spark, data_dir))


def crm_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CRM against the feed and return missing, mismatched and extra trips."""
    return reconcile(trip_feed(spark, data_dir), read_crm_records(spark, data_dir))


def crm_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate CRM records, each with the ID of the record to keep.

    An upsert cannot prevent these duplicates because manually entered records get their own IDs.
    """
    return find_duplicate_records(read_crm_records(spark, data_dir))


def upload_daily_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily upload metrics, flagging days with a high failure rate or no attempts."""
    return compute_daily_health(read_input(spark, data_dir, "upload_results"))


def upload_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unsuccessful uploads by day and error code."""
    return summarize_errors(read_input(spark, data_dir, "upload_results"))


def upload_retry_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each trip whose most recent upload did not succeed."""
    return build_retry_extract(
        read_input(spark, data_dir, "upload_results"), trip_feed(spark, data_dir)
    )
