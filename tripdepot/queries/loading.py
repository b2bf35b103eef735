"""Jobs that load monthly files into the trip table.

An entire file is rejected if any row has a null pickup time, a flag that is too long, or a number
that does not fit the table schema. Rejected and missing months are logged, and the load continues.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripdepot.functions.tags import is_month_file
from tripdepot.operators.conform import detect_column_drift, conform_to_trip_schema
from tripdepot.operators.ledger import build_load_plan
from tripdepot.operators.long_trips import LONG_TRIP_QUANTILE
from tripdepot.operators.percentiles import filter_by_percentile
from tripdepot.periods import Month, Period, list_months
from tripdepot.plans.etl import record_audit, run_etl, process_load_requests
from tripdepot.plans.load import Mode, load_months
from tripdepot.plans.repair import (
    backfill_period,
    reload_changed_months,
    load_valid_rows,
)
from tripdepot.queries.inputs import (
    YEARS,
    create_empty_warehouse,
    get_landing_tables,
    loaded_trips,
    read_source_rows,
    create_seeded_warehouse,
)
from tripdepot.schema import (
    DISTANCE_COL,
    FARE_COL,
    SOURCE_FILE_COL,
    TAG_COL,
    TAGGED_TRIP_SCHEMA,
    build_schema,
)
from tripdepot.scratch import create_scratch_dir, scoped_scratch_dir
from tripdepot.sources.input_folder import read_input
from tripdepot.sources.month_files import MonthFolder
from tripdepot.sources.trip_table import TripTable
from tripdepot.threads import run_concurrently

log = logging.getLogger(__name__)


def _create_month_folder(
    spark: SparkSession, data_dir: str, years: tuple[int, int], parent_dir: str
) -> MonthFolder:
    file_names = [month.file_name for month in list_months(*years)]
    return get_landing_tables(spark, data_dir).to_folder(
        file_names, f"{parent_dir}/months"
    )


def batch_etl_run(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] = YEARS,
    mode: Mode = Mode.SKIP,
) -> DataFrame:
    """Run the full ETL on a directory of monthly files and return the stored daily rollup.

    This is the entry point for scheduled runs. It also writes the loaded months, an audit row per
    month, and a long-trip report.
    """
    with scoped_scratch_dir(spark) as scratch_dir:
        warehouse, source = run_concurrently(
            spark,
            lambda: create_seeded_warehouse(spark, data_dir),
            lambda: _create_month_folder(spark, data_dir, years, scratch_dir),
        )
        run_etl(warehouse, source, *years, mode)
    return warehouse.rollup.read()


def replace_etl_run(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Run the full ETL in Replace mode and return the refreshed rollup.

    Use this after the publisher has corrected files. The rollup is recomputed for every day
    covered by the old or new rows.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, with_rollup=True)
    run_etl(warehouse, get_landing_tables(spark, data_dir), *years, Mode.REPLACE)
    return warehouse.rollup.read()


def first_load(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Create the trip table, load it from a directory of monthly files, and return its rows."""
    trip_table = create_empty_warehouse(spark).trips
    with scoped_scratch_dir(spark) as scratch_dir:
        load_months(
            trip_table,
            _create_month_folder(spark, data_dir, years, scratch_dir),
            list_months(*years),
        )
    return trip_table.read()


def load_months_skip(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Incrementally load new months and return the resulting trip table.

    Months that are already loaded are skipped even if their files have changed, so this is cheap
    to run frequently.
    """
    trip_table = create_seeded_warehouse(spark, data_dir).trips
    load_months(
        trip_table, get_landing_tables(spark, data_dir), list_months(*years), Mode.SKIP
    )
    return trip_table.read()


def load_months_replace(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Overwrite each month from its current source file and return the resulting trip table.

    An empty file clears its month. A missing or invalid file leaves the existing rows unchanged.
    """
    trip_table = create_seeded_warehouse(spark, data_dir).trips
    load_months(
        trip_table,
        get_landing_tables(spark, data_dir),
        list_months(*years),
        Mode.REPLACE,
    )
    return trip_table.read()


def load_changed_months(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Return the same table as a Replace load, rewriting only the months whose files changed."""
    trip_table = create_seeded_warehouse(spark, data_dir).trips
    reload_changed_months(
        trip_table, get_landing_tables(spark, data_dir), list_months(*years)
    )
    return trip_table.read()


def trip_changes_after_replace(
    spark: SparkSession, data_dir: str, month: Month = Month(2022, 5)
) -> DataFrame:
    """Replace one month and return the added and removed trips with their stable IDs.

    Downstream systems can apply these changes instead of reloading the entire month.
    """
    trip_table = create_seeded_warehouse(spark, data_dir).trips
    previous_version = trip_table.version()
    load_months(trip_table, get_landing_tables(spark, data_dir), [month], Mode.REPLACE)
    return trip_table.changes_between(previous_version, trip_table.version())


def load_then_long_trips(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Load new months and return the long trips in the updated table."""
    return filter_by_percentile(
        load_months_skip(spark, data_dir, years), DISTANCE_COL, LONG_TRIP_QUANTILE
    )


def load_audit(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Load new months and return each month's audit row, excluding durations.

    The audit table records why each month was or was not loaded, and persists after logs expire.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    outcomes = load_months(
        warehouse.trips, get_landing_tables(spark, data_dir), list_months(*years)
    )
    run_id = record_audit(warehouse, outcomes)
    return warehouse.audit.rows([run_id]).select(
        TAG_COL,
        "status",
        "file_rows",
        "bad_rows",
        "table_rows",
        "first_pickup",
        "last_pickup",
    )


def run_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process load requests sequentially and return the outcome per request and month.

    A request with an invalid year range produces a single 'invalid' row and changes nothing. Each
    valid request sees the changes made by earlier requests.
    """
    return process_load_requests(
        create_seeded_warehouse(spark, data_dir),
        get_landing_tables(spark, data_dir),
        read_input(spark, data_dir, "load_requests"),
    )


def month_load_plan(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Return a dry-run plan with each month's action in Skip and Replace mode."""
    listing_df = read_input(spark, data_dir, "month_files")
    return build_load_plan(
        list_months(*years), listing_df, loaded_trips(spark, data_dir)
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows, quarantine invalid rows, and return counts by source file and outcome.

    Use this when a few invalid rows would otherwise cause an entire month to be rejected.
    """
    scratch_dir = create_scratch_dir(spark)
    trip_table = TripTable(
        spark,
        f"{scratch_dir}/trips",
        build_schema(*TAGGED_TRIP_SCHEMA, source_file=StringType()),
    )
    source_df = read_source_rows(spark, data_dir)
    quarantine = load_valid_rows(
        trip_table, source_df, f"{scratch_dir}/quarantine", run="all-files"
    )
    loaded_df = trip_table.read().select(
        SOURCE_FILE_COL, F.lit("loaded").alias("outcome"), FARE_COL
    )
    rejected_df = quarantine.read().select(
        SOURCE_FILE_COL, F.col("reason").alias("outcome")
    )
    return (
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(SOURCE_FILE_COL, "outcome")
        .agg(F.count("*").alias("row_count"), F.sum(FARE_COL).alias("sum_fare"))
    )


def backfill_table_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2022, 1, 10),
    end: date = date(2022, 2, 10),
) -> DataFrame:
    """Backfill trips picked up in ``[start, end)`` from all files and return the trip table.

    Filtering on pickup time also includes matching trips from other months' files. Invalid source
    rows are dropped individually and logged.
    """
    period = Period(start, end)
    trip_table = create_seeded_warehouse(spark, data_dir).trips
    backfill_period(trip_table, read_source_rows(spark, data_dir), period)
    return trip_table.read()


def union_drifted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform current and archived files to the trip schema and union them without rejecting rows.

    Values that do not fit the schema become null. Archived rows keep the tag stored in their file.
    """
    current_df = _read_layout(spark, data_dir, "monthly_trips").filter(
        is_month_file(SOURCE_FILE_COL)
    )
    return conform_to_trip_schema(current_df).unionByName(
        conform_to_trip_schema(_read_layout(spark, data_dir, "archive_trips"))
    )


def _read_layout(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    df = read_input(spark, data_dir, table_name)
    if drift := detect_column_drift(df.schema):
        log.warning(
            "%s: missing %s, unknown %s", table_name, drift.missing, drift.unknown
        )
    return df
