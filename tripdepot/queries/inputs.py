"""Input readers and table seeding helpers for the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdepot.periods import Month
from tripdepot.plans.crm_sync import CrmSync
from tripdepot.schema import (
    CRM_RECORD_SCHEMA,
    FEED_SCHEMA,
    SOURCE_FILE_COL,
    SOURCE_ROW_SCHEMA,
    TAGGED_TRIP_SCHEMA,
)
from tripdepot.scratch import create_scratch_dir
from tripdepot.sources.input_folder import read_input
from tripdepot.sources.month_files import LandingTableSource
from tripdepot.sources.warehouse import Warehouse

# Default year range for jobs (inclusive).
YEARS = (2022, 2023)


def loaded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips loaded by previous runs."""
    return read_input(spark, data_dir, "loaded_trips", TAGGED_TRIP_SCHEMA)


def read_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all source files, each with its source file name."""
    return read_input(spark, data_dir, "monthly_trips", SOURCE_ROW_SCHEMA)


def read_month_rows(spark: SparkSession, data_dir: str, month: Month) -> DataFrame:
    """Read the rows of one month's source file."""
    return read_source_rows(spark, data_dir).filter(
        F.col(SOURCE_FILE_COL) == month.file_name
    )


def get_landing_tables(spark: SparkSession, data_dir: str) -> LandingTableSource:
    """Return a landing table source for the currently published monthly files."""
    return LandingTableSource(
        read_input(spark, data_dir, "month_files"), read_source_rows(spark, data_dir)
    )


def trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip change feed for the CRM, including all versions and redeliveries."""
    return read_input(spark, data_dir, "trip_feed", FEED_SCHEMA)


def read_crm_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing CRM records."""
    return read_input(spark, data_dir, "crm_trips", CRM_RECORD_SCHEMA)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, with_rollup: bool = False
) -> Warehouse:
    """Create a warehouse with its trip table seeded from :func:`loaded_trips`."""
    warehouse = create_empty_warehouse(spark)
    warehouse.trips.create().append(loaded_trips(spark, data_dir))
    if with_rollup:
        warehouse.rollup.refresh(warehouse.trips)
    return warehouse


def create_seeded_crm(spark: SparkSession, data_dir: str) -> CrmSync:
    """Create a ``CrmSync`` with its table seeded from :func:`read_crm_records`."""
    crm = CrmSync(spark, create_scratch_dir(spark))
    crm.table.start_from(read_crm_records(spark, data_dir))
    return crm
