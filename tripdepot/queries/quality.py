"""Data quality reports for the source files and the trip table."""

from pyspark.sql import DataFrame, SparkSession

from tripdepot.operators.ledger import (
    summarize_by_file,
    find_out_of_month_trips,
    find_coverage_gaps,
    detect_volume_anomalies,
)
from tripdepot.operators.quality import build_quality_report, detect_schema_drift
from tripdepot.periods import Period, list_months
from tripdepot.plans.repair import compare_with_source
from tripdepot.queries.inputs import (
    YEARS,
    get_landing_tables,
    loaded_trips,
    read_source_rows,
)
from tripdepot.sources.input_folder import read_input


def loaded_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of each file loaded into the trip table."""
    return summarize_by_file(loaded_trips(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source file columns that a positional load would map to the wrong table column."""
    listing_df = read_input(spark, data_dir, "month_files")
    return detect_schema_drift(
        listing_df, read_input(spark, data_dir, "loaded_trips").columns
    )


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's validation failures and duplicates, and whether it would be accepted."""
    return build_quality_report(read_source_rows(spark, data_dir))


def republished_month_diff(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Compare each loaded month with its current source file to determine whether to replace it."""
    return compare_with_source(
        loaded_trips(spark, data_dir),
        get_landing_tables(spark, data_dir),
        list_months(*years),
    )


def tag_month_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per file, the trips dated outside that file's month.

    This shows which other months' aggregates change if the file is replaced or deleted.
    """
    return find_out_of_month_trips(loaded_trips(spark, data_dir))


def coverage_gaps(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Return the date ranges missing from the trip table.

    Trips from another month's file do not count toward a day's coverage.
    """
    return find_coverage_gaps(loaded_trips(spark, data_dir), Period.of_years(*years))


def daily_volume_alerts(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Return daily trip counts, flagging anomalies against recent counts for the same weekday.

    'low' suggests data loss and 'high' suggests a duplicate load.
    """
    return detect_volume_anomalies(
        loaded_trips(spark, data_dir), Period.of_years(*years)
    )
