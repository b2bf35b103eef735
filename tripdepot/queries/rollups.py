"""Jobs that build and incrementally refresh passenger and fare rollups per pickup location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripdepot.operators.conform import conform_checked
from tripdepot.operators.long_trips import LONG_TRIP_QUANTILE
from tripdepot.operators.percentiles import Fraction, filter_by_percentile
from tripdepot.operators.rollup import (
    build_rollup,
    build_multi_width_rollup,
    compute_location_totals,
)
from tripdepot.periods import Month, list_months
from tripdepot.plans.file_checks import validate_files
from tripdepot.plans.load import Mode, append_valid_files, load_months
from tripdepot.plans.repair import preview_rollup_changes
from tripdepot.queries.inputs import (
    YEARS,
    create_empty_warehouse,
    get_landing_tables,
    loaded_trips,
    read_month_rows,
    create_seeded_warehouse,
)
from tripdepot.schema import DISTANCE_COL


def daily_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily rollup of the trip table and return the stored rows.

    There is one row per location and day, with the total and maximum passenger count and the
    total, maximum and minimum fare.
    """
    return (
        create_empty_warehouse(spark)
        .rollup.create_from(loaded_trips(spark, data_dir))
        .read()
    )


def location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time aggregates per location from the materialized daily rollup."""
    return compute_location_totals(daily_location_rollup(spark, data_dir))


def long_trip_rollup(
    spark: SparkSession, data_dir: str, fraction: Fraction = LONG_TRIP_QUANTILE
) -> DataFrame:
    """Build the daily rollup for long trips only."""
    return build_rollup(
        filter_by_percentile(loaded_trips(spark, data_dir), DISTANCE_COL, fraction)
    )


def rollup_other_widths(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[str] = ("hour", "week", "month"),
) -> DataFrame:
    """Build the rollup for each of the given time bucket widths.

    Weeks start on Monday.
    """
    return build_multi_width_rollup(loaded_trips(spark, data_dir), widths)


def rollup_refresh_after_append(
    spark: SparkSession, data_dir: str, month: Month = Month(2023, 2)
) -> DataFrame:
    """Append one monthly file, refresh the affected days and return the stored rollup.

    Late-arriving trips in the file are added to days that were already aggregated.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, with_rollup=True)
    append_valid_files(
        warehouse.trips, conform_checked(read_month_rows(spark, data_dir, month))
    )
    warehouse.rollup.refresh(warehouse.trips)
    return warehouse.rollup.read()


def rollup_refresh_after_delete(
    spark: SparkSession, data_dir: str, tag: str = "22-08"
) -> DataFrame:
    """Delete one tag's trips, refresh the affected days and return the stored rollup.

    Maxima and minima are recomputed without the deleted trips, and days left empty are removed.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, with_rollup=True)
    warehouse.trips.delete([tag])
    warehouse.rollup.refresh(warehouse.trips)
    return warehouse.rollup.read()


def live_rollup(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Return the stored rollup combined with the trips loaded since its last refresh."""
    warehouse = create_seeded_warehouse(spark, data_dir, with_rollup=True)
    load_months(
        warehouse.trips,
        get_landing_tables(spark, data_dir),
        list_months(*years),
        Mode.SKIP,
    )
    return warehouse.rollup.read_live(warehouse.trips)


def rollup_changes_after_replace(
    spark: SparkSession, data_dir: str, month: Month = Month(2022, 5)
) -> DataFrame:
    """Return the rollup rows added, changed or removed by reloading a month from its current file.

    Only these rows need to be sent to downstream copies. A rejected file produces no changes.
    """
    incoming_df = conform_checked(read_month_rows(spark, data_dir, month))
    is_accepted = all(check.passed for check in validate_files(incoming_df).values())
    trip_table = create_seeded_warehouse(spark, data_dir).trips
    changes_df = preview_rollup_changes(trip_table, month.tag, incoming_df)
    return changes_df if is_accepted else changes_df.limit(0)
