"""Load summaries and completeness checks for the trip table, by file, month and day."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdepot.frames import from_rows
from tripdepot.functions.identity import trip_hash
from tripdepot.functions.tags import PICKUP_IN_TAG_MONTH
from tripdepot.functions.times import day_of, month_of
from tripdepot.periods import Month, Period
from tripdepot.schema import FARE_COL, FLAG_COL, PICKUP_COL, TAG_COL

# Number of preceding weeks averaged into each weekday's baseline volume.
BASELINE_WEEKS = 4


def _pickup_range_aggs() -> list[Column]:
    return [
        F.min(PICKUP_COL).alias("first_pickup"),
        F.max(PICKUP_COL).alias("last_pickup"),
    ]


def summarize_by_file(trips_df: DataFrame) -> DataFrame:
    """Return the row count and pickup time range for each tag."""
    return trips_df.groupBy(TAG_COL).agg(
        F.count("*").alias("trip_count"), *_pickup_range_aggs()
    )


def compute_control_totals(trips_df: DataFrame) -> DataFrame:
    """Compute per-tag control totals to detect missing, duplicated or modified rows in a copy."""
    return trips_df.groupBy(TAG_COL).agg(
        F.count("*").alias("trip_count"),
        F.count(FLAG_COL).alias("flag_count"),
        *_pickup_range_aggs(),
        F.sum(FARE_COL).alias("sum_fare"),
    )


def compute_checksums(trips_df: DataFrame) -> DataFrame:
    """Compute each tag's row count and order-independent checksum (the sum of its row hashes)."""
    checksum = F.sum(trip_hash().cast("decimal(28,0)"))
    return trips_df.groupBy(TAG_COL).agg(
        F.count("*").alias("trip_count"), checksum.alias("checksum")
    )


def summarize_by_month(trips_df: DataFrame) -> DataFrame:
    """Return the row count, distinct tag count and pickup time range for each pickup month."""
    return trips_df.groupBy(month_of(PICKUP_COL).alias("pickup_month")).agg(
        F.count("*").alias("trip_count"),
        F.count_distinct(TAG_COL).alias("tag_count"),
        *_pickup_range_aggs(),
    )


def build_load_plan(
    months: Sequence[Month], listing_df: DataFrame, trips_df: DataFrame
) -> DataFrame:
    """Return each month's published and loaded status, and its action in skip and replace mode."""
    manifest = [(month.tag, month.file_name) for month in months]
    requested_df = from_rows(
        trips_df.sparkSession, manifest, f"{TAG_COL} string, file_name string"
    )

    def flag_existing_keys(
        df: DataFrame, key: str, values: list[str], flag_col: str
    ) -> DataFrame:
        """Flag the ``values`` found in ``df``. Safe to broadcast: at most one row per month."""
        existing_df = df.filter(F.col(key).isin(values)).select(key).distinct()
        return F.broadcast(existing_df.withColumn(flag_col, F.lit(True)))

    listed_df = flag_existing_keys(
        listing_df, "file_name", [month.file_name for month in months], "is_listed"
    )
    loaded_df = flag_existing_keys(
        trips_df, TAG_COL, [month.tag for month in months], "is_loaded"
    )
    return (
        requested_df.join(listed_df, "file_name", "left")
        .join(loaded_df, TAG_COL, "left")
        .fillna(False)
        .selectExpr(
            TAG_COL,
            "file_name",
            "is_listed",
            "is_loaded",
            "IF(is_loaded, 'skip', IF(is_listed, 'load', 'missing')) AS skip_action",
            "IF(is_listed, IF(is_loaded, 'replace', 'load'), 'missing') AS replace_action",
        )
    )


def find_out_of_month_trips(trips_df: DataFrame) -> DataFrame:
    """Summarize each tag's trips in other pickup months, which replacing the tag also affects."""
    return (
        trips_df.filter(f"NOT {PICKUP_IN_TAG_MONTH}")
        .groupBy(TAG_COL, month_of(PICKUP_COL).alias("pickup_month"))
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct(day_of(PICKUP_COL)).alias("day_count"),
            F.sum(FARE_COL).alias("sum_fare"),
        )
    )


def find_coverage_gaps(trips_df: DataFrame, period: Period) -> DataFrame:
    """Find ranges of consecutive days in ``period`` with no trips from their own month's file.

    ``end_date`` is exclusive, so each range can be passed directly to a backfill.
    """
    in_month_df = trips_df.filter(period.holds(PICKUP_COL)).filter(PICKUP_IN_TAG_MONTH)
    covered_days_df = in_month_df.select(day_of(PICKUP_COL).alias("day")).distinct()
    # At most one row per day remains, so the broadcast and the unpartitioned window are safe.
    missing_days_df = period.calendar(trips_df.sparkSession, "day").join(
        F.broadcast(covered_days_df), "day", "anti"
    )
    gap_key = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    return (
        missing_days_df.withColumn("run", gap_key)
        .groupBy("run")
        .agg(
            F.min("day").alias("start_date"),
            F.date_add(F.max("day"), 1).alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
        )
        .drop("run")
    )


def detect_volume_anomalies(
    trips_df: DataFrame,
    period: Period,
    weeks: int = BASELINE_WEEKS,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Compare each day's trip count with the mean for that weekday over the preceding ``weeks``.

    A count below ``min_ratio`` times the mean suggests data loss; one above ``max_ratio`` times
    the mean suggests a duplicate load.
    """
    scan_period = Period(period.start - timedelta(weeks=weeks), period.end)
    daily_counts_df = (
        trips_df.filter(scan_period.holds(PICKUP_COL))
        .groupBy(day_of(PICKUP_COL).alias("day"))
        .count()
    )
    calendar_df = scan_period.calendar(trips_df.sparkSession, "day").withColumn(
        "count", F.lit(0)
    )
    count = F.col("trip_count")
    baseline = F.col("usual_count")
    alert = (
        F.when(count < baseline * min_ratio, "low")
        .when(count > baseline * max_ratio, "high")
        .otherwise("ok")
    )
    return (
        daily_counts_df.unionByName(calendar_df)
        .withColumn("weeks_on", F.explode(F.lit(list(range(weeks + 1)))))
        .groupBy(F.date_add("day", F.col("weeks_on") * 7).alias("pickup_day"))
        .agg(
            F.expr("sum(IF(weeks_on = 0, count, 0)) AS trip_count"),
            F.expr(f"sum(IF(weeks_on > 0, count, 0)) / {weeks} AS usual_count"),
        )
        .filter(period.holds("pickup_day"))
        .withColumn("alert", alert)
    )
