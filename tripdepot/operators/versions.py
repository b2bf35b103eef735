"""Deduplicate trip feed versions, upsert them into CRM records, and reconcile feed and CRM.

A trip's latest version is the one with the greatest ``changed_at``, with ties broken by the highest
``change_id``. Rows with the same ``change_id`` are duplicate deliveries of one version.

Spark cannot push TIMESTAMP_NTZ filters down to Parquet. A feed should therefore also have the DATE
columns ``changed_on`` and ``pickup_date``, as a ``FeedTable`` does. Filters use these columns when
they are present.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdepot.functions.times import day_of, is_on_days
from tripdepot.operators.joins import broadcast_full_join
from tripdepot.periods import Period
from tripdepot.schema import (
    CHANGED_ON_COL,
    CRM_TRIP_SCHEMA,
    EXTERNAL_ID_COL,
    FEED_SCHEMA,
    PICKUP_COL,
    PICKUP_DATE_COL,
)

_VERSION_ORDER_COLS = ("changed_at", "change_id")
_VERSION_COLS = ("change_id", "changed_at", *CRM_TRIP_SCHEMA.names)


def without_id(feed: DataFrame) -> DataFrame:
    """Return the rows with a null external ID, which cannot be upserted."""
    return feed.filter(F.col(EXTERNAL_ID_COL).isNull())


def _filter_by_days(
    feed: DataFrame, timestamp_col: str, date_col: str, days: Collection[date]
) -> DataFrame:
    return feed.filter(
        is_on_days(date_col if date_col in feed.columns else timestamp_col, days)
    )


def filter_by_change_date(feed: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the versions whose change date is in ``days``."""
    return _filter_by_days(feed, "changed_at", CHANGED_ON_COL, days)


def filter_by_pickup_period(feed: DataFrame, period: Period) -> DataFrame:
    """Return all versions with a pickup time in ``period``, including superseded ones."""
    return _filter_by_days(feed, PICKUP_COL, PICKUP_DATE_COL, period.days())


def _drop_null_ids(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col(EXTERNAL_ID_COL).isNotNull())


def _latest_version_agg() -> Column:
    """Select the latest version. Unlike a window, an aggregate reduces skewed IDs before the shuffle."""
    return F.max_by(F.struct(*_VERSION_COLS), F.struct(*_VERSION_ORDER_COLS)).alias(
        "current"
    )


def get_latest_versions(feed: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest version of each ID within each group defined by ``group_cols``."""
    latest = (
        _drop_null_ids(feed)
        .groupBy(*group_cols, EXTERNAL_ID_COL)
        .agg(_latest_version_agg())
    )
    return latest.select(*group_cols, EXTERNAL_ID_COL, "current.*")


def get_latest_versions_in_period(feed: DataFrame, period: Period) -> DataFrame:
    """Return the latest version of each trip if its pickup time is in ``period``.

    A correction can move a trip into or out of the period, so that filter must follow deduplication.
    Two bounds from the versions in the period can be pushed down instead: their ID range, which is
    narrow because IDs increase over time, and their earliest change date, since no older version
    can supersede them.
    """
    min_id, max_id, min_change_date = (
        filter_by_pickup_period(feed, period)
        .agg(
            F.min(EXTERNAL_ID_COL), F.max(EXTERNAL_ID_COL), F.min(day_of("changed_at"))
        )
        .first()
    )
    candidates = feed.filter(
        F.col(EXTERNAL_ID_COL).between(F.lit(min_id), F.lit(max_id))
    )
    if CHANGED_ON_COL in feed.columns:
        candidates = candidates.filter(F.col(CHANGED_ON_COL) >= F.lit(min_change_date))
    return get_latest_versions(candidates).filter(period.holds(PICKUP_COL))


def summarize_version_history(feed: DataFrame) -> DataFrame:
    """Return the latest version of each ID with its version and delivery counts."""
    versions = (
        _drop_null_ids(feed)
        .groupBy(*FEED_SCHEMA.names)
        .agg(F.count("*").alias("deliveries"))
    )
    return (
        versions.groupBy(EXTERNAL_ID_COL)
        .agg(
            _latest_version_agg(),
            F.count("*").alias("version_count"),
            F.sum("deliveries").alias("delivery_count"),
        )
        .select(EXTERNAL_ID_COL, "current.*", "version_count", "delivery_count")
    )


def pack_into_struct(df: DataFrame, struct_name: str) -> DataFrame:
    """Pack all columns except the ID into a struct, which is null if unmatched in an outer join."""
    value_cols = [column for column in df.columns if column != EXTERNAL_ID_COL]
    return df.select(EXTERNAL_ID_COL, F.struct(*value_cols).alias(struct_name))


def supersedes_sql(new: str, old: str) -> str:
    """Return a SQL predicate: struct ``new`` has a later version than ``old``, or ``old`` has none."""
    new_key, old_key = (
        ", ".join(f"{side}.{name}" for name in _VERSION_ORDER_COLS)
        for side in (new, old)
    )
    return f"({old}.change_id IS NULL OR ({new_key}) > ({old_key}))"


def upsert_versions(
    records: DataFrame,
    versions: DataFrame,
    run_id: str,
    newer_only: bool = False,
    are_few: bool = False,
) -> DataFrame:
    """Upsert one version per ID into ``records``, marking the written rows with ``run_id``.

    A version overwrites all trip columns, even with nulls. The staff note is preserved.

    Args:
        newer_only: Apply a version only if it supersedes the record's stored feed version.
        are_few: Whether ``versions`` has been counted and is small enough to broadcast.
    """
    old = pack_into_struct(records, "old")
    new = pack_into_struct(versions, "new")
    joined = (
        broadcast_full_join(old, new, EXTERNAL_ID_COL)
        if are_few
        else old.join(new, EXTERNAL_ID_COL, "full")
    )
    upsert_condition = "new IS NOT NULL" + (
        f" AND {supersedes_sql('new', 'old')}" if newer_only else ""
    )
    return joined.withColumns(
        {"applies": F.expr(upsert_condition), "run": F.lit(run_id)}
    ).selectExpr(
        EXTERNAL_ID_COL,
        *(f"IF(applies, new.{name}, old.{name}) AS {name}" for name in _VERSION_COLS),
        "old.staff_note",
        "IF(old IS NULL, run, old.inserted_by) AS inserted_by",
        "IF(applies, run, old.synced_by) AS synced_by",
    )


def reconcile(feed: DataFrame, records: DataFrame) -> DataFrame:
    """Return the IDs that are 'missing' from the CRM, 'extra' in it, or 'different' from the feed."""
    feed_df = pack_into_struct(
        get_latest_versions(feed).select(EXTERNAL_ID_COL, *CRM_TRIP_SCHEMA.names),
        "feed",
    )
    crm_df = pack_into_struct(
        records.select(EXTERNAL_ID_COL, *CRM_TRIP_SCHEMA.names), "crm"
    )
    problem_sql = "IF(crm IS NULL, 'missing', IF(feed IS NULL, 'extra', 'different'))"
    diff_cols_sql = ", ".join(
        f"IF(feed.{n} <=> crm.{n}, NULL, '{n}')" for n in CRM_TRIP_SCHEMA.names
    )
    return (
        feed_df.join(crm_df, EXTERNAL_ID_COL, "full")
        .filter("NOT feed <=> crm")
        .withColumn("problem", F.expr(problem_sql))
        .selectExpr(
            EXTERNAL_ID_COL,
            "problem",
            f"IF(problem = 'different', concat_ws(',', {diff_cols_sql}), NULL) AS differing_columns",
            "feed.total_amount AS feed_total",
            "crm.total_amount AS crm_total",
        )
    )
