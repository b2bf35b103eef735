"""Reports on CRM upload results: daily health, error summaries and records to retry.

An attempt with no response is treated as unsuccessful.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdepot.functions.times import day_of
from tripdepot.operators.joins import (
    BROADCAST_BYTES,
    skew_join_groups,
    estimate_row_bytes,
)
from tripdepot.operators.versions import get_latest_versions
from tripdepot.schema import EXTERNAL_ID_COL
from tripdepot.scratch import checkpoint_with_metrics

_UNSUCCESSFUL = "success IS NOT TRUE"


def compute_daily_health(
    results_df: DataFrame, max_failure_rate: float = 0.1
) -> DataFrame:
    """Return outcome counts and an ``alert`` for every day from the first attempt to the last.

    A day is 'silent' if it has no attempts, and 'failing' if its share of unsuccessful attempts
    exceeds ``max_failure_rate``.
    """
    per_upload_df = results_df.groupBy(
        day_of("attempted_at").alias("upload_day"), "upload_id"
    ).agg(
        F.expr("count(*) AS attempts"),
        F.expr("count_if(success) AS succeeded"),
        F.expr("count_if(NOT success) AS failed"),
        F.expr("count_if(success IS NULL) AS unanswered"),
    )
    count_cols = ("attempts", "succeeded", "failed", "unanswered")
    daily_df, date_range = checkpoint_with_metrics(
        per_upload_df.groupBy("upload_day").agg(
            F.count("upload_id").alias("uploads"),
            *(F.sum(name).alias(name) for name in count_cols),
        ),
        first=F.min("upload_day"),
        last=F.max("upload_day"),
    )
    days = F.sequence(
        *(F.lit(date_range[bound]).cast("date") for bound in ("first", "last"))
    )
    calendar_df = results_df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(days).alias("upload_day")
    )
    alert = (
        F.when(F.col("attempts") == 0, "silent")
        .when(F.col("failure_rate") > max_failure_rate, "failing")
        .otherwise("ok")
    )
    return (
        daily_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("upload_day")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("uploads", *count_cols)
            )
        )
        .withColumn("failure_rate", F.expr("try_divide(failed + unanswered, attempts)"))
        .withColumn("alert", alert)
    )


def summarize_errors(results_df: DataFrame) -> DataFrame:
    """Count unsuccessful attempts per day and error code, grouping those with no code under null."""
    return (
        results_df.filter(_UNSUCCESSFUL)
        .withColumn(
            "error_code", F.explode_outer(F.array_distinct("error_list.error_code"))
        )
        .groupBy(day_of("attempted_at").alias("upload_day"), "error_code")
        .agg(
            F.count("*").alias("result_count"),
            F.count_distinct(EXTERNAL_ID_COL).alias("trip_count"),
            F.count_distinct("upload_id").alias("upload_count"),
        )
    )


def find_unresolved_attempts(results_df: DataFrame) -> DataFrame:
    """For each ID whose latest attempt was unsuccessful, count attempts since its last success."""
    attempts_df = results_df.filter(F.col(EXTERNAL_ID_COL).isNotNull()).selectExpr(
        EXTERNAL_ID_COL,
        "struct(attempted_at, result_id) AS attempt",
        f"{_UNSUCCESSFUL} AS failed",
    )
    failure_stats_df = (
        attempts_df.groupBy(EXTERNAL_ID_COL)
        .agg(
            F.expr("count_if(failed) AS failures"),
            F.expr("max(IF(failed, NULL, attempt)) AS last_success"),
        )
        .filter("failures > 0")
    )
    return (
        skew_join_groups(
            attempts_df.filter("failed"),
            failure_stats_df,
            [EXTERNAL_ID_COL],
            size="failures",
        )
        .filter("last_success IS NULL OR attempt > last_success")
        .groupBy(EXTERNAL_ID_COL)
        .agg(
            F.count("*").alias("open_attempts"),
            F.max("attempt.attempted_at").alias("last_attempt"),
        )
    )


def build_retry_extract(
    results_df: DataFrame, feed_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Join :func:`find_unresolved_attempts` to each trip's latest version, which is the one to retry.

    If the unresolved IDs are small enough to broadcast, the feed is filtered to them in the scan
    stage, before any shuffle.
    """
    unresolved_df = find_unresolved_attempts(results_df)
    estimated_bytes = F.sum(estimate_row_bytes(unresolved_df.select(EXTERNAL_ID_COL)))
    unresolved_df, metrics = checkpoint_with_metrics(
        unresolved_df, bytes=estimated_bytes
    )
    if (metrics["bytes"] or 0) <= broadcast_bytes:
        feed_df = feed_df.join(
            F.broadcast(unresolved_df.select(EXTERNAL_ID_COL)), EXTERNAL_ID_COL, "semi"
        )
    return unresolved_df.join(
        get_latest_versions(feed_df).drop("changed_at"), EXTERNAL_ID_COL, "left"
    )
