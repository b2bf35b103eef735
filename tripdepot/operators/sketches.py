"""Approximate percentiles (KLL) and distinct counts (HLL), for when exact results are too costly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tripdepot.functions.identity import trip_hash
from tripdepot.functions.times import bucket_start, month_of
from tripdepot.operators.percentiles import Fraction, exact_fraction
from tripdepot.schema import (
    DISTANCE_COL,
    LOCATION_COL,
    DECIMAL_TYPE,
    PICKUP_COL,
    ROLLUP_SCHEMA,
    ROLLUP_KEY,
    TAG_COL,
    build_schema,
)
from tripdepot.scratch import checkpoint

DISTANCE_SKETCH_SCHEMA = build_schema(
    *(ROLLUP_SCHEMA[key] for key in ROLLUP_KEY), sketch=BinaryType()
)

# A KLL sketch with this k stays under about 20 KB and has a rank error of about 0.4%.
_KLL_K = 800
# 2^16 HyperLogLog registers take at most 64 KB and have a standard error of 0.4%.
_HLL_BITS = 16
# Pre-merge sketches in groups of 1,000 partitions so that no single task receives them all.
_TASK_GROUP_SQL = "spark_partition_id() DIV 1000"


def _kll_sketch_agg(column: str, k: int) -> Column:
    """Build a KLL sketch of a scale-2 decimal column, stored losslessly as integer hundredths."""
    return F.kll_sketch_agg_bigint((F.col(column) * 100).cast("long"), k).alias(
        "sketch"
    )


def _estimate_quantile(fraction: Fraction) -> Column:
    hundredths = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(float(exact_fraction(fraction)))
    )
    estimate = (hundredths.cast("decimal(20,0)") / 100).cast(DECIMAL_TYPE)
    return F.when(F.kll_sketch_get_n_bigint("sketch") > 0, estimate).alias("estimate")


def estimate_percentiles(
    df: DataFrame, column: str, fractions: Sequence[Fraction], rank_error: float = 0.001
) -> DataFrame:
    """Estimate the percentile of a trip measure at each fraction, to within ``rank_error``."""
    # The rank error is within 3 / k at 99% confidence; apply a 4x safety margin.
    k = round(12 / rank_error)
    partial_df = (
        df.select(column)
        .groupBy(F.expr(_TASK_GROUP_SQL))
        .agg(_kll_sketch_agg(column, k))
    )
    merged_df = partial_df.agg(F.kll_merge_agg_bigint("sketch", k).alias("sketch"))
    estimates = [
        F.struct(F.lit(fraction).alias("fraction"), _estimate_quantile(fraction))
        for fraction in sorted(set(map(exact_fraction, fractions)))
    ]
    return merged_df.select("sketch", F.inline(F.array(*estimates))).select(
        "fraction", F.kll_sketch_get_n_bigint("sketch").alias("value_count"), "estimate"
    )


def filter_by_approx_percentile(
    df: DataFrame, column: str, fraction: Fraction, rank_error: float = 0.001
) -> DataFrame:
    """Return the rows at or above an approximate percentile, adding the estimate as ``cutoff``."""
    estimate = (
        estimate_percentiles(df, column, [fraction], rank_error).collect()[0].estimate
    )
    cutoff = F.lit(estimate).cast(df.schema[column].dataType)
    return df.filter(F.col(column) >= cutoff).withColumn("cutoff", cutoff)


def build_daily_distance_sketches(trips_df: DataFrame) -> DataFrame:
    """Build a mergeable KLL sketch of trip distances for each location and day."""
    return (
        trips_df.filter(F.col(DISTANCE_COL).isNotNull())
        .groupBy(LOCATION_COL, bucket_start(PICKUP_COL).alias("bucket"))
        .agg(_kll_sketch_agg(DISTANCE_COL, _KLL_K))
    )


def estimate_monthly_distance_percentile(
    sketches_df: DataFrame, fraction: Fraction
) -> DataFrame:
    """Estimate a distance percentile per location and month without rescanning trips.

    ``sketches_df`` is the output of :func:`build_daily_distance_sketches`.
    """
    monthly_df = sketches_df.groupBy(
        LOCATION_COL, month_of("bucket").alias("pickup_month")
    ).agg(F.kll_merge_agg_bigint("sketch", _KLL_K).alias("sketch"))
    value_count = F.kll_sketch_get_n_bigint("sketch").alias("value_count")
    return monthly_df.select(
        LOCATION_COL, "pickup_month", value_count, _estimate_quantile(fraction)
    )


def estimate_distinct_trips(trips_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips per tag, plus a grand total row with a null tag."""
    # Exploding a one-element array keeps the hash in codegen; sketch arguments are interpreted.
    hashed_df = trips_df.select(TAG_COL, F.explode(F.array(trip_hash())).alias("trip"))
    # The per-tag and grand totals both reuse these sketches, so the trips are scanned once.
    partial_df = checkpoint(
        hashed_df.groupBy(TAG_COL, F.expr(_TASK_GROUP_SQL)).agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("trip", _HLL_BITS).alias("sketch"),
        )
    )
    merge_aggs = [
        F.expr("coalesce(sum(rows), 0) AS row_count"),
        F.expr("hll_union_agg(sketch) sketch"),
    ]
    per_tag_df = partial_df.groupBy(TAG_COL).agg(*merge_aggs)
    total_df = partial_df.agg(*merge_aggs)
    return per_tag_df.unionByName(total_df, allowMissingColumns=True).selectExpr(
        TAG_COL,
        "row_count",
        "least(row_count, hll_sketch_estimate(sketch)) AS distinct_trips",
    )
