"""Iterative per-group removal of extreme high outliers using Tukey's outer fence.

Each pass removes values above ``Q3 + 3 * (Q3 - Q1)``, recomputed over the remaining values. Rows
are first aggregated to a count per distinct value, which for meter readings leaves a few thousand
rows per group regardless of trip volume. The passes run on those counts, and a group is excluded
from later passes once it has converged.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdepot.operators.joins import skew_join_groups
from tripdepot.operators.percentiles import (
    Fraction,
    exact_fraction,
    compute_percentiles,
)
from tripdepot.scratch import checkpoint, checkpoint_with_metrics

IQR_MULTIPLIER = 3

_LOWER, _UPPER = Decimal("0.25"), Decimal("0.75")


def trim_outliers(
    df: DataFrame,
    column: str,
    by: str,
    fraction: Fraction,
    max_passes: int = 10,
) -> DataFrame:
    """Trim outliers from a decimal column within each group and summarize the remaining values.

    Returns:
        One row per group with non-null values: ``rounds`` (the number of passes that removed
        values), ``kept_count``, ``removed_count``, ``max_kept``, and ``threshold`` (the percentile
        of the remaining values at ``fraction``).
    """
    fraction = exact_fraction(fraction)
    decimal_type = df.schema[column].dataType
    scale_factor = 10**decimal_type.scale
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(by, column)
        .agg(F.count("*").alias("copies"))
        .select(
            by, (F.col(column) * scale_factor).cast("long").alias("units"), "copies"
        )
    )
    summary_df = _trim_iteratively(checkpoint(counts_df), by, fraction, max_passes)
    return summary_df.withColumns(
        {
            "max_kept": (F.col("max_kept").cast("decimal(20,0)") / scale_factor).cast(
                decimal_type
            ),
            "threshold": F.col("threshold") / scale_factor,
        }
    )


def _trim_iteratively(
    counts_df: DataFrame, by: str, fraction: Decimal, max_passes: int
) -> DataFrame:
    def quantile_sql(quantile: Decimal | int, column: str = "threshold") -> str:
        return f"max(IF(fraction = {quantile:f}, {column}, NULL))"

    history_df = None
    for _ in range(max_passes + 1):
        percentiles_df = compute_percentiles(
            counts_df, "units", [_LOWER, _UPPER, fraction, 1], [by], weight="copies"
        )
        stats_df, metrics = checkpoint_with_metrics(
            percentiles_df.groupBy(by).agg(
                F.expr("max(value_count) AS kept"),
                F.expr(f"{quantile_sql(1, 'cutoff')} AS largest"),
                F.expr(f"CAST({quantile_sql(fraction)} AS DOUBLE) AS threshold"),
                F.expr(
                    f"{quantile_sql(_UPPER)} + {IQR_MULTIPLIER} * ({quantile_sql(_UPPER)} - {quantile_sql(_LOWER)}) AS fence"
                ),
            ),
            unsettled=F.expr("count_if(largest > fence)"),
        )
        history_df = (
            stats_df if history_df is None else history_df.unionByName(stats_df)
        )
        if not metrics["unsettled"]:
            break
        joined_df = skew_join_groups(counts_df, stats_df, [by], size="kept")
        remaining_df = joined_df.filter("largest > fence AND units <= fence")
        counts_df = checkpoint(remaining_df.select(counts_df.columns))
    return history_df.groupBy(by).agg(
        F.expr("CAST(count(*) - 1 AS INT) AS rounds"),
        F.expr("min(kept) AS kept_count"),
        F.expr("max(kept) - min(kept) AS removed_count"),
        F.expr("min(largest) AS max_kept"),
        F.expr("min_by(threshold, kept) AS threshold"),
    )
