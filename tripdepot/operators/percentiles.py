"""Exact continuous percentiles computed without collecting a group's values in one task.

Spark's ``percentile_cont`` merges all distinct values of a group in the memory of one task. This
module instead builds a histogram with fixed bins (the ``cell`` column), which is an ordinary
aggregation with a map-side combine. Cumulative counts identify the bin containing the target rank.
If that bin has more than one distinct value, further passes subdivide it until the rank resolves
to a single value.

Below 1,000 the bins are narrower than 0.01, so distances and fares usually resolve in one pass.
A task processes at most one group's bins, whose number is bounded regardless of the row count.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdepot.frames import from_rows
from tripdepot.operators.joins import (
    BROADCAST_BYTES,
    skew_join_groups,
    estimate_row_bytes,
)
from tripdepot.scratch import checkpoint_with_metrics

Fraction = float | str | Decimal

SLICES = 65_536

_FRACTION_TYPE = "decimal(16,15)"

# Linear bins (128 per unit) for absolute values below 1,000; log bins (256 per doubling) beyond.
_BIN_SQL = """CASE
    WHEN abs(number) < 1000 THEN floor(number * 128)
    WHEN isnan(number) THEN 1000001
    ELSE CAST(signum(number) * least(128001 + log2(abs(number) / 1000) * 256, 1e6) AS BIGINT)
END"""

_RANK_POSITION_SQL = "(fraction * greatest(value_count - 1, 0))"


def compute_percentiles(
    frame: DataFrame,
    value_col: Column | str,
    fractions: Sequence[Fraction],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact percentiles of a numeric column, with one row per ``by`` group and fraction.

    Null keys form their own group. Without ``by``, there is one row per fraction even if ``frame``
    is empty. ``weight`` names a frequency column: the number of rows each input row represents.

    Returns:
        The ``by`` columns, ``fraction`` and

        * ``row_count``, the group's row count, and ``value_count``, its non-null count n;
        * ``threshold``, interpolated at position ``fraction * (n - 1)`` of the sorted values;
        * ``cutoff``, the smallest value at or above the threshold, in the input column's type;
        * ``reached_count``, the number of rows at or above the threshold.
    """
    values = _bin_values(frame, value_col, by, weight)
    cells = _build_histogram(values, *by, "cell")
    if not by:
        empty_bin_df = frame.sparkSession.sql("SELECT 0L AS size")
        cells = cells.unionByName(empty_bin_df, allowMissingColumns=True)
    group_conditions = [F.expr(f"`value_{key}` <=> `{key}`") for key in by]
    return _search_ranks(values, cells, by, fractions, group_conditions)


def compute_cumulative_percentiles(
    frame: DataFrame,
    value_col: Column | str,
    fractions: Sequence[Fraction],
    step: str,
    last_step: int,
    weight: str | None = None,
) -> DataFrame:
    """Compute percentiles over all rows up to and including each value of the integer ``step``.

    Only bin counts are carried forward to later steps; rows are never replicated. The result
    covers the first non-empty step through ``last_step``. See :func:`compute_percentiles` for the
    output columns.
    """
    values = _bin_values(frame, value_col, [step], weight)
    cumulative_window = Window.partitionBy("cell").orderBy(step)
    valid_through_step = F.lead(step, default=last_step + 1).over(cumulative_window) - 1
    cells = (
        _build_histogram(values, step, "cell")
        .select(
            "cell",
            F.sequence(step, valid_through_step).alias(step),
            F.sum("size").over(cumulative_window).alias("size"),
            F.min("low").over(cumulative_window).alias("low"),
            F.max("high").over(cumulative_window).alias("high"),
        )
        .withColumn(step, F.explode(step))
    )
    return _search_ranks(
        values, cells, [step], fractions, [F.expr(f"`value_{step}` <= `{step}`")]
    )


def compute_column_percentiles(
    frame: DataFrame, columns: Sequence[str], fractions: Sequence[Fraction]
) -> DataFrame:
    """Run :func:`compute_percentiles` on several columns in one scan, keyed by ``measure``."""
    values = frame.unpivot([], list(columns), "measure", "amount").withColumn(
        "copies", F.lit(1)
    )
    placeholder_rows = [(name, None, 0) for name in columns]
    values = values.unionByName(
        from_rows(frame.sparkSession, placeholder_rows, values.schema)
    )
    return compute_percentiles(
        values, "amount", fractions, by=["measure"], weight="copies"
    )


def cutoff(frame: DataFrame, column: str, fraction: Fraction) -> Decimal | float | None:
    """Return the smallest ``column`` value at or above the percentile, or None if there is none."""
    return (
        compute_percentiles(frame, column, [fraction])
        .select("cutoff")
        .collect()[0]
        .cutoff
    )


def filter_by_percentile(
    frame: DataFrame, column: str, fraction: Fraction
) -> DataFrame:
    """Return the rows where ``column`` is at or above the percentile, including ties.

    The column is compared directly with a literal of the same type to allow predicate pushdown.
    """
    return frame.filter(F.col(column) >= F.lit(cutoff(frame, column, fraction)))


def filter_by_group_percentile(
    frame: DataFrame, column: str, fraction: Fraction, by: Sequence[str]
) -> DataFrame:
    """Return rows where ``column`` is at or above its group's percentile, adding ``threshold``."""
    thresholds_df = compute_percentiles(frame, column, [fraction], by)
    thresholds_df = thresholds_df.select(*by, "threshold", "cutoff", "row_count")
    return (
        skew_join_groups(frame, thresholds_df, by, size="row_count")
        .filter(F.col(column) >= F.col("cutoff"))
        .drop("cutoff", "row_count")
    )


def exact_fraction(fraction: Fraction) -> Decimal:
    """Validate ``fraction`` and convert it to a Decimal, so that 0.9 * 10 is exactly 9."""
    decimal_fraction = Decimal(str(fraction))
    if not decimal_fraction.is_finite() or not 0 <= decimal_fraction <= 1:
        raise ValueError(
            f"A percentile's fraction lies between 0 and 1, not at {fraction}."
        )
    return decimal_fraction


def _bin_values(
    frame: DataFrame, value_col: Column | str, by: Sequence[str], weight: str | None
) -> DataFrame:
    values = frame.select(*by, value_col, weight or F.lit(1)).toDF(
        *by, "value", "weight"
    )
    numeric_df = values.selectExpr("*", "CAST(value AS DOUBLE) AS number")
    return numeric_df.selectExpr("*", f"{_BIN_SQL} AS cell").drop("number")


def _build_histogram(values: DataFrame, *keys: Column | str) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.expr("sum(weight) AS size"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )


def _search_ranks(
    values: DataFrame,
    cells: DataFrame,
    by: Sequence[str],
    fractions: Sequence[Fraction],
    group_conditions: list[Column],
) -> DataFrame:
    """Narrow the range around each target rank until it contains a single distinct value."""
    keys = [*by, "fraction"]
    fractions_sql = ", ".join(
        f"'{fraction:f}'" for fraction in sorted(set(map(exact_fraction, fractions)))
    )
    group_window = Window.partitionBy(*keys)
    candidates_df = cells.selectExpr(
        "*",
        f"explode(CAST(array({fractions_sql}) AS ARRAY<{_FRACTION_TYPE}>)) AS fraction",
    ).withColumns(
        {
            "row_count": F.sum("size").over(group_window),
            "value_count": F.expr("sum(IF(cell IS NULL, 0, size))").over(group_window),
            "below": F.lit(0),
            "next_value": F.lit(None),
        }
    )
    ranges_df = _select_range_containing_rank(candidates_df, keys)
    is_unresolved = F.expr("NOT low <=> high")
    values = values.withColumnsRenamed({key: f"value_{key}" for key in (*by, "cell")})
    join_condition = [
        *group_conditions,
        F.expr("value_cell = cell AND value BETWEEN low AND high"),
    ]
    while True:
        ranges_df, metrics = checkpoint_with_metrics(
            ranges_df,
            bytes=F.sum(F.when(is_unresolved, estimate_row_bytes(ranges_df))),
            low=F.min(F.when(is_unresolved, F.col("low"))),
            high=F.max(F.when(is_unresolved, F.col("high"))),
        )
        if not metrics["bytes"]:
            return _interpolate(ranges_df, by)
        join_hint = "broadcast" if metrics["bytes"] <= BROADCAST_BYTES else "merge"
        # Redundant with the join condition, but this filter can be pushed down to the scan.
        filtered_df = values.filter(
            F.col("value").between(metrics["low"], metrics["high"])
        )
        in_range_df = filtered_df.join(
            ranges_df.filter(is_unresolved).hint(join_hint), join_condition
        )
        ranges_df = ranges_df.filter(~is_unresolved).unionByName(
            _select_range_containing_rank(_subdivide_ranges(in_range_df, keys), keys)
        )


def _subdivide_ranges(in_range_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each range's rows by distinct value, or by equal-width bin above ``SLICES`` rows."""
    width_sql = "CAST(high - low AS DOUBLE)"
    sub_bin_sql = f"IF(size > {SLICES}, floor(CAST(value - low AS DOUBLE) / {width_sql} * {SLICES}), NULL)"
    exact_value_sql = f"IF(size > {SLICES}, NULL, value)"
    passthrough_cols = ("cell", "row_count", "value_count", "below", "next_value")
    binned_df = in_range_df.selectExpr(
        "*", f"{sub_bin_sql} AS piece", f"{exact_value_sql} AS single"
    )
    return _build_histogram(
        binned_df, *keys, *passthrough_cols, "piece", "single"
    ).drop("piece", "single")


def _select_range_containing_rank(
    ranges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """From each group and fraction's adjacent ranges, select the one containing the target rank.

    ``below`` is updated to the number of values below that range, and ``next_value`` to the first
    value above it. Nulls sort last, so the null range is selected only if a group has no non-null
    values.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("low"))
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    ranked_df = ranges_df.withColumns(
        {
            "below": F.col("below")
            + F.coalesce(F.sum("size").over(preceding_window), F.lit(0)),
            "next_value": F.coalesce(F.lead("low").over(ordered_window), "next_value"),
            "place": F.row_number().over(ordered_window),
        }
    )
    contains_rank = f"floor({_RANK_POSITION_SQL}) BETWEEN below AND below + size - 1"
    return ranked_df.filter(f"IF(value_count = 0, place = 1, {contains_rank})").drop(
        "place"
    )


def _interpolate(ranges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    needs_interpolation = f"{_RANK_POSITION_SQL} > below + size - 1 AND value_count > 0"
    fractional_part = (
        f"CAST({_RANK_POSITION_SQL} - floor({_RANK_POSITION_SQL}) AS {_FRACTION_TYPE})"
    )
    return ranges_df.selectExpr(
        *(f"`{key}`" for key in by),
        "fraction",
        "row_count",
        "value_count",
        f"IF({needs_interpolation}, low + (next_value - low) * {fractional_part}, low) AS threshold",
        f"IF({needs_interpolation}, next_value, low) AS cutoff",
        f"value_count - below - IF({needs_interpolation}, size, 0) AS reached_count",
    )
