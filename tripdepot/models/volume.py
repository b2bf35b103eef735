"""Forecast the number of trips per pickup location and day.

The forecast is the location's baseline daily count, multiplied by a weekday factor and a
month-of-year factor. The history can contain months that are missing or were loaded twice, so days
with anomalous volume are down-weighted.

Trips are aggregated to counts per location and day in a single scan. Only the fleet-wide daily
totals, one value per day of history, are collected to the driver.
"""

from statistics import median_high

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripdepot.frames import from_rows
from tripdepot.functions.times import day_of
from tripdepot.periods import Period
from tripdepot.schema import LOCATION_COL, PICKUP_COL
from tripdepot.scratch import checkpoint

# Pseudo-counts that shrink each factor towards 1, as if this many extra trips showed no effect.
FLEET_PRIOR_TRIPS = 100
LOCATION_PRIOR_TRIPS = 500
# The largest relative change in fleet volume attributed to seasonality or weather.
SEASONAL_AMPLITUDE = 0.45


def forecast_volume(trips: DataFrame, history: Period, horizon: Period) -> DataFrame:
    """Return ``predicted_trips`` and ``actual_trips`` per known location and day of ``horizon``."""
    counts_df = checkpoint(
        trips.where(
            F.col(LOCATION_COL).isNotNull()
            & (history.holds(PICKUP_COL) | horizon.holds(PICKUP_COL))
        )
        .groupBy(LOCATION_COL, day_of(PICKUP_COL).alias("pickup_day"))
        .agg(F.count("*").alias("trips"))
    )
    predicted_df = _predict_daily_trips(
        counts_df.where(history.holds("pickup_day")), history, horizon
    )
    return predicted_df.join(
        counts_df, [LOCATION_COL, "pickup_day"], "left"
    ).selectExpr(
        LOCATION_COL,
        "pickup_day",
        "coalesce(trips, 0) AS actual_trips",
        "predicted_trips",
    )


def _predict_daily_trips(
    counts_df: DataFrame, history: Period, horizon: Period
) -> DataFrame:
    fleet_totals = _compute_fleet_totals(counts_df, history)
    weights = _compute_day_weights(fleet_totals)
    horizon_days = pd.DatetimeIndex(horizon.days())
    factors = _compute_calendar_factors(
        fleet_totals, weights, fleet_totals.index.union(horizon_days)
    )
    calendar_rows = [
        (day.date(), day.weekday(), float(factors[day])) for day in horizon_days
    ]
    calendar_df = from_rows(
        counts_df.sparkSession,
        calendar_rows,
        "pickup_day date, weekday int, factor double",
    )
    return (
        _compute_weekday_rates(counts_df, factors[fleet_totals.index], weights)
        .join(F.broadcast(calendar_df), "weekday")
        .selectExpr(LOCATION_COL, "pickup_day", "rate * factor AS predicted_trips")
    )


def _compute_fleet_totals(counts_df: DataFrame, history: Period) -> pd.Series:
    """Return the total trips across all locations for each day of ``history``."""
    totals = dict(counts_df.groupBy("pickup_day").sum("trips").collect())
    days = history.days()
    return pd.Series([totals.get(day, 0) for day in days], pd.DatetimeIndex(days))


def _compute_day_weights(fleet_totals: pd.Series) -> pd.Series:
    """Return a weight per day that discounts anomalous days and months.

    The weight is near 1 when noise or seasonality explains the volume, and decays smoothly beyond.
    """

    def compute_weight(observed: pd.Series, expected: pd.Series) -> pd.Series:
        tolerance = np.maximum(SEASONAL_AMPLITUDE * expected, 3 * np.sqrt(expected) + 3)
        return 1 / (1 + ((observed - expected) / tolerance) ** 6)

    months = fleet_totals.groupby(fleet_totals.index.to_period("M"))
    daily_baseline = median_high([mean for mean in months.mean() if mean > 0] or [0])
    month_weights = compute_weight(
        months.transform("sum"), daily_baseline * months.transform("size")
    )

    def weighted_median(totals: pd.Series) -> float:
        return np.quantile(
            totals, 0.5, weights=month_weights[totals.index], method="inverted_cdf"
        )

    return month_weights * compute_weight(
        fleet_totals,
        fleet_totals.groupby(fleet_totals.index.weekday).transform(weighted_median),
    )


def _compute_calendar_factors(
    fleet_totals: pd.Series, weights: pd.Series, days: pd.DatetimeIndex
) -> pd.Series:
    """Return the expected volume on each of ``days`` relative to the average day in ``fleet_totals``."""
    factors = pd.Series(1.0, days)
    for unit in ("weekday", "month"):
        expected = (
            np.average(fleet_totals, weights=weights) * factors[fleet_totals.index]
        )
        weighted_counts = pd.DataFrame(
            {"seen": weights * fleet_totals, "expected": weights * expected}
        )
        totals = (
            weighted_counts.groupby(getattr(fleet_totals.index, unit)).sum()
            + FLEET_PRIOR_TRIPS
        )
        effect = totals["seen"] / totals["expected"]
        factors *= effect.reindex(getattr(days, unit), fill_value=1.0).to_numpy()
    return factors


def _compute_weekday_rates(
    counts_df: DataFrame, factors: pd.Series, weights: pd.Series
) -> DataFrame:
    """Return the expected trips per location and weekday at a calendar factor of 1.

    ``factors`` and ``weights`` have an entry for each day of the history.
    """
    exposure = [
        float((weights * factors)[factors.index.weekday == day].sum())
        for day in range(7)
    ]
    weight_rows = zip(weights.index.date, weights.tolist())
    weights_df = from_rows(
        counts_df.sparkSession, weight_rows, "pickup_day date, weight double"
    )
    counts_df = counts_df.join(F.broadcast(weights_df), "pickup_day")
    totals = [
        F.expr(f"sum(IF(weekday(pickup_day) = {n}, weight * trips, 0))")
        for n in range(7)
    ]
    observed_df = counts_df.groupBy(LOCATION_COL).agg(
        F.posexplode(F.array(*totals)).alias("weekday", "trips")
    )

    base_rate = F.sum("trips").over(Window.partitionBy(LOCATION_COL)) / sum(exposure)
    expected = base_rate * F.get(F.lit(exposure), "weekday")
    weekday_factor = (F.col("trips") + LOCATION_PRIOR_TRIPS) / (
        expected + LOCATION_PRIOR_TRIPS
    )
    return observed_df.select(
        LOCATION_COL, "weekday", (base_rate * weekday_factor).alias("rate")
    )
