"""Predict the expected fare of a trip, for detecting fare outliers.

Each tariff gets a base fare plus per-mile and per-minute rates, fitted by least absolute deviations
(LAD), which is robust to outliers in the history. Each tariff's rates are shrunk towards the global
rates, which are in turn shrunk towards a flat fare, so the same method works for both small and
large samples.

A single scan aggregates the trips into a fixed grid of tariff, distance, duration and fare. The fit
then needs only the cell means: typically thousands of rows, and under 250,000 regardless of input
size.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdepot.functions.times import microseconds_between
from tripdepot.schema import DISTANCE_COL, DROPOFF_COL, FARE_COL, PICKUP_COL

# Rate codes: 1 is the standard meter, 2 to 6 are flat, out-of-town, negotiated and group fares.
METERED = 1
SPECIAL_TARIFFS = (2, 3, 4, 5, 6)

# Pseudo-observations that regularize every fit. They are priced at the prior's rates.
_PRIOR_PSEUDO_TRIPS = pd.DataFrame(
    {"miles": [1, 2, 6, 15], "minutes": [5, 25, 12, 45], "trips": 1}
)
# In each iteration, residuals below the floor get equal weight. The floor decays to well under a cent.
_RESIDUAL_FLOORS = np.geomspace(1, 1e-4, 100)


class FareRates(NamedTuple):
    base: float
    per_mile: float = 0.0
    per_minute: float = 0.0


def _duration_minutes() -> Column:
    return microseconds_between(PICKUP_COL, DROPOFF_COL) / 60e6


def _tariff_code() -> Column:
    code = F.col("ratecodeid")
    return F.when(code.isin(*SPECIAL_TARIFFS), code.cast("int")).otherwise(METERED)


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Keep paid trips with plausible meter readings: up to 100 miles and 1 to 180 minutes."""
    is_paid_ride = f"{DISTANCE_COL} > 0 AND {DISTANCE_COL} <= 100 AND {FARE_COL} > 0"
    return trips.where(is_paid_ride).where(_duration_minutes().between(1, 180))


@dataclass(frozen=True)
class FareModel:
    """Fare rates per tariff. ``usual`` holds the global rates, the fallback for unseen tariffs."""

    usual: FareRates
    by_tariff: Mapping[int, FareRates]

    @classmethod
    def fit(cls, trips: DataFrame) -> Self | None:
        """Fit a model to the plausible ``trips``, or return None if there are none."""
        cells = _aggregate_to_grid(filter_plausible_trips(trips))
        if cells.empty:
            return None
        global_rates = _fit_lad_regression(cells, _fit_median_baseline(cells))
        groups = cells.groupby("tariff")
        return cls(
            global_rates,
            {
                int(tariff): _fit_lad_regression(group, global_rates)
                for tariff, group in groups
            },
        )

    def predicted_fare(self) -> Column:
        """Predict a trip's fare from its duration, distance and rate code, rounded to the cent."""

        def compute_fare(rates: FareRates) -> Column:
            miles = F.col(DISTANCE_COL).cast("double")
            return (
                rates.base
                + rates.per_mile * miles
                + rates.per_minute * _duration_minutes()
            )

        predicted = compute_fare(self.usual)
        for tariff, rates in self.by_tariff.items():
            predicted = F.when(_tariff_code() == tariff, compute_fare(rates)).otherwise(
                predicted
            )
        return F.round(F.greatest(predicted, F.lit(0.0)), 2)


def predict_fares(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the plausible ``trips`` with a ``predicted_fare`` from a model fitted to ``history``.

    The result is empty if ``history`` has no plausible trips.
    """
    model = FareModel.fit(history)
    predicted = model.predicted_fare() if model else F.lit(None).cast("double")
    return (
        filter_plausible_trips(trips)
        .withColumn("predicted_fare", predicted)
        .where(F.lit(bool(model)))
    )


def _aggregate_to_grid(trips: DataFrame) -> pd.DataFrame:
    measures = {
        "miles": F.col(DISTANCE_COL).cast("double"),
        "minutes": _duration_minutes(),
        "fare": F.col(FARE_COL).cast("double"),
    }
    # Log-scale bins: four per doubling, plus an overflow bin for values above about 4,000.
    bins = [F.expr(f"least(floor(4 * log2(1 + {name})), 48)") for name in measures]
    cells = (
        trips.withColumns({"tariff": _tariff_code(), **measures})
        .groupBy("tariff", *bins)
        .agg(
            F.count("*").alias("trips"), *(F.avg(name).alias(name) for name in measures)
        )
    )
    return cells.select("tariff", "trips", *measures).toArrow().to_pandas()


def _build_design_matrix(cells: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(cells)), cells["miles"], cells["minutes"]])


def _absolute_residuals(cells: pd.DataFrame, rates: FareRates) -> np.ndarray:
    return np.abs(
        cells["fare"].to_numpy() - _build_design_matrix(cells) @ np.array(rates)
    )


def _fit_median_baseline(cells: pd.DataFrame) -> FareRates:
    fares = cells["fare"].to_numpy()
    trip_counts = cells["trips"].to_numpy()
    return FareRates(
        float(np.quantile(fares, 0.5, weights=trip_counts, method="inverted_cdf"))
    )


def _fit_lad_regression(cells: pd.DataFrame, prior: FareRates) -> FareRates:
    """Fit rates by iteratively reweighted least squares, starting from the median fare."""
    cells = pd.concat(
        [
            cells,
            _PRIOR_PSEUDO_TRIPS.assign(
                fare=_build_design_matrix(_PRIOR_PSEUDO_TRIPS) @ np.array(prior)
            ),
        ]
    )
    features = _build_design_matrix(cells)
    fares = cells["fare"].to_numpy()
    trip_counts = cells["trips"].to_numpy()
    rates = _fit_median_baseline(cells)
    for floor in _RESIDUAL_FLOORS:
        sqrt_weights = np.sqrt(
            trip_counts / np.maximum(_absolute_residuals(cells, rates), floor)
        )
        rates = FareRates(
            *np.linalg.lstsq(features * sqrt_weights[:, None], fares * sqrt_weights)[
                0
            ].tolist()
        )
    return rates
