"""Least-squares models pooled across all series, fitted on ``level`` = log(1 + total).

Spark aggregates the rows into the normal equations in one pass. These have one unknown per lag or
year, and are solved exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from blotter.errors import ModelFitError
from blotter.functions.expressions import sql_columns
from blotter.operators.columns import drop_missing
from blotter.operators.series import YearlySeries
from blotter.sources.local import create_local_df

# Lags are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_THRESHOLD = 1e-12


@dataclass(frozen=True)
class LagModel:
    """Autoregressive model of the yearly level. ``weights[0]`` is the lag-1 coefficient."""

    intercept: float
    weights: tuple[float, ...]

    def predict_next(self, series: YearlySeries) -> DataFrame:
        """Forecast one year past the year range for each series that has all required lags."""
        terms = (
            weight * expr(f"log1p(element_at(totals, -{lag}))")
            for lag, weight in enumerate(self.weights, start=1)
        )
        predicted = series.folded.withColumn(
            "predicted_level", sum(terms, self.intercept)
        )
        return drop_missing(predicted, "predicted_level").selectExpr(
            *series.keys,
            "element_at(totals, -1) AS last_total",
            "predicted_level",
            "expm1(predicted_level) AS prediction",
        )


def fit_lag_model(series: YearlySeries, lags: int = 3) -> LagModel:
    """Fit an autoregressive model on every observation that has all ``lags`` preceding years."""
    lag_cols = [f"lag_{lag}" for lag in range(lags + 1)]
    lag_exprs = (
        f"log1p(get(totals, slot - {lag})) AS {name}"
        for lag, name in enumerate(lag_cols)
    )
    training_df = series.slots().selectExpr(*lag_exprs).dropna()

    pairs = combinations_with_replacement(lag_cols, 2)
    moments = training_df.selectExpr(
        f"{' AND '.join(f'min({name}) < max({name})' for name in lag_cols[1:])} AS varied",
        f"array({', '.join(f'avg({name})' for name in lag_cols)}) AS means",
        f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)}) AS covariances",
    ).first()
    if not moments.varied:
        raise ModelFitError(
            "no single lag model is best: the examples are missing or all alike"
        )

    covariance = np.zeros((lags + 1, lags + 1))
    covariance[np.triu_indices(lags + 1)] = moments.covariances
    covariance += np.triu(covariance, 1).T
    lag_covariance = covariance[1:, 1:]
    stddev = np.sqrt(np.diag(lag_covariance))
    if (
        np.linalg.eigvalsh(lag_covariance / np.outer(stddev, stddev))[0]
        < COLLINEARITY_THRESHOLD
    ):
        raise ModelFitError(
            "no single lag model is best: the earlier years are collinear"
        )
    weights = np.linalg.solve(lag_covariance, covariance[0, 1:])
    return LagModel(
        float(moments.means[0] - weights @ moments.means[1:]), tuple(weights.tolist())
    )


def fit_year_effects(series: YearlySeries) -> DataFrame:
    """Fit series and year fixed effects to the level, and return each year's ``effect``.

    The earliest year is the baseline, with effect 0. Years not connected to it through overlapping
    series get a null effect. Demeaning each series removes its effect, leaving one equation per year.
    """
    years = series.years
    terms = _aggregate_year_terms(series).collect()
    counts = np.zeros(len(years), dtype=np.int64)
    demeaned_sums = np.zeros(len(years))
    overlap = np.zeros((len(years), len(years)))
    for term in terms:
        overlap[term.slot, term.other] = term.overlap
        if term.slot == term.other:
            counts[term.slot], demeaned_sums[term.slot] = term.rows, term.excess

    effects = {}
    observed_slots = np.flatnonzero(counts).tolist()
    if observed_slots:
        baseline, *connected = _find_reachable_nodes(
            overlap > 0, start=observed_slots[0]
        )
        normal_matrix = (np.diag(counts) - overlap)[np.ix_(connected, connected)]
        effects = {
            baseline: 0.0,
            **dict(
                zip(connected, np.linalg.solve(normal_matrix, demeaned_sums[connected]))
            ),
        }
    rows = [(years[slot], counts[slot], effects.get(slot)) for slot in observed_slots]
    return create_local_df(
        series.folded.sparkSession, rows, "year int, rows bigint, effect double"
    )


def _aggregate_year_terms(series: YearlySeries) -> DataFrame:
    """Sum the normal-equation terms for each pair of years over the series observed in both.

    Series are first grouped by ``pattern``, a bitmask of their observed years (up to 64).
    """
    slots = range(len(series.years))
    bitmask = " | ".join(
        f"shiftleft(bigint(totals[{slot}] IS NOT NULL), {slot})" for slot in slots
    )
    level_sum = " + ".join(f"zeroifnull(log1p(totals[{slot}]))" for slot in slots)
    pattern_aggs = sql_columns(
        "count(*) AS rows",
        "sum(log1p(total_crimes) - level_sum / bit_count(pattern)) AS excess",
    )
    pair_aggs = sql_columns(
        "sum(rows) AS rows",
        "sum(excess) AS excess",
        "sum(rows / bit_count(pattern)) AS overlap",
    )
    return (
        series.with_column("pattern", expr(bitmask))
        .with_column("level_sum", expr(level_sum))
        .slots()
        .filter("total_crimes IS NOT NULL")
        .groupBy("slot", "pattern")
        .agg(*pattern_aggs)
        .selectExpr("*", f"explode(sequence(0, {slots[-1]})) AS other")
        .filter("bit_get(pattern, other) = 1")
        .groupBy("slot", "other")
        .agg(*pair_aggs)
    )


def _find_reachable_nodes(adjacency: np.ndarray, start: int) -> list[int]:
    reachable = adjacency[start]
    for _ in adjacency:
        reachable = adjacency[reachable].any(axis=0)
    return np.flatnonzero(reachable).tolist()
