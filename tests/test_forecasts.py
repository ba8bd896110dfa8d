"""Tests comparing trend and least-squares models with MLlib and NumPy."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from blotter.errors import ModelFitError
from blotter.operators.clustering import assemble_features
from blotter.operators.regression import fit_lag_model, fit_year_effects
from blotter.operators.series import YearlySeries
from blotter.operators.trend import fit_trend
from blotter.plans.models.forecasts import (
    adjusted_yearly_index,
    coherent_forecasts,
    district_lag_forecast,
)
from blotter.plans.models.validation import tune_trend_penalty
from blotter.sources.local import create_local_df
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    group_by_key,
    collect_rows,
    write_tables,
)

SERIES_SCHEMA = "name string, year int, total_crimes double"


def series(spark, **totals):
    rows = [
        (name, *point) for name, points in totals.items() for point in points.items()
    ]
    return create_local_df(spark, rows, SERIES_SCHEMA)


def folded(df):
    return YearlySeries.fold(df, ["name"], range(2001, 2015))


def compute_district_levels(data_dir):
    series_rows = collect_rows(run_sql_definition(data_dir, "district_series"))
    points = group_by_key(
        (row[:2], (row[2], math.log1p(row[3]))) for row in series_rows
    )
    return {district: dict(log_totals) for district, log_totals in points.items()}


@pytest.mark.parametrize("penalty", [0.0, 0.3, 30.0])
def test_trend_matches_mllib_linear_regression(spark, penalty):
    panel_df = series(spark, a={2001: 10, 2002: 12, 2003: 17, 2004: 21})
    regression = LinearRegression(labelCol="total_crimes", regParam=penalty)
    model = regression.fit(assemble_features(panel_df, ["year"]))
    trend = fit_trend(panel_df, penalty)
    expected = (
        model.coefficients[0],
        model.intercept,
        model.summary.rootMeanSquaredError,
    )
    assert (trend.slope, trend.intercept, trend.rmse) == pytest.approx(expected)


def test_slope_is_zero_for_single_year_or_constant_totals(spark):
    single_year_trend = fit_trend(series(spark, a={2001: 10}, b={2001: 20}))
    assert (
        single_year_trend.slope,
        single_year_trend.intercept,
        single_year_trend.rmse,
    ) == (0, 15, 5)
    assert (
        fit_trend(
            series(spark, a=dict.fromkeys(range(2001, 2030), 0.1)), penalty=0
        ).slope
        == 0
    )


def test_rows_with_nulls_are_excluded_from_training(spark):
    trend = fit_trend(
        series(spark, a={2001: 1, 2002: 3, 2003: None, None: 99}), penalty=0
    )
    assert (trend.training_rows, trend.slope) == (2, 2)


def test_tuning_breaks_ties_by_smallest_penalty(spark, tmp_path):
    rows = [
        {"state_ut": "A", "district": "B", "year": year, "total_ipc_crimes": total}
        for year, total in ((2012, 5), (2013, 8))
    ]
    scores_df = tune_trend_penalty(
        spark, write_tables(tmp_path, district_crimes_2013=rows)
    )
    assert collect_rows(scores_df.filter("best")) == [(0, 1, 3, True)]


def test_lag_forecast_matches_least_squares(spark, odd_dir):
    log_totals_by_district = compute_district_levels(odd_dir)
    examples = np.array(
        [
            [1, *(log_totals[year - lag] for lag in (1, 2, 3, 0))]
            for log_totals in log_totals_by_district.values()
            for year in log_totals
            if all(year - lag in log_totals for lag in (1, 2, 3))
        ]
    )
    coefficients = np.linalg.lstsq(examples[:, :4], examples[:, 4])[0]
    expected = []
    for district, log_totals in log_totals_by_district.items():
        if {2012, 2013, 2014} <= log_totals.keys():
            log_forecast = float(
                coefficients @ [1, log_totals[2014], log_totals[2013], log_totals[2012]]
            )
            expected.append(
                (
                    *district,
                    math.expm1(log_totals[2014]),
                    log_forecast,
                    math.expm1(log_forecast),
                )
            )
    assert_same_rows(district_lag_forecast(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "totals",
    [[3, 9, 4, 7, 1, 8], [5] * 12, [2**n - 1 for n in range(12)]],
    ids=["too few examples", "constant", "collinear"],
)
def test_rank_deficient_lag_model_raises(spark, totals):
    with pytest.raises(ModelFitError):
        fit_lag_model(folded(series(spark, a=dict(enumerate(totals, start=2001)))))


def test_yearly_index_matches_two_way_fixed_effects_regression(spark, odd_dir):
    log_totals_by_district = compute_district_levels(odd_dir)
    observations = [
        (i, y - 2001, v)
        for i, log_totals in enumerate(log_totals_by_district.values())
        for y, v in log_totals.items()
    ]
    districts, year_offsets, values = (
        np.array(column) for column in zip(*observations)
    )
    design_matrix = np.hstack(
        [np.eye(14)[year_offsets, 1:], np.eye(len(log_totals_by_district))[districts]]
    )
    effects = [0, *np.linalg.lstsq(design_matrix, values)[0][:13]]
    expected = [
        (2001 + i, int((year_offsets == i).sum()), math.exp(effects[i]))
        for i in range(14)
    ]
    assert_same_rows(adjusted_yearly_index(spark, odd_dir), expected)


def test_year_effect_is_null_when_disconnected_from_base_year(spark):
    panel_df = series(
        spark,
        a={2002: 0, 2005: 1},
        b={2003: 3, 2005: 1},
        c={2007: 1, 2008: 2},
        d={2002: 9},
    )
    expected = [
        (2002, 2, 0.0),
        (2003, 1, math.log(4)),
        (2005, 2, math.log(2)),
        (2007, 1, None),
        (2008, 1, None),
    ]
    assert_same_rows(fit_year_effects(folded(panel_df)), expected)


def test_coherent_forecasts_match_weighted_least_squares(spark, small_dir):
    series_rows = collect_rows(run_sql_definition(small_dir, "district_series"))
    active_districts = sorted(row[:2] for row in series_rows if row[2] == 2014)
    nodes = sorted(
        {district[:depth] for district in active_districts for depth in range(3)}
    )
    horizon = np.arange(2015, 2021)
    base_forecasts = []
    weights = []
    for node in nodes:
        by_year = group_by_key(
            row[2:] for row in series_rows if row[: len(node)] == node
        )
        years, totals = np.array(
            [(year, sum(district_totals)) for year, district_totals in by_year.items()]
        ).T
        slope = (
            np.polyfit(years, totals, 1)[0] / (1 + 0.3 / totals.std())
            if np.ptp(totals)
            else 0
        )
        base_forecasts.append(totals.mean() + slope * (horizon - years.mean()))
        weights.append([(1 + totals.mean()) ** -0.5])
    summing_matrix = np.array(
        [
            [district[: len(node)] == node for district in active_districts]
            for node in nodes
        ]
    )
    reconciled_forecasts = (
        summing_matrix
        @ np.linalg.lstsq(summing_matrix * weights, np.array(base_forecasts) * weights)[
            0
        ]
    )
    expected = [
        (("nation", "state", "district")[len(node)], *(*node, None, None)[:2], *values)
        for node, base, reconciled in zip(nodes, base_forecasts, reconciled_forecasts)
        for values in zip(horizon.tolist(), base.tolist(), reconciled.tolist())
    ]
    assert_same_rows(coherent_forecasts(spark, small_dir), expected, tolerance=1e-6)
