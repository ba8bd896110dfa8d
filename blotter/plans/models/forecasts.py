"""State and district forecasts, and an index of the overall crime trend."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from blotter.operators.columns import union_extracts
from blotter.operators.facts import DISTRICT
from blotter.operators.hierarchy import reconcile
from blotter.operators.regression import fit_lag_model, fit_year_effects
from blotter.operators.series import fit_robust_trends
from blotter.operators.trend import ridge_slope, ridge_prediction, compute_trend_moments
from blotter.plans.inputs import (
    FORECAST_YEARS,
    REPORTING_YEARS,
    load_districts,
    load_states,
)
from blotter.sources.files import write_and_reload
from blotter.sources.storage import join_path, resolve_output_dir


def state_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast crime totals for 2015 to 2020 with a separate ridge regression per state."""
    moments_df = compute_trend_moments(
        load_states(spark, data_dir).rows(), ["state_key"]
    )
    horizon = expr(f"explode(sequence({FORECAST_YEARS[0]}, {FORECAST_YEARS[-1]}))")
    return moments_df.withColumn("year", horizon).select(
        "state_key",
        "year",
        expr("int(training_rows) AS training_years"),
        ridge_prediction("year").alias("prediction"),
    )


def coherent_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hierarchically reconciled district, state and national forecasts through 2020.

    Only districts that reported in the last year are forecast. Each base forecast is a ridge fit
    on the series' full history, adjusted in proportion to one plus its historical mean.
    """
    first_year = FORECAST_YEARS[0]
    last_year = FORECAST_YEARS[-1]
    districts = load_districts(spark, data_dir).materialized()
    active_districts = replace(
        districts, folded=districts.folded.filter("element_at(totals, -1) IS NOT NULL")
    )
    series_by_level = {
        "nation": districts.summed_by([]),
        "state": districts.summed_by(["state_key"]),
        "district": active_districts,
    }
    # Reconciliation is linear, so reconciling the start and slope covers every forecast year.
    trend_dfs = [
        compute_trend_moments(series.rows(), series.keys).select(
            *series.keys,
            ridge_prediction(first_year).alias("start"),
            ridge_slope().alias("slope"),
            expr("1 + mean_total AS variance"),
        )
        for series in series_by_level.values()
    ]
    reconciled_levels = zip(
        series_by_level, reconcile(trend_dfs, DISTRICT, ["start", "slope"])
    )
    reconciled_df = union_extracts(
        df.withColumn("level", lit(level)) for level, df in reconciled_levels
    )
    forecasts_df = reconciled_df.selectExpr(
        "*", f"explode(sequence({first_year}, {last_year})) AS year"
    ).selectExpr(
        "level",
        *DISTRICT,
        "year",
        f"start + slope * (year - {first_year}) AS base_prediction",
        f"coherent_start + coherent_slope * (year - {first_year}) AS prediction",
    )
    return write_and_reload(
        forecasts_df,
        join_path(resolve_output_dir(spark, output_dir), "coherent_forecasts"),
    )


def district_robust_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's median slope and 2015 forecast, both robust to outlier years."""
    forecast_year = FORECAST_YEARS[0]
    trends_df = fit_robust_trends(load_districts(spark, data_dir), forecast_year)
    return trends_df.withColumnRenamed("forecast", f"forecast_{forecast_year}")


def district_lag_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each district's 2015 total with a pooled autoregressive model of three yearly lags.

    Raises an error if the fit has no unique solution.
    """
    series = load_districts(spark, data_dir).materialized()
    predictions_df = fit_lag_model(series).predict_next(series)
    return predictions_df.withColumnRenamed(
        "last_total", f"total_{REPORTING_YEARS[-1]}"
    )


def adjusted_yearly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly crime index (first year = 1), controlling for district fixed effects.

    Districts that start reporting, stop reporting or skip years therefore do not bias the index.
    """
    effects_df = fit_year_effects(load_districts(spark, data_dir))
    return effects_df.selectExpr(
        "year", "rows AS districts", "exp(effect) AS crime_index"
    )
