"""Stage 2: compute state-year totals, crime tiers and the forecast."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from blotter.errors import SettingsError
from blotter.operators.aggregates import entity_period_totals, entity_totals
from blotter.operators.columns import filter_periods, union_extracts
from blotter.operators.metrics import logged_counts
from blotter.operators.ranking import sort_by_keys
from blotter.operators.tiers import fit_tiers
from blotter.operators.trend import (
    DEFAULT_PENALTY,
    TrendLine,
    append_forecast,
    fit_trend,
    forecast,
    build_period_range,
)
from blotter.plans.concurrency import run_concurrently
from blotter.plans.inputs import (
    FORECAST_YEARS,
    REPORTING_YEARS,
    load_panel,
    read_extracts,
)
from blotter.plans.stages.outputs import CLUSTERS, FACTS, FORECAST, PANEL, read_output
from blotter.plans.stages.preparation import prepare
from blotter.sources.files import write_and_reload
from blotter.sources.local import create_local_df
from blotter.sources.storage import join_path, materialize, resolve_output_dir


@dataclass(frozen=True)
class AnalysisSettings:
    """Settings for the training years, forecast horizon, ridge penalty and number of tiers."""

    train: range = REPORTING_YEARS
    horizon: range = FORECAST_YEARS
    penalty: float = DEFAULT_PENALTY
    tiers: int = 5

    def __post_init__(self) -> None:
        if not (self.train and self.horizon):
            raise SettingsError("the training years and the horizon must not be empty")
        if not 0 <= self.penalty < math.inf:
            raise SettingsError(
                f"the penalty must be finite and not negative, not {self.penalty}"
            )
        if self.tiers < 1:
            raise SettingsError(f"there must be at least one tier, not {self.tiers}")


class AnalysisResult(NamedTuple):
    """The three output tables of the analysis stage, reloaded from storage."""

    panel: DataFrame
    clusters: DataFrame
    forecast: DataFrame


DEFAULT_SETTINGS = AnalysisSettings()


def analyze(
    facts: DataFrame, output_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> AnalysisResult:
    """Overwrite the three analysis tables. The facts are scanned once; the models use the panel."""
    totals = entity_period_totals(facts, also=[expr("count(*) AS facts")])
    with logged_counts(totals, "loaded facts", rows="sum(facts)") as observed_totals:
        panel = materialize(observed_totals).drop("facts")
    tables = run_concurrently(
        facts.sparkSession,
        lambda: write_panel(panel, output_dir),
        lambda: write_clusters(panel, output_dir, settings),
        lambda: store_forecast(panel, output_dir, settings),
    )
    return AnalysisResult(*tables)


def write_panel(panel: DataFrame, output_dir: str) -> DataFrame:
    """Write the panel sorted by state and year to enable data skipping on state."""
    return write_and_reload(
        sort_by_keys(panel, ["state", "year"]), join_path(output_dir, PANEL)
    )


def write_clusters(
    panel: DataFrame, output_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each state's tier, with its raw and scaled features as MLlib-compatible arrays."""
    totals = materialize(entity_totals(panel))
    clusters = fit_tiers(totals, settings.tiers).assign(totals)
    features = [
        "array(total_crimes) AS features",
        "array(scaled_total) AS scaled_features",
    ]
    return write_and_reload(
        clusters.selectExpr("*", *features), join_path(output_dir, CLUSTERS)
    )


def store_forecast(
    panel: DataFrame, output_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the pooled trend's prediction for each year of the forecast horizon."""
    return write_and_reload(
        build_pooled_forecast(panel, settings), join_path(output_dir, FORECAST)
    )


def fit_pooled_trend(
    panel: DataFrame, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> TrendLine:
    """Fit one ridge regression on the panel's training years. Raises if there are no such rows."""
    return fit_trend(
        filter_periods(panel, settings.train[0], settings.train[-1]), settings.penalty
    )


def build_pooled_forecast(
    panel: DataFrame, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the pooled trend's ``prediction`` for each ``year`` of the forecast horizon."""
    years = build_period_range(
        panel.sparkSession, settings.horizon[0], settings.horizon[-1]
    )
    return forecast(fit_pooled_trend(panel, settings), years)


def analyze_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the facts, then write their state-year totals, crime tiers and forecast.

    Returns the union of the three tables, with ``result`` identifying each row's source table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    prepare(read_extracts(spark, data_dir), output_dir)
    tables = analyze(read_output(spark, output_dir, FACTS), output_dir)
    amount_expr = "total_crimes AS amount"
    return union_extracts(
        [
            tables.panel.selectExpr("'panel' AS result", "state", "year", amount_expr),
            tables.clusters.selectExpr(
                "'cluster' AS result", "state", amount_expr, "cluster"
            ),
            tables.forecast.selectExpr(
                "'forecast' AS result", "year", "prediction AS amount"
            ),
        ]
    )


def state_year_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the total crimes per state and year, which all downstream stages read.

    Spelling variants are treated as separate states, and a null state or year forms its own group.
    """
    return write_panel(
        load_panel(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def cluster_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write five K-means tiers of the standardised state totals, numbered in ascending order."""
    clusters = write_clusters(
        load_panel(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return clusters.drop("features", "scaled_features")


def forecast_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the crime forecast for an average state from 2015 to 2020."""
    return store_forecast(
        load_panel(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def trend_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope, intercept and training RMSE of the forecast model."""
    model = fit_pooled_trend(load_panel(spark, data_dir))
    return create_local_df(
        spark,
        [(model.training_rows, model.slope, model.intercept, model.rmse)],
        "training_rows bigint, slope double, intercept double, rmse double",
    )


def actual_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the actual state-year totals and the forecast into one table for charting."""
    panel = materialize(load_panel(spark, data_dir))
    return append_forecast(panel, build_pooled_forecast(panel))
