"""Intermediate steps that prepare model inputs and cluster states into tiers with MLlib."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from blotter.operators.clustering import (
    assemble_features,
    assign_clusters,
    fit_clusters,
    materialize_in_order,
    standardize,
)
from blotter.operators.columns import filter_periods, project_columns
from blotter.operators.trend import fit_trend, forecast
from blotter.plans.inputs import REPORTING_YEARS, load_panel
from blotter.plans.stages.analysis import build_pooled_forecast
from blotter.plans.steps.totals import totals_by_state
from blotter.sources.local import create_local_df
from blotter.sources.storage import materialize


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows used to fit the pooled trend."""
    return filter_periods(
        load_panel(spark, data_dir), REPORTING_YEARS[0], REPORTING_YEARS[-1]
    )


def observed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the panel to the forecast schema, using each total as both actual and predicted."""
    column_mapping = {
        "state": "state",
        "year": "year",
        "actual_crimes": "total_crimes",
        "predicted_crimes": "total_crimes",
    }
    return project_columns(load_panel(spark, data_dir), column_mapping)


def trend_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training row's residual (actual minus predicted) against the pooled trend."""
    training_df = materialize(training_rows(spark, data_dir))
    return forecast(fit_trend(training_df), training_df).selectExpr(
        "*", "total_crimes - prediction AS residual"
    )


def trend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled forecast without writing it."""
    return build_pooled_forecast(load_panel(spark, data_dir))


def state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's feature vector as an array."""
    assembled = assemble_features(totals_by_state(spark, data_dir), ["total_crimes"])
    return assembled.select("state", vector_to_array("features").alias("features"))


def scaled_state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score of each state's total, as used for clustering."""
    scaled = standardize(
        materialize(totals_by_state(spark, data_dir)), ["total_crimes"]
    )
    return scaled.select(
        "state", vector_to_array("scaled_features")[0].alias("scaled_total")
    )


def kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre (as a z-score) and size of each MLlib k-means cluster."""
    kmeans = fit_clusters(
        materialize_in_order(totals_by_state(spark, data_dir))
    ).stages[-1]
    clusters = sorted(
        zip((c[0] for c in kmeans.clusterCenters()), kmeans.summary.clusterSizes)
    )
    rows = [
        (cluster_id, centre, size) for cluster_id, (centre, size) in enumerate(clusters)
    ]
    return create_local_df(spark, rows, "cluster int, centre double, states bigint")


def kmeans_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each state to an MLlib k-means cluster, numbered by ascending centre."""
    totals = materialize_in_order(totals_by_state(spark, data_dir))
    return assign_clusters(fit_clusters(totals), totals).select(
        "state", "total_crimes", "cluster"
    )
