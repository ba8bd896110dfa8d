"""Steps that convert state totals into map markers and formatted numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.formatting import (
    format_thousands,
    intensity_color,
    format_marker_label,
    marker_radius,
    truncate_measure,
)
from blotter.functions.text import canonical_key
from blotter.operators.lookup import attach_coordinates
from blotter.operators.scaling import add_minmax_intensity
from blotter.plans.inputs import load_coordinates, load_spelling_totals


def placed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the state totals to the coordinates lookup table, dropping unmatched states."""
    totals = load_spelling_totals(spark, data_dir).withColumn(
        "state_key", canonical_key("state")
    )
    return attach_coordinates(totals, load_coordinates(spark, data_dir))


def marker_intensities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each state's total to [0, 1], including states without coordinates."""
    return add_minmax_intensity(load_spelling_totals(spark, data_dir))


def marker_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marker colour for each state."""
    states = marker_intensities(spark, data_dir)
    return states.select("state", intensity_color("intensity").alias("color"))


def marker_radii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marker radius for each state."""
    states = marker_intensities(spark, data_dir)
    return states.select("state", marker_radius("intensity").alias("radius"))


def marker_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marker pop-up label for each state."""
    label = format_marker_label(canonical_key("state"), "total_crimes")
    return load_spelling_totals(spark, data_dir).select("state", label.alias("label"))


def whole_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's total alongside the truncated integer used for display."""
    truncated = truncate_measure("total_crimes").try_cast("bigint")
    return load_spelling_totals(spark, data_dir).withColumn("whole_crimes", truncated)


def printed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's total formatted as it appears in the report."""
    formatted = format_thousands("total_crimes")
    return load_spelling_totals(spark, data_dir).select(
        "state", formatted.alias("printed")
    )
