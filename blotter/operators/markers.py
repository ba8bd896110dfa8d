"""Marker tables for the hotspot map."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions.formatting import (
    intensity_color,
    format_marker_label,
    marker_lightness,
    marker_radius,
)
from blotter.functions.text import canonical_key
from blotter.operators.aggregates import entity_totals
from blotter.operators.columns import drop_missing
from blotter.operators.lookup import attach_coordinates
from blotter.operators.scaling import add_minmax_intensity

# Style settings shared by all markers.
FILL_OPACITY = 0.7
OUTLINE_PIXELS = 2


def place_markers(
    totals: DataFrame, lookup: DataFrame, per_period: str | None = None
) -> DataFrame:
    """Add coordinates by ``state_key``, and a radius and lightness scaled from ``total_crimes``.

    Scaling runs before the lookup join, so states without coordinates still affect the scale.
    """
    scaled = add_minmax_intensity(totals, per_period=per_period)
    return attach_coordinates(scaled, lookup).withColumns(
        {
            "radius": marker_radius("intensity"),
            "lightness": marker_lightness("intensity"),
        }
    )


def build_marker_table(panel: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build one marker per state spelling in the panel, with coordinates, size, colour and label."""
    totals = entity_totals(drop_missing(panel, "state"))
    markers = place_markers(
        totals.withColumn("state_key", canonical_key("state")), lookup
    )
    return markers.select(
        "state",
        "state_key",
        "lat",
        "lon",
        "total_crimes",
        "intensity",
        "radius",
        "lightness",
        intensity_color("intensity").alias("color"),
        format_marker_label("state_key", "total_crimes").alias("label"),
    )


def to_geojson_features(markers: DataFrame) -> DataFrame:
    """Serialize ``build_marker_table`` rows as GeoJSON points in the string column ``feature``.

    Style properties are named after the circle marker options used by web maps.
    """
    geometry = "struct('Point' AS type, array(lon, lat) AS coordinates)"
    properties = (
        "struct(state, total_crimes, label AS popup, radius, color, color AS fillColor,"
        f" {FILL_OPACITY} AS fillOpacity, {OUTLINE_PIXELS} AS weight)"
    )
    feature = (
        f"struct('Feature' AS type, {geometry} AS geometry, {properties} AS properties)"
    )
    return markers.selectExpr(f"to_json({feature}) AS feature")
