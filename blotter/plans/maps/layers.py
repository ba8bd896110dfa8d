"""Marker layers for overall hotspots, yearly hotspots and state forecasts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from blotter.operators.lookup import attach_coordinates, suggest_lookup_matches
from blotter.operators.markers import place_markers
from blotter.operators.tiers import assign_nearest, fit_tiers
from blotter.operators.trend import ridge_prediction, compute_trend_moments
from blotter.plans.inputs import (
    FORECAST_YEARS,
    load_coordinates,
    load_districts,
    load_states,
)
from blotter.sources.files import write_temp_table
from blotter.sources.storage import materialize


def repaired_hotspot_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hotspot markers, correcting for double counting and misspelled state names.

    A key missing from the lookup is replaced by the closest match within edit distance 2, unless
    there is a tie. Keys are corrected before taking each district's maximum total, so a total
    reported under two spellings counts once. ``spellings`` is the number of source keys per marker.
    """
    lookup_df = load_coordinates(spark, data_dir)
    districts = load_districts(spark, data_dir).with_min_years(1).materialized()
    keys_df = districts.folded.select("state_key").distinct()
    matches_df = suggest_lookup_matches(keys_df, lookup_df).filter("unrivalled")
    repaired_key = expr("coalesce(suggested_key, state_key) AS repaired_key")
    key_mapping_df = write_temp_table(
        keys_df.join(matches_df, "state_key", "left").select("state_key", repaired_key)
    )

    remapped_df = districts.folded.join(key_mapping_df, "state_key").withColumn(
        "state_key", key_mapping_df.repaired_key
    )
    merged_districts = replace(districts, folded=remapped_df).merged_by(
        districts.keys, "max"
    )
    spelling_counts_df = (
        key_mapping_df.groupBy("repaired_key").count().toDF("state_key", "spellings")
    )
    states_df = spelling_counts_df.join(
        merged_districts.totals(["state_key"]), "state_key"
    )
    return place_markers(materialize(states_df), lookup_df)


def yearly_hotspot_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a marker per state and year, scaled relative to all states in that year."""
    series_df = load_states(spark, data_dir).materialized().rows()
    markers_df = place_markers(
        series_df, load_coordinates(spark, data_dir), per_period="year"
    )
    return markers_df.select(
        "state_key",
        "year",
        "lat",
        "lon",
        "total_crimes",
        "intensity",
        "radius",
        "lightness",
    )


def state_outlook_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's coordinates (if known), crime tier and trend forecast for 2020."""
    forecast_year = FORECAST_YEARS[-1]
    forecast_col = f"forecast_{forecast_year}"
    total_expr = expr("sum(total_crimes) AS total_crimes")
    moments_df = compute_trend_moments(
        load_states(spark, data_dir).rows(), ["state_key"], also=[total_expr]
    )
    forecast_expr = ridge_prediction(forecast_year).alias(forecast_col)
    states_df = materialize(
        moments_df.select("state_key", "total_crimes", forecast_expr)
    )
    tiers_df = assign_nearest(states_df, fit_tiers(states_df).centres, "total_crimes")
    geocoded_df = attach_coordinates(
        tiers_df, load_coordinates(spark, data_dir), keep_unmatched=True
    )
    return geocoded_df.select(
        "state_key", "lat", "lon", "total_crimes", forecast_col, "cluster", "centre"
    )
