"""Yearly district time series and comparisons between districts within a year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from blotter.operators.facts import DISTRICT
from blotter.operators.ordering import concentration, top_share_thresholds
from blotter.operators.scaling import add_scaled_totals
from blotter.operators.series import (
    fill_gaps,
    find_outlier_years,
    find_consecutive_runs,
    compute_yearly_change,
)
from blotter.plans.inputs import load_districts
from blotter.sources.files import write_and_reload
from blotter.sources.storage import join_path, resolve_output_dir


def district_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the maximum reported total per district and year from 2001 to 2014.

    Names that differ only in case or surrounding whitespace are merged. Subtotals, negative totals
    and rows without a state or district are excluded.
    """
    path = join_path(resolve_output_dir(spark, output_dir), "district_series")
    return write_and_reload(load_districts(spark, data_dir).rows(), path)


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's change from the prior calendar year and three-year moving average."""
    return compute_yearly_change(load_districts(spark, data_dir))


def fill_district_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate and flag the missing years in each district's series."""
    return fill_gaps(load_districts(spark, data_dir))


def district_outlier_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals more than five median absolute deviations from their district's median.

    A district needs at least five years of data and some variation to have a meaningful baseline.
    """
    return find_outlier_years(load_districts(spark, data_dir))


def scale_district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the district totals within each year to a z-score and a 0-to-1 intensity."""
    return add_scaled_totals(load_districts(spark, data_dir).rows(), per_period="year")


def crime_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's Gini coefficient and the fewest districts covering half of all crime."""
    yearly_stats = concentration(
        load_districts(spark, data_dir).rows(), ["year"], "total_crimes"
    )
    return yearly_stats.toDF(
        "year", "districts", "total_crimes", "gini", "districts_for_half"
    )


def persistent_hotspot_districts(
    spark: SparkSession, data_dir: str, min_years: int = 3
) -> DataFrame:
    """Find runs of consecutive years in which a district was in the top decile by total crimes."""
    series = load_districts(spark, data_dir).materialized().rows()
    thresholds = top_share_thresholds(series, ["year"], "total_crimes", one_in=10)
    # Safe to broadcast: there is only one threshold per reporting year.
    hotspots = series.join(broadcast(thresholds), "year").filter(
        "total_crimes >= threshold"
    )
    return find_consecutive_runs(hotspots, DISTRICT, min_years)
