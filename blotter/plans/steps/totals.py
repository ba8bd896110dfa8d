"""Intermediate steps that aggregate and sort the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from blotter.operators.aggregates import (
    entity_totals,
    period_totals,
    summary_stats,
    total_bounds,
)
from blotter.operators.columns import drop_missing, union_extracts
from blotter.operators.ranking import (
    preview_rows,
    rank_entities,
    sort_by_keys,
    sort_by_total,
    get_top_entities,
)
from blotter.operators.trend import build_period_range
from blotter.plans.inputs import (
    FORECAST_YEARS,
    REPORTING_YEARS,
    load_facts,
    load_panel,
    load_spelling_totals,
)


def totals_by_state_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state-year panel without writing it."""
    return load_panel(spark, data_dir)


def totals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the panel by state. Crimes with a missing state are grouped under null."""
    return entity_totals(load_panel(spark, data_dir))


def totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the panel by year. Crimes with a missing year are grouped under null."""
    return period_totals(load_panel(spark, data_dir))


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four summary statistics at the top of the report, unrounded."""
    return summary_stats(load_panel(spark, data_dir))


def map_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum state totals used to scale the map markers."""
    return total_bounds(load_spelling_totals(spark, data_dir))


def sorted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the panel by state and year."""
    return sort_by_keys(load_panel(spark, data_dir), ["state", "year"])


def states_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all states by total crimes, descending."""
    return sort_by_total(load_spelling_totals(spark, data_dir))


def largest_states(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` states by total crimes, before ranks are assigned."""
    return get_top_entities(load_spelling_totals(spark, data_dir), n)


def worst_years(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Rank the top ``n`` years by total crimes, the same way the report ranks states."""
    return rank_entities(
        drop_missing(totals_by_year(spark, data_dir), "year"), n, entity="year"
    )


def preview_facts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` fact rows, ordered by all columns."""
    facts = load_facts(spark, data_dir)
    return preview_rows(facts, n, order_by=facts.columns)


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel rows for each reporting year, forecast year or other year in the data."""
    calendar = build_period_range(spark, REPORTING_YEARS[0], FORECAST_YEARS[-1])
    years = union_extracts([load_panel(spark, data_dir), calendar])
    return years.groupBy("year").agg(count("total_crimes").alias("panel_rows"))
