"""Shared loaders for the cleaned input tables. All are lazily evaluated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from blotter.operators.aggregates import entity_period_totals, entity_totals
from blotter.operators.columns import drop_missing, filter_periods
from blotter.operators.facts import (
    DISTRICT,
    FACT_TYPES,
    IS_SUBTOTAL,
    USABLE_TOTAL,
    merge_extracts,
    standardize_extracts,
    with_clean_names,
    with_keys,
)
from blotter.operators.series import YearlySeries
from blotter.sources.tables import DISTRICT_EXTRACTS, OFFENCES, read_table

REPORTING_YEARS = range(2001, 2015)
FORECAST_YEARS = range(2015, 2021)

OFFENCE_TYPES = {**FACT_TYPES, **dict.fromkeys(OFFENCES, "int")}


def read_extracts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw district extracts, each with its own schema."""
    return [read_table(spark, data_dir, name) for name in DISTRICT_EXTRACTS]


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extract rows with a numeric total. Names are trimmed but otherwise unchanged."""
    return merge_extracts(read_extracts(spark, data_dir))


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load total crimes per state spelling and year."""
    # The sum already ignores invalid totals. Filtering after aggregation avoids parsing them twice.
    cleaned_df = with_clean_names(standardize_extracts(read_extracts(spark, data_dir)))
    return drop_missing(entity_period_totals(cleaned_df), "total_crimes")


def load_spelling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load total crimes per state spelling, excluding null states."""
    cleaned_df = drop_missing(
        with_clean_names(standardize_extracts(read_extracts(spark, data_dir))), "state"
    )
    totals_df = entity_totals(
        cleaned_df.withColumnRenamed("total_ipc_crimes", "total_crimes")
    )
    return drop_missing(totals_df, "total_crimes")


def load_keyed_rows(
    spark: SparkSession, data_dir: str, years: range | None = None
) -> DataFrame:
    """Load rows with keys and offence counts, optionally for ``years``. Invalid totals are null."""
    extracts_df = standardize_extracts(
        read_extracts(spark, data_dir), types=OFFENCE_TYPES
    )
    return with_keys(
        filter_periods(extracts_df, years[0], years[-1]) if years else extracts_df
    )


def load_offence_rows(
    spark: SparkSession, data_dir: str, years: range | None = None
) -> DataFrame:
    """Load rows for summing offences by state, excluding subtotals and null state keys."""
    keyed_df = load_keyed_rows(spark, data_dir, years)
    return keyed_df.filter(f"state_key IS NOT NULL AND NOT {IS_SUBTOTAL}")


def build_offence_sums() -> list[Column]:
    """Build a sum expression per offence column, keeping its name and treating nulls as 0."""
    return [expr(f"zeroifnull(sum({offence})) AS {offence}") for offence in OFFENCES]


def load_districts(
    spark: SparkSession, data_dir: str, also: Sequence[Column] = ()
) -> YearlySeries:
    """Load each district's series, using the maximum non-negative total per reporting year.

    ``also`` adds aggregates over the district's keyed rows. Subtotals and rows with null keys are
    kept as all-null series, because filtering them out first would compute every key twice.
    """
    keyed_df = load_keyed_rows(spark, data_dir, REPORTING_YEARS)
    totals_df = keyed_df.withColumn("usable", expr(USABLE_TOTAL))
    return YearlySeries.fold(totals_df, DISTRICT, REPORTING_YEARS, "max(usable)", also)


def load_states(spark: SparkSession, data_dir: str) -> YearlySeries:
    """Load district totals summed by state key and year, without double counting."""
    return load_districts(spark, data_dir).summed_by(["state_key"])


def load_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the coordinate lookup table, which has one row per state key."""
    return read_table(spark, data_dir, "state_coords")
