"""Intermediate steps that transform the raw extracts into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.text import canonical_key
from blotter.operators.aggregates import row_count
from blotter.operators.columns import (
    cast_columns,
    drop_missing,
    normalize_columns,
    select_available,
)
from blotter.operators.facts import ALIASES, FACT_TYPES, standardize_extracts
from blotter.plans.inputs import load_facts, load_spelling_totals, read_extracts
from blotter.sources.files import read_parquet
from blotter.sources.tables import DISTRICT_EXTRACTS, get_table_path


def newest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest extract, inferring the schema from its files to expose schema drift."""
    return read_parquet(spark, get_table_path(data_dir, DISTRICT_EXTRACTS[-1]))


def renamed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the known columns of the latest extract to their standard names."""
    return normalize_columns(newest_extract(spark, data_dir), ALIASES)


def narrowed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fact columns of the latest extract, keeping their raw values."""
    return select_available(renamed_extract(spark, data_dir), FACT_TYPES)


def typed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fact columns of the latest extract. Invalid values become null."""
    return cast_columns(narrowed_extract(spark, data_dir), FACT_TYPES)


def stacked_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed rows of all extracts, before any filtering."""
    return standardize_extracts(read_extracts(spark, data_dir))


def rows_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows that have a total, before names are trimmed."""
    return drop_missing(stacked_extracts(spark, data_dir), "total_ipc_crimes")


def fact_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the fact table."""
    return row_count(load_facts(spark, data_dir))


def spelling_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a state name to its canonical lookup key."""
    spellings = load_spelling_totals(spark, data_dir)
    return spellings.select("state", canonical_key("state").alias("state_key"))
