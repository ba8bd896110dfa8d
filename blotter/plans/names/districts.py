"""Record linkage for renamed districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from blotter.operators.renames import link_renames, apply_current_names
from blotter.operators.series import YearlySeries
from blotter.plans.inputs import load_districts
from blotter.sources.tables import OFFENCES


def link_renamed_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each district that stops reporting to its most likely new name.

    Returns one row per rename, with the old name's ``last_year``, the new name's ``first_year``
    and the ``log_odds`` of the link. ``current_key`` is the latest name in the rename chain.
    Low-confidence and ambiguous matches are not linked.
    """
    return link_renames(_load_districts_with_offences(spark, data_dir))


def continuous_district_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district series with historical rows mapped to each district's latest name."""
    districts = _load_districts_with_offences(spark, data_dir).materialized()
    return apply_current_names(districts.rows(), link_renames(districts))


def _load_districts_with_offences(spark: SparkSession, data_dir: str) -> YearlySeries:
    sums_sql = ", ".join(f"greatest(sum({offence}), 0)" for offence in OFFENCES)
    return load_districts(
        spark, data_dir, also=[expr(f"array({sums_sql}) AS offences")]
    )
