"""Find state names missing from the coordinate lookup and group spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from blotter.functions.expressions import sql_columns
from blotter.functions.text import canonical_key, clean_text, short_form
from blotter.operators.columns import normalize_columns, union_extracts
from blotter.operators.components import label_components
from blotter.operators.edit_distance import link_similar_names
from blotter.operators.facts import IS_GRAND_TOTAL, TABLE_ALIASES, standardize_extracts
from blotter.operators.lookup import suggest_lookup_matches, find_missing_coordinates
from blotter.operators.partitioning import salted_join
from blotter.plans.inputs import load_coordinates, read_extracts
from blotter.sources.storage import materialize
from blotter.sources.tables import DISTRICT_EXTRACTS, read_table

TABLES_WITH_STATES = (
    *DISTRICT_EXTRACTS,
    "place_crimes_2013",
    "place_crimes_2014",
    "firearm_murders",
)


def unmapped_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return states omitted from the map for missing coordinates, with their share of all crime."""
    spellings_df = materialize(_load_state_spellings(spark, data_dir))
    grand_total = spellings_df.agg(F.sum("total_crimes")).scalar()
    agg_exprs = sql_columns(
        "sort_array(collect_list(state)) AS spellings",
        "sum(fact_rows) AS fact_rows",
        "sum(total_crimes) AS total_crimes",
    )
    unmapped_df = find_missing_coordinates(
        spellings_df, load_coordinates(spark, data_dir)
    )
    states_df = unmapped_df.groupBy("state_key").agg(*agg_exprs)
    return states_df.withColumn("share", try_divide("total_crimes", grand_total))


def suggest_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmapped state's closest lookup key and candidate count within edit distance 2.

    Keys are compared in short form, so spaces and ``&`` versus ``AND`` do not affect the distance.
    """
    matches_df = suggest_lookup_matches(
        _load_state_spellings(spark, data_dir), load_coordinates(spark, data_dir)
    )
    return matches_df.drop("unrivalled")


def group_state_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group state keys from all tables into connected components of similar spellings.

    Keys within edit distance 2 are linked. Each group is identified by its most frequent key.
    """
    names_df = union_extracts(
        normalize_columns(read_table(spark, data_dir, table), TABLE_ALIASES).select(
            "state"
        )
        for table in TABLES_WITH_STATES
    )
    keys_df = materialize(
        names_df.groupBy(canonical_key("state").alias("state_key"))
        .agg(expr("count(*) AS source_rows"))
        .filter(f"NOT {IS_GRAND_TOTAL}")
        .withColumn("name", short_form("state_key"))
    )
    edges_df = link_similar_names(keys_df.select("name").distinct())
    members_df = materialize(label_components(keys_df, "name", edges_df))
    agg_exprs = sql_columns(
        "min(struct(-source_rows, state_key)).state_key AS group_key",
        "count(*) AS group_size",
    )
    joined_df = salted_join(
        members_df, members_df.groupBy("component").agg(*agg_exprs), ["component"]
    )
    return joined_df.select("state_key", "source_rows", "group_key", "group_size")


def _load_state_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key, fact count and crime total for each state spelling, including null."""
    agg_exprs = sql_columns(
        "count(total_ipc_crimes) AS fact_rows", "sum(total_ipc_crimes) AS total_crimes"
    )
    extracts_df = standardize_extracts(read_extracts(spark, data_dir))
    spellings_df = (
        extracts_df.groupBy(clean_text("state").alias("state"))
        .agg(*agg_exprs)
        .filter("fact_rows > 0")
    )
    return spellings_df.withColumn("state_key", canonical_key("state"))
