"""Combine the place tables in long format and compare them across years and places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blotter.functions.expressions import sql_columns
from blotter.operators.columns import union_extracts
from blotter.operators.ordering import exact_medians
from blotter.plans.places.layouts import (
    LAYOUT_2013,
    LAYOUT_2014,
    LAYOUTS,
    STANDARD_PLACES,
    PlaceLayout,
    explode_by_place_and_offence,
)
from blotter.sources.files import write_and_reload
from blotter.sources.storage import join_path, materialize, resolve_output_dir

MEASURE_NAMES = {"cases": "cases", "value": "stolen_value"}

# Maps 2014 place categories to their 2013 equivalents.
PLACE_MAPPING_2013 = {
    **STANDARD_PLACES,
    "atm": "other_places",
    "religious_places": "other_places",
}


def harmonize_place_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the union of both place tables, with one row per state, year, place and offence.

    Subtotal rows, total columns and duplicate rows are dropped. Only 2014 has stolen values.
    """
    combined_df = union_extracts(
        _load_unpivoted_rows(spark, data_dir, layout) for layout in LAYOUTS
    )
    return write_and_reload(
        combined_df, join_path(resolve_output_dir(spark, output_dir), "place_cases")
    )


def place_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 2013 and 2014 cases by state, place and offence, using the 2013 place categories."""

    def aggregate_cases(layout: PlaceLayout) -> DataFrame:
        place_groups = [
            [
                place
                for place in layout.places
                if PLACE_MAPPING_2013.get(place, place) == target_place
            ]
            for target_place in LAYOUT_2013.places
        ]
        agg_exprs = {f"cases_{layout.year}": layout.sums("cases", place_groups)}
        return layout.per_state(spark, data_dir, **agg_exprs)

    states_df = aggregate_cases(LAYOUT_2013).join(
        aggregate_cases(LAYOUT_2014), "state_key", "full"
    )
    return explode_by_place_and_offence(
        states_df, LAYOUT_2013.places, "cases_2013", "cases_2014"
    ).selectExpr(
        "*",
        "cases_2014 - cases_2013 AS change",
        "try_divide(change, cases_2013) AS growth",
    )


def stolen_value_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stolen value per case by place and offence, overall and as a median across states."""
    group_keys = ["place", "offence"]
    cases_df = _load_unpivoted_rows(spark, data_dir, LAYOUT_2014).filter(
        "cases > 0 AND stolen_value IS NOT NULL"
    )
    cases_df = materialize(cases_df.selectExpr("*", "stolen_value / cases AS per_case"))
    agg_exprs = sql_columns(
        "count(*) AS states",
        "sum(cases) AS cases",
        "sum(stolen_value) AS stolen_value",
        "min(struct(-stolen_value, state_key)).state_key AS top_state",
    )
    totals_df = cases_df.groupBy(*group_keys).agg(*agg_exprs)
    return totals_df.join(
        exact_medians(cases_df, group_keys, "per_case"), group_keys
    ).selectExpr(
        *group_keys,
        "states",
        "cases",
        "stolen_value",
        "stolen_value / cases AS value_per_case",
        "median AS median_value_per_case",
        "top_state",
    )


def _load_unpivoted_rows(
    spark: SparkSession, data_dir: str, layout: PlaceLayout
) -> DataFrame:
    place_groups = [[place] for place in layout.places]
    agg_exprs = {
        MEASURE_NAMES[measure]: layout.sums(measure, place_groups)
        for measure in layout.suffixes
    }
    states_df = layout.per_state(spark, data_dir, year=lit(layout.year), **agg_exprs)
    places = [STANDARD_PLACES.get(place, place) for place in layout.places]
    return explode_by_place_and_offence(states_df, places, *agg_exprs)
