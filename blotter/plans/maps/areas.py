"""Spatial crime aggregations: grid cells, neighbourhoods and contiguous regions.

These jobs include only states with a valid latitude and longitude in the lookup table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blotter.functions.expressions import sql_columns
from blotter.operators.markers import attach_coordinates
from blotter.operators.ordering import top_share_thresholds
from blotter.operators.partitioning import salted_join
from blotter.operators.proximity import label_regions, sum_within_radius
from blotter.operators.scaling import add_minmax_intensity
from blotter.plans.inputs import load_coordinates, load_districts
from blotter.sources.storage import materialize

NEIGHBOUR_RADIUS_KM = 30.0


def hotspot_grid(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 2
) -> DataFrame:
    """Compute total crime, intensity and top state per grid cell (half a degree by default)."""
    cell_keys = sql_columns(
        f"int(floor(lat * {cells_per_degree})) AS cell_row",
        f"int(floor(lon * {cells_per_degree})) AS cell_column",
    )
    agg_exprs = sql_columns(
        "count(*) AS states",
        "sum(total_crimes) AS total_crimes",
        "min(struct(-total_crimes, state_key)).state_key AS top_state",
    )
    cells_df = materialize(
        _load_geocoded_states(spark, data_dir).groupBy(*cell_keys).agg(*agg_exprs)
    )
    return add_minmax_intensity(cells_df).select(
        "cell_row", "cell_column", "states", "total_crimes", "intensity", "top_state"
    )


def neighbour_comparison(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compare each state's total with the mean of the other states within ``radius_km``."""
    states_df = materialize(_load_geocoded_states(spark, data_dir)).withColumn(
        "states", lit(1)
    )
    return sum_within_radius(
        states_df, ["states", "total_crimes"], radius_km
    ).selectExpr(
        "state_key",
        "total_crimes",
        "nearby_states AS neighbours",
        "try_divide(nearby_total_crimes, nearby_states) AS neighbour_mean",
        "try_divide(total_crimes, neighbour_mean) AS ratio",
    )


def hotspot_regions(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Group states in the top crime quartile into regions, linking those within ``radius_km``.

    Each region is a connected component, identified by its minimum state key.
    """
    states_df = materialize(_load_geocoded_states(spark, data_dir))
    (threshold,) = top_share_thresholds(states_df, [], "total_crimes", one_in=4).first()
    hotspots_df = states_df.filter(col("total_crimes") >= lit(threshold))
    members_df = materialize(label_regions(hotspots_df, radius_km))
    agg_exprs = sql_columns(
        "min(state_key) AS region_key",
        "count(*) AS region_states",
        "sum(total_crimes) AS region_total",
    )
    joined_df = salted_join(
        members_df, members_df.groupBy("component").agg(*agg_exprs), ["component"]
    )
    return joined_df.select(
        "state_key", "total_crimes", "region_key", "region_states", "region_total"
    )


def _load_geocoded_states(spark: SparkSession, data_dir: str) -> DataFrame:
    has_valid_coordinates = "lat >= -90 AND lat <= 90 AND lon >= -180 AND lon <= 180"
    lookup_df = load_coordinates(spark, data_dir).filter(has_valid_coordinates)
    return attach_coordinates(
        load_districts(spark, data_dir).totals(["state_key"]), lookup_df
    )
