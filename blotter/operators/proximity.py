"""Exact radius-based sums and clustering for geographic points.

Points are converted to 3D Cartesian coordinates, where Euclidean distance orders pairs the same way
as great-circle distance, and neither the antimeridian nor the poles need special handling. Points
with identical coordinates are merged into one location, which is joined to its nearby grid cells.

Dense cells are never compared point by point. A dense cell entirely within the radius contributes
its pre-aggregated sums, and one that crosses the boundary is split into eight, as in an octree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, floor, log2, when, zeroifnull

from blotter.functions.expressions import sql_columns
from blotter.operators.components import label_components
from blotter.operators.partitioning import salted_join, repartition_by_hash
from blotter.sources.files import write_temp_table
from blotter.sources.storage import materialize

EARTH_RADIUS_KM = 6371.0

# A cell is dense if it has more than this many distinct points, unless it is so small that
# floating-point precision can no longer separate them.
POINTS_PER_CELL = 96
MIN_CELL_SIZE = 1e-12

# Amounts in one magnitude bucket differ by a factor of at most 2 to this power. Doubles span about
# 100 buckets.
MAGNITUDE_BITS = 20

_AXES = ("x", "y", "z")
_CELL = ["cell_x", "cell_y", "cell_z"]
_COORDINATE_COLUMNS = ["lat", "lon"]

# SQL for squared distances from a query point to a target point, and to a cell's bounding box.
_SQUARED_DISTANCE_SQL = " + ".join(f"pow({a} - at_{a}, 2)" for a in _AXES)
_MIN_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow(greatest(low_{a} - {a}, {a} - high_{a}, 0), 2)" for a in _AXES
)
_MAX_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow(greatest({a} - low_{a}, high_{a} - {a}), 2)" for a in _AXES
)

# SQL for a point's subcell (the ``patch`` column): a cube whose diagonal is just under the radius.
_SUBCELL_KEY_SQL = (
    "concat_ws(' ', floor(x * 1.75D), floor(y * 1.75D), floor(z * 1.75D))"
)


def sum_within_radius(
    points: DataFrame,
    amounts: Sequence[str],
    radius_km: float,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Add ``nearby_<amount>`` to each row: the sum over the *other* rows within ``radius_km``.

    ``points`` must have valid ``lat`` and ``lon`` in degrees, and should be materialized.
    """
    # Each row subtracts its own amount from its neighbourhood sum. Sum each magnitude bucket
    # separately so that a huge amount does not cause precision loss for its small neighbours.
    buckets = _split_by_magnitude(points, amounts)
    bucket_cols = {name: col for cols in buckets.values() for name, col in cols.items()}
    sums = [F.sum(col).alias(name) for name, col in bucket_cols.items()]
    locations = materialize(
        _add_cartesian_coordinates(
            points.groupBy(*_COORDINATE_COLUMNS).agg(*sums), radius_km
        )
    )
    neighbours = _join_within_radius(
        locations, points_per_cell, amounts=list(bucket_cols)
    )
    radius_sums = neighbours.groupBy(*_COORDINATE_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in bucket_cols)
    )
    nearby_cols = {
        f"nearby_{amount}": sum(
            F.col(name) - col for name, col in buckets[amount].items()
        )
        for amount in amounts
    }
    return (
        salted_join(points, radius_sums, _COORDINATE_COLUMNS)
        .withColumns(nearby_cols)
        .drop(*bucket_cols)
    )


def label_regions(
    points: DataFrame, radius_km: float, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Label each row with its connected ``component``, linking points within ``radius_km``.

    All points in a subcell are connected, so the graph has one node per subcell and few edges per
    node. ``points`` must have valid ``lat`` and ``lon`` in degrees, and should be materialized.
    """
    edge_cols = ["own_patch", "patch"]

    def add_source_subcell(df: DataFrame) -> DataFrame:
        return df.withColumn("own_patch", expr(_SUBCELL_KEY_SQL))

    def drop_known_edges(boundary: DataFrame, contained: DataFrame) -> DataFrame:
        known_edges = add_source_subcell(contained).select(*edge_cols).distinct()
        return add_source_subcell(boundary).join(known_edges, edge_cols, "left_anti")

    projected = _add_cartesian_coordinates(points, radius_km).withColumn(
        "patch", expr(_SUBCELL_KEY_SQL)
    )
    locations = materialize(
        projected.select(*_COORDINATE_COLUMNS, *_AXES, "patch").distinct()
    )
    neighbours = _join_within_radius(
        locations, points_per_cell, labels=["patch"], still_open=drop_known_edges
    )
    return label_components(
        projected, "patch", add_source_subcell(neighbours).select(*edge_cols)
    ).drop(*_AXES, "patch")


def _split_by_magnitude(
    points: DataFrame, amounts: Sequence[str]
) -> dict[str, dict[str, Column]]:
    """Split each amount into named columns that sum to it, one per magnitude bucket in the data."""
    magnitudes = [zeroifnull(floor(log2(F.abs(a)) / MAGNITUDE_BITS)) for a in amounts]
    distinct_magnitudes = points.agg(*map(collect_set, magnitudes)).first()
    return {
        amount: {
            f"_{amount}_{index}": when(magnitude == value, F.col(amount)).otherwise(0)
            for index, value in enumerate(sorted(values) or [0])
        }
        for amount, magnitude, values in zip(amounts, magnitudes, distinct_magnitudes)
    }


def _add_cartesian_coordinates(points: DataFrame, radius_km: float) -> DataFrame:
    """Add ``x``, ``y`` and ``z``, scaled so that points ``radius_km`` apart are at distance 1."""
    angle = min(radius_km / EARTH_RADIUS_KM, math.pi)
    chord = f"{2 * math.sin(angle / 2)!r}D"
    return points.selectExpr(
        "*",
        f"cos(radians(lat)) * cos(radians(lon)) / {chord} AS x",
        f"cos(radians(lat)) * sin(radians(lon)) / {chord} AS y",
        f"sin(radians(lat)) / {chord} AS z",
    )


def _join_within_radius(
    locations: DataFrame,
    points_per_cell: int,
    amounts: Sequence[str] = (),
    labels: Sequence[str] = (),
    still_open: Callable[
        [DataFrame, DataFrame], DataFrame
    ] = lambda boundary, _: boundary,
) -> DataFrame:
    """Join each query point to the ``labels`` and ``amounts`` of target points within distance 1.

    An output row represents one target, or all targets in a cell that share the same labels. Every
    point in range, including the query point, is covered exactly once. ``still_open`` can prune
    queries against boundary cells that fully contained cells have made redundant.
    """
    box_keys = [*_CELL, *labels]
    cell_size = 2.0
    queries = _explode_neighbour_cells(
        locations, lambda axis: f"floor(({axis} - 1) / 2)"
    )
    targets = locations.selectExpr(
        *(f"{axis} AS at_{axis}" for axis in _AXES), *labels, *amounts
    )
    join_keys = _CELL
    matches = []
    while True:
        targets = targets.withColumns(
            {f"cell_{a}": floor(F.col(f"at_{a}") / cell_size) for a in _AXES}
        )
        dense_cells = write_temp_table(
            _aggregate_bounding_boxes(targets, box_keys, amounts).filter(
                f"spots > {points_per_cell:d}"
            )
        )
        is_last_level = cell_size < MIN_CELL_SIZE or dense_cells.isEmpty()
        sparse_targets = (
            targets
            if is_last_level
            else targets.join(dense_cells, box_keys, "left_anti")
        )
        matches.append(
            queries.join(sparse_targets, join_keys).filter(
                f"{_SQUARED_DISTANCE_SQL} <= 1"
            )
        )
        if is_last_level:
            break

        intersecting = queries.join(dense_cells, join_keys).filter(
            f"{_MIN_SQUARED_DISTANCE_SQL} <= 1"
        )
        contained = intersecting.filter(f"{_MAX_SQUARED_DISTANCE_SQL} <= 1")
        matches.append(contained)
        boundary = still_open(
            intersecting.filter(f"{_MAX_SQUARED_DISTANCE_SQL} > 1"), contained
        )
        boundary = write_temp_table(
            repartition_by_hash(
                boundary.select(*_COORDINATE_COLUMNS, *_AXES, *box_keys),
                *_COORDINATE_COLUMNS,
            )
        )
        if boundary.isEmpty():
            break

        queries = _explode_neighbour_cells(
            boundary, lambda axis: f"cell_{axis} * 2", labels
        )
        targets = write_temp_table(targets.join(dense_cells, box_keys, "left_semi"))
        cell_size, join_keys = cell_size / 2, box_keys
    columns = [*_COORDINATE_COLUMNS, *_AXES, *labels, *amounts]
    return reduce(DataFrame.union, (df.select(*columns) for df in matches))


def _aggregate_bounding_boxes(
    targets: DataFrame, box_keys: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Compute the point count, bounding box and sums of the targets, grouped by ``box_keys``."""
    aggs = sql_columns(
        "count(*) AS spots",
        *(f"min(at_{axis}) AS low_{axis}" for axis in _AXES),
        *(f"max(at_{axis}) AS high_{axis}" for axis in _AXES),
        *(f"sum({amount}) AS {amount}" for amount in amounts),
    )
    return targets.groupBy(*box_keys).agg(*aggs)


def _explode_neighbour_cells(
    locations: DataFrame, corner: Callable[[str], str], labels: Sequence[str] = ()
) -> DataFrame:
    """Explode each location over the 2 x 2 x 2 cell block starting at the SQL ``corner(axis)``."""
    offsets = ", ".join(f"struct{offset}" for offset in product((0, 1), repeat=3))
    exploded = locations.selectExpr(
        "*", f"inline(array({offsets})) AS (step_x, step_y, step_z)"
    )
    cells = [f"{corner(axis)} + step_{axis} AS cell_{axis}" for axis in _AXES]
    return exploded.selectExpr(*_COORDINATE_COLUMNS, *_AXES, *labels, *cells)
