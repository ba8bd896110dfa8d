"""Tests for neighbourhoods and regions against brute-force great-circle distances."""

import math
import random

import pytest

from blotter.operators.proximity import label_regions, sum_within_radius
from blotter.plans.maps.areas import hotspot_regions, neighbour_comparison
from blotter.sources.local import create_local_df
from tests.support import (
    assert_same_rows,
    find_connected_components,
    run_sql_definition,
    group_by_key,
    collect_rows,
)


def near(a, b, radius_km=30):
    """Return whether two ``(id, lat, lon, ...)`` rows are within the radius (haversine distance)."""
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, row[1:3]) for row in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    half_chord = math.sqrt(min(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term, 1))
    return 2 * 6371 * math.asin(half_chord) <= radius_km


def make_edge_case_points():
    rng = random.Random(6)
    date_line = [
        (rng.uniform(-1.5, 1.5), rng.uniform(-1.5, 1.5) % 360 - 180) for _ in range(90)
    ]
    pole = [(rng.uniform(89.4, 90), rng.uniform(-180, 180)) for _ in range(30)]
    pole += [(90.0, float(lon)) for lon in range(0, 120, 10)]
    dense_cluster = [(rng.gauss(20, 0.15), rng.gauss(78, 0.15)) for _ in range(250)]
    duplicates = [(20.0, 78.0)] * 100
    radius_deg = math.degrees(30 / 6371)
    boundary = [
        (-40.0, 0.0),
        (-40 + radius_deg * 0.999999, 0.0),
        (-40 - radius_deg * 1.000001, 0.0),
    ]
    coords = date_line + pole + dense_cluster + duplicates + boundary
    return [
        (point_id, lat, lon, rng.randrange(1000))
        for point_id, (lat, lon) in enumerate(coords)
    ]


POINTS = make_edge_case_points()


@pytest.fixture
def points(spark):
    return create_local_df(
        spark, POINTS, "id int, lat double, lon double, cases bigint"
    )


@pytest.mark.parametrize("cell_spots", [1000, 8])
def test_sum_within_radius(points, cell_spots):
    expected = [
        (a[0], sum(b[3] for b in POINTS if b is not a and near(a, b))) for a in POINTS
    ]
    sums_df = sum_within_radius(points, ["cases"], 30, cell_spots)
    assert_same_rows(sums_df.select("id", "nearby_cases"), expected)


@pytest.mark.parametrize("cell_spots", [1000, 1])
def test_large_value_does_not_reduce_neighbour_sum_precision(spark, cell_spots):
    rows = [
        (1, 20.0, 78.0, 1e18),
        (2, 20.0, 78.0, 5.0),
        (3, 20.1, 78.0, 7.0),
        (4, 20.0, 78.1, 0.0),
    ]
    points_df = create_local_df(
        spark, rows, "id int, lat double, lon double, cases double"
    )
    sums_df = sum_within_radius(points_df, ["cases"], 30, cell_spots).select(
        "id", "nearby_cases"
    )
    assert_same_rows(sums_df, [(1, 12.0), (2, 1e18), (3, 1e18), (4, 1e18)])


@pytest.mark.parametrize("cell_spots", [1000, 8])
def test_regions(points, cell_spots):
    regions = group_by_key(
        collect_rows(label_regions(points, 30, cell_spots).select("component", "id"))
    )
    expected = [
        sorted(point[0] for point in group)
        for group in find_connected_components(POINTS, near)
    ]
    assert sorted(map(sorted, regions.values())) == sorted(expected)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_neighbour_comparison(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    states = collect_rows(run_sql_definition(data_dir, "located_states"))
    expected = []
    for state in states:
        nearby_totals = [
            other[3] for other in states if other is not state and near(state, other)
        ]
        mean = sum(nearby_totals) / len(nearby_totals) if nearby_totals else None
        expected.append(
            (
                state[0],
                state[3],
                len(nearby_totals),
                mean,
                state[3] / mean if mean else None,
            )
        )
    assert_same_rows(neighbour_comparison(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_hotspot_regions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    states = collect_rows(run_sql_definition(data_dir, "located_states"))
    hotspots = [a for a in states if 4 * sum(b[3] > a[3] for b in states) < len(states)]
    expected = [
        (
            state[0],
            state[3],
            min(region)[0],
            len(region),
            sum(member[3] for member in region),
        )
        for region in find_connected_components(hotspots, near)
        for state in region
    ]
    assert_same_rows(hotspot_regions(spark, data_dir), expected)
