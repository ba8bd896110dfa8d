"""Helpers for building small test tables and comparing results."""

import math
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from blotter.plans.definitions import build_definition_sql
from blotter.sources.tables import COLUMN_TYPES

PADDING = "".join(map(chr, range(0x21)))
NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using an input table's schema. Missing fields become null."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in COLUMN_TYPES[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(data_dir, base=None, skip=None, **rows):
    """Write the input tables as Parquet, appending ``rows`` to any data read from ``base``."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in COLUMN_TYPES.keys() - {skip}:
        base_rows = pq.read_table(f"{base}/{name}.parquet").to_pylist() if base else []
        table = make_arrow_table(name, [*base_rows, *rows.get(name, ())])
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_sql_definition(data_dir, name):
    """Run a SQL definition in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in COLUMN_TYPES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(build_definition_sql(name)).to_arrow_table()


def collect_rows(result):
    """Collect the rows of a DataFrame, Arrow table or list as tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _sort_key(row):
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def group_by_key(pairs):
    """Group ``(key, value)`` pairs into a dict of lists."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def find_connected_components(nodes, has_edge):
    """Find connected components by brute-force pairwise comparison."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ]
        components.append(frozenset({node}).union(*adjacent))
    return set(components)


def assert_tiers_converged(assignments, k=5):
    """Assert that ``(value, cluster, centre)`` rows satisfy the K-means convergence invariants."""
    values, clusters, assigned_centres = (
        np.array(column) for column in zip(*assignments)
    )
    centres = np.unique(assigned_centres)
    assert len(centres) == min(k, len(set(values)))
    assert np.array_equal(centres[clusters], assigned_centres)
    min_distances = np.abs(values[:, None] - centres).min(axis=1)
    assert np.array_equal(np.abs(values - assigned_centres), min_distances)
    means = np.array(
        [values[clusters == cluster].mean() for cluster in range(len(centres))]
    )
    assert ((values - means[clusters]) ** 2).sum() >= 0.99 * (min_distances**2).sum()
