"""Tests for ranks and order statistics across many partitions against a Python reference."""

import random
import statistics
from itertools import accumulate

import pytest

from blotter.operators.ordering import (
    concentration,
    exact_medians,
    scan_in_order,
    top_share_thresholds,
)
from blotter.sources.local import create_local_df
from tests.support import assert_same_rows, group_by_key

pytestmark = pytest.mark.usefixtures("spread_out")


def make_skewed_rows():
    """Generate a dominant group, half of it one value, plus small, single-row and all-zero groups."""
    rng = random.Random(3)
    sizes = {
        "hot": 600,
        "even": 40,
        "odd": 31,
        **{f"small {n}": n % 3 + 1 for n in range(30)},
    }
    pairs = [
        (group, float(rng.choice([7, rng.randrange(200)])))
        for group, size in sizes.items()
        for _ in range(size)
    ]
    return [
        (*pair, row_id)
        for row_id, pair in enumerate([*pairs, ("zero", 0.0), ("zero", 0.0)])
    ]


ROWS = make_skewed_rows()
VALUES_BY_GROUP = group_by_key((group, value) for group, value, _ in ROWS)


@pytest.fixture
def rows(spark):
    return create_local_df(spark, ROWS, "name string, value double, id int")


@pytest.mark.parametrize(
    ("group", "many"), [([], False), (["name"], False), (["name"], True)]
)
def test_scan_matches_window_semantics(rows, group, many):
    expected = []
    for group_rows in group_by_key(
        (row[0] if group else None, row) for row in ROWS
    ).values():
        group_rows.sort(key=lambda row: (-row[1], row[2]))
        sums = list(accumulate(value for _, value, _ in group_rows))
        ids = [row_id for _, _, row_id in group_rows]
        for index, (row_id, next_id) in enumerate(zip(ids, [*ids[1:], None])):
            expected.append(
                (row_id, index + 1, len(ids), sums[index], sums[-1], next_id)
            )

    scanned_df = scan_in_order(
        rows, group, ["-value", "id"], {"n": "1", "sum": "value"}, ["id"], many
    )
    actual_df = scanned_df.select(
        "id", "running_n", "all_n", "running_sum", "all_sum", "next.id"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_medians(rows):
    expected = [
        (group, statistics.median(values)) for group, values in VALUES_BY_GROUP.items()
    ]
    assert_same_rows(exact_medians(rows, ["name"], "value"), expected)


@pytest.mark.parametrize("one_in", [4, 10])
def test_top_share_thresholds(rows, one_in):
    def compute_threshold(values):
        return min(
            v
            for v in values
            if sum(other > v for other in values) * one_in < len(values)
        )

    expected = [
        (group, compute_threshold(values)) for group, values in VALUES_BY_GROUP.items()
    ]
    assert_same_rows(top_share_thresholds(rows, ["name"], "value", one_in), expected)


def test_concentration_matches_brute_force(rows):
    def compute_metrics(values):
        total = sum(values)
        if not total:
            return len(values), total, None, None
        gini = sum(abs(a - b) for a in values for b in values) / (
            2 * len(values) * total
        )
        num_below_half = sum(
            cumsum < total / 2 for cumsum in accumulate(sorted(values, reverse=True))
        )
        return len(values), total, gini, num_below_half + 1

    expected = [
        (group, *compute_metrics(values)) for group, values in VALUES_BY_GROUP.items()
    ]
    assert_same_rows(concentration(rows, ["name"], "value"), expected)
