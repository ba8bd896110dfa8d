"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from blotter.plans.quality.sketches import (
    PERCENTILES,
    approx_distinct_districts,
    approx_heavy_states,
    approx_total_quantiles,
)
from tests.support import (
    run_sql_definition,
    group_by_key,
    collect_rows,
    settings,
    write_tables,
)


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory, odd_dir):
    """Write the edge-case tables with more states and districts than any sketch tracks exactly."""
    intervals = [("Third", 3), ("Above", 60), ("Below", 160)]
    rows = [
        {
            "state_ut": next(
                (name for name, step in intervals if n % step == step // 2), f"S{n}"
            ),
            "district": f"D{n}",
            "year": 2012 + n % 2,
            "total_ipc_crimes": n * n % 9973,
        }
        for n in range(90_000)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("wide"), base=odd_dir, district_crimes_2013=rows
    )
    path = f"{data_dir}/district_crimes_2013.parquet"
    pq.write_table(
        pq.read_table(path).sort_by("total_ipc_crimes"), path, row_group_size=300
    )
    return data_dir


@pytest.fixture(
    params=["128m", "4k"], ids=["few tasks", "hundreds of tasks"], autouse=True
)
def task_size(request, spark, monkeypatch):
    monkeypatch.setattr("blotter.plans.quality.sketches.BUNDLES", 16)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


@pytest.fixture(scope="module")
def facts(wide_dir):
    columns = ["state_key", "district_key", "year", "total_ipc_crimes"]
    return collect_rows(run_sql_definition(wide_dir, "facts").select(columns))


def test_quantiles_are_within_half_a_percentage_point(spark, wide_dir, facts):
    totals = group_by_key(
        (f[2], f[3]) for f in facts if f[1] != "TOTAL" and f[2] is not None
    )
    estimates = sorted(collect_rows(approx_total_quantiles(spark, wide_dir)))
    assert [row[:2] for row in estimates] == [
        (y, p) for y in sorted(totals) for p in PERCENTILES
    ]
    for year, percentile, count, estimate in estimates:
        assert count == len(totals[year]) and estimate in totals[year]
        assert (
            100 * sum(total < estimate for total in totals[year])
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(total <= estimate for total in totals[year])
            >= (percentile - 0.5) * count
        )


def test_distinct_districts_are_within_five_percent(spark, wide_dir, facts):
    districts = group_by_key(
        (f[2], f[:2]) for f in facts if f[0] and f[1] not in (None, "TOTAL")
    )
    estimates = collect_rows(approx_distinct_districts(spark, wide_dir))
    assert len({row[:2] for row in estimates}) == len(estimates) == 105
    for first_year, last_year, estimate in estimates:
        exact = len(
            set().union(
                *(districts.get(year, ()) for year in range(first_year, last_year + 1))
            )
        )
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_finds_all_heavy_hitters_and_excludes_infrequent_states(spark, wide_dir, facts):
    exact_counts = Counter(fact[0] for fact in facts if fact[0])
    total_rows = exact_counts.total()
    estimates = collect_rows(approx_heavy_states(spark, wide_dir))
    heavy_hitters = {
        state for state, count in exact_counts.items() if count >= 0.01 * total_rows
    }
    assert {"THIRD", "ABOVE"} <= heavy_hitters <= {state for state, _, _ in estimates}
    for state, estimate, reported_total in estimates:
        assert exact_counts[state] >= 0.005 * total_rows
        assert abs(estimate - exact_counts[state]) <= 0.005 * total_rows
        assert reported_total == total_rows
