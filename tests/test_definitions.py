"""Test all jobs on edge-case and empty tables, using SQL definitions where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter.catalog import discover_jobs
from blotter.errors import ModelFitError
from blotter.plans.definitions import list_definition_names
from tests.support import assert_same_rows, run_sql_definition, collect_rows

JOBS = discover_jobs()

JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in list_definition_names()]
SORTED_JOBS = {"sorted_panel", "states_by_total"}

JOBS_REQUIRING_TRAINING_ROWS = {
    "analyze_facts",
    "forecast_trend",
    "trend_coefficients",
    "actual_and_forecast",
    "run_all_stages",
    "district_lag_forecast",
    "score_saved_tiers",
    "trend_residuals",
    "trend_predictions",
    "scaled_state_features",
    "kmeans_centres",
    "kmeans_members",
}

# Expected row counts for jobs that have no SQL definition and return rows even on empty input.
FIXED_ROW_COUNTS = {"approx_distinct_districts": 105, "export_report_text": 12}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, empty_dir):
    """Submit the selected tests' jobs concurrently, since small jobs spend most time waiting."""
    data_dir_by_test = {
        test_job_matches_its_definition: odd_dir,
        test_job_copes_with_empty_tables: empty_dir,
    }
    cases = [
        (item.callspec.params["name"], data_dir_by_test[item.function])
        for item in request.session.items
        if item.function in data_dir_by_test
    ]

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_its_definition(results, odd_dir, name):
    actual = results[name, odd_dir].result()
    expected = run_sql_definition(odd_dir, name)
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    assert_same_rows(actual, expected)
    if name in SORTED_JOBS:
        assert collect_rows(actual) == collect_rows(expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_copes_with_empty_tables(results, empty_dir, name):
    future = results[name, empty_dir]
    if name in JOBS_REQUIRING_TRAINING_ROWS:
        with pytest.raises(ModelFitError):
            future.result()
    elif name in JOBS_WITH_DEFINITIONS:
        assert_same_rows(future.result(), run_sql_definition(empty_dir, name))
    else:
        assert future.result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
