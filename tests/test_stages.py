"""Tests for the yearly CSV-to-report pipeline, using data small enough to verify by hand."""

import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.errors import StageInputError
from blotter.operators.markers import build_marker_table
from blotter.plans.stages import runner as runner_module
from blotter.plans.stages.analysis import (
    AnalysisSettings,
    analyze_facts,
    state_year_panel,
)
from blotter.plans.stages.outputs import read_output
from blotter.plans.stages.presentation import hotspot_geojson
from blotter.plans.stages.runner import STAGES, StageInputs, StageRunner, run_all_stages
from blotter.sources.local import create_local_df
from tests.stops import SimulatedCrash
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    group_by_key,
    collect_rows,
)

RAW_CSV_EXTRACTS = (
    "STATE/UT,DISTRICT,YEAR,EXTRA,TOTAL IPC CRIMES\n"
    "ALPHA,NORTH,2001,1,100\nALPHA,SOUTH,2001,2,200\nALPHA,NORTH,2002,1,400\n"
    "BETA,EAST,2001,0,50\nBETA,EAST,2002,0,\n",
    "YEAR,STATE/UT,TOTAL IPC CRIMES\n2013,ALPHA,500\n2013,BETA,325\n2013,BETA,n/a\n",
    "States/UTs,District,Year,Total Cognizable IPC crimes\n"
    "Alpha,North,2014,600\nAlpha,Total,2014,600\nG & H,West,2014,100\n",
)
COORDINATES_CSV = "lon,lat,state_key\n70,10,ALPHA\n80,20,BETA\n"

EXPECTED_REPORT = f"""CRIME SUMMARY REPORT
{"=" * 70}

DATA PERIOD: 2001-2014

OVERALL STATISTICS:
  Total Crimes (2001-2014): 2,875
  Average Crimes per Record: 410
  Maximum Crimes in Single Year-State: 1,200
  Minimum Crimes in Single Year-State: 50

TOP 10 STATES BY TOTAL CRIMES:
  1. ALPHA: 1,200
  2. Alpha: 1,200
  3. BETA: 375
  4. G & H: 100

YEARLY TRENDS:
  Year 2001: 350
  Year 2002: 400
  Year 2013: 825
  Year 2014: 1,300

{"=" * 70}
"""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    paths = [csv_dir / f"{index}.csv" for index in range(len(RAW_CSV_EXTRACTS) + 1)]
    for path, text in zip(paths, (*RAW_CSV_EXTRACTS, COORDINATES_CSV)):
        path.write_text(text)
    return StageInputs(
        extract_csvs=tuple(map(str, paths[:-1])), coordinates_csv=str(paths[-1])
    )


@pytest.fixture(scope="module")
def finished(spark, inputs, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("run"))
    assert StageRunner(spark, inputs, output_dir).run() == list(STAGES)
    return output_dir


def test_panel_groups_by_raw_state_name_and_includes_subtotals(spark, finished):
    expected = [
        ("ALPHA", 2001, 300.0),
        ("ALPHA", 2002, 400.0),
        ("ALPHA", 2013, 500.0),
        ("Alpha", 2014, 1200.0),
        ("BETA", 2001, 50.0),
        ("BETA", 2013, 325.0),
        ("G & H", 2014, 100.0),
    ]
    assert_same_rows(read_output(spark, finished, "panel"), expected)


def test_marker_scaling_includes_states_without_coordinates(spark, finished):
    markers_df = read_output(spark, finished, "markers").select(
        "state", "lat", "radius", "label"
    )
    expected = [
        ("ALPHA", 10.0, 20.0, "ALPHA<br>Total Crimes: 1200"),
        ("Alpha", 10.0, 20.0, "ALPHA<br>Total Crimes: 1200"),
        ("BETA", 20.0, 8.75, "BETA<br>Total Crimes: 375"),
    ]
    assert_same_rows(markers_df, expected)


def test_equal_totals_produce_minimum_marker_radius(spark):
    rows = [("A", 2001, 5.0), ("B", 2001, 5.0), (None, 2001, 9.0)]
    panel_df = create_local_df(
        spark, rows, "state string, year int, total_crimes double"
    )
    lookup_df = create_local_df(
        spark, [("A", 0.0, 0.0)], "state_key string, lat double, lon double"
    )
    assert collect_rows(
        build_marker_table(panel_df, lookup_df).select("intensity", "radius")
    ) == [(0, 5)]


def test_three_distinct_totals_produce_three_clusters(spark, finished):
    clusters_df = read_output(spark, finished, "clusters").select(
        "state", "cluster", "features"
    )
    expected = [
        ("G & H", 0, [100]),
        ("BETA", 1, [375]),
        ("ALPHA", 2, [1200]),
        ("Alpha", 2, [1200]),
    ]
    assert_same_rows(clusters_df, expected)


def test_report_file_matches_expected_text(finished):
    assert Path(finished, "report.txt").read_text() == EXPECTED_REPORT


def test_interrupted_run_resumes_and_completed_run_reruns_all_stages(
    spark, inputs, finished, tmp_path, monkeypatch, caplog
):
    expected = StageRunner(spark, inputs, finished).account().toArrow()
    runner = StageRunner(spark, inputs, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("blotter.plans.stages.analysis.store_forecast", stop)
        runner.run()
    with pytest.raises(StageInputError, match="analyze"):
        runner.run("present")

    assert runner.run() == ["analyze", "present"]
    assert_same_rows(runner.account(), expected)
    with caplog.at_level(logging.INFO, logger="blotter"):
        assert runner.run() == list(STAGES)
    assert_same_rows(runner.account(), expected)
    assert "cleaned facts: rows=9" in caplog.text
    assert "loaded facts: rows=9" in caplog.text


def test_completed_stage_reruns_when_settings_change(
    spark, inputs, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(runner_module, "present", stop)
        StageRunner(spark, inputs, str(tmp_path)).run()
    new_settings = AnalysisSettings(horizon=range(2015, 2017))
    assert StageRunner(spark, inputs, str(tmp_path), new_settings).run() == [
        "analyze",
        "present",
    ]
    assert read_output(spark, str(tmp_path), "forecast").count() == 2


@pytest.mark.parametrize(
    ("stage", "needed"), [("analyze", "facts"), ("present", "panel")]
)
def test_stage_requires_complete_upstream_output(
    spark, inputs, tmp_path, stage, needed
):
    (tmp_path / needed).mkdir()
    with pytest.raises(StageInputError, match=needed):
        StageRunner(spark, inputs, str(tmp_path)).run(stage)


def test_truncated_progress_file_marks_no_stage_complete(spark, inputs, tmp_path):
    (tmp_path / "_progress.json").write_text('{"prepare": "Stage')
    with pytest.raises(StageInputError, match="needs stage prepare"):
        StageRunner(spark, inputs, str(tmp_path)).run("analyze")


@pytest.mark.parametrize("entry", ["1,1, alpha", "1,,GAMMA"])
def test_duplicate_or_incomplete_lookup_entry_is_rejected(spark, tmp_path, entry):
    (tmp_path / "lookup.csv").write_text(COORDINATES_CSV + entry)
    with pytest.raises(StageInputError, match="repeated or incomplete"):
        StageInputs(coordinates_csv=str(tmp_path / "lookup.csv")).coordinates(spark)


def test_run_summary_reports_row_counts_and_totals_for_all_outputs(spark, odd_dir):
    def get_count_and_sum(name, column=None):
        table = run_sql_definition(odd_dir, name)
        return table.num_rows, column and sum(table[column].to_pylist())

    expected = [
        ("facts", *get_count_and_sum("prepare_facts", "total_ipc_crimes")),
        ("panel", *get_count_and_sum("state_year_panel", "total_crimes")),
        ("clusters", *get_count_and_sum("totals_by_state", "total_crimes")),
        ("forecast", *get_count_and_sum("forecast_trend", "prediction")),
        ("markers", *get_count_and_sum("hotspot_markers", "total_crimes")),
        ("report", *get_count_and_sum("summary_report")),
    ]
    assert_same_rows(run_all_stages(spark, odd_dir), expected)


def test_analysis_unions_panel_forecast_and_clusters(spark, odd_dir):
    tables = group_by_key(
        (row[0], row[1:]) for row in collect_rows(analyze_facts(spark, odd_dir))
    )
    assert_same_rows(
        [row[:3] for row in tables["panel"]],
        run_sql_definition(odd_dir, "state_year_panel"),
    )
    assert_same_rows(
        [row[1:3] for row in tables["forecast"]],
        run_sql_definition(odd_dir, "forecast_trend"),
    )
    assert_same_rows(
        [row[:3:2] for row in tables["cluster"]],
        run_sql_definition(odd_dir, "totals_by_state"),
    )
    cluster_ids = [
        cluster_id for _, cluster_id in sorted(row[2:] for row in tables["cluster"])
    ]
    assert cluster_ids == sorted(cluster_ids)
    assert set(cluster_ids) == set(range(5))


def test_geojson_contains_all_markers(spark, odd_dir):
    features = [
        json.loads(line) for (line,) in collect_rows(hotspot_geojson(spark, odd_dir))
    ]
    actual = [
        (
            *feature["geometry"]["coordinates"],
            *map(feature["properties"].get, ("popup", "radius")),
        )
        for feature in features
    ]
    expected = run_sql_definition(odd_dir, "hotspot_markers").select(
        ["lon", "lat", "label", "radius"]
    )
    assert_same_rows(actual, expected)


def test_panel_is_sorted_across_part_files(spark, odd_dir, tmp_path, spread_out):
    state_year_panel(spark, odd_dir, str(tmp_path))
    parts = sorted((tmp_path / "panel").glob("part-*"))
    sort_keys = [
        (state is not None, state, year is not None, year)
        for part in parts
        for state, year, _ in collect_rows(pq.read_table(part))
    ]
    assert len(parts) > 1
    assert sort_keys == sorted(sort_keys)
