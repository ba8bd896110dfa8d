"""Tests for the command-line interface."""

import pytest

from blotter.catalog import discover_jobs
from blotter.cli import main
from tests.support import assert_same_rows, run_sql_definition


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_and_prints_result(spark, small_dir, tmp_path, capsys):
    assert (
        main(["run", "top_states", "--data", small_dir, "--output", str(tmp_path)]) == 0
    )
    assert "total_crimes" in capsys.readouterr().out
    output_df = spark.read.parquet(str(tmp_path / "top_states"))
    assert_same_rows(output_df, run_sql_definition(small_dir, "top_states"))


def test_stages_use_cli_options(spark, small_dir, tmp_path):
    options = ["--horizon", "2030-2031", "--train", "2005-2010", "--tiers", "2"]
    assert (
        main(["stages", "--data", small_dir, "--output", str(tmp_path), *options]) == 0
    )
    forecast_df, clusters_df = (
        spark.read.parquet(f"{tmp_path}/{n}") for n in ("forecast", "clusters")
    )
    assert {row.year for row in forecast_df.collect()} == {2030, 2031}
    assert {row.cluster for row in clusters_df.collect()} == {0, 1}


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["stages", "--only", "analyze", "--output", str(tmp_path)]) == 1
    assert "facts is missing or unfinished" in capsys.readouterr().err


def test_rejects_invalid_year_range(capsys):
    with pytest.raises(SystemExit):
        main(["stages", "--output", "unused", "--train", "2014-2001"])
    assert "not a span of years" in capsys.readouterr().err


@pytest.mark.parametrize("option", ["--tiers=0", "--penalty=-1", "--penalty=nan"])
def test_rejects_out_of_range_options(spark, tmp_path, capsys, option):
    assert main(["stages", "--data", "unused", "--output", str(tmp_path), option]) == 1
    assert "must" in capsys.readouterr().err
