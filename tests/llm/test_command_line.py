"""Tests for the CLI that runs the training data jobs."""

from blotter.llm.__main__ import JOBS, main


def test_jobs_write_results_and_files_to_same_output_dir(spark, small_dir, tmp_path):
    assert len(JOBS) == 10
    for job in ("chat_transcripts", "archived_pages"):
        main([job, "--data", small_dir, "--output", str(tmp_path)])
        assert spark.read.parquet(str(tmp_path / job)).count() > 0
    assert list(tmp_path.glob("*.warc.gz"))
