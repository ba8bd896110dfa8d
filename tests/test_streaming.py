"""Tests that streaming results match batch results after restarts and out-of-order file arrival."""

import os
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blotter.errors import InputChangedError
from blotter.streaming.ingest import stream_file_ingest
from blotter.streaming.monitoring import stream_daily_filings, stream_revision_alerts
from blotter.streaming.totals import stream_hotspot_markers, stream_state_year_totals
from tests.stops import stopping
from tests.support import assert_same_rows, run_sql_definition, settings, write_tables


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_file_ingest, "facts"),
        (stream_state_year_totals, "totals"),
        (stream_hotspot_markers, "markers"),
        (stream_daily_filings, "days"),
        (stream_revision_alerts, "alerts"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, job, table
):
    for version, published in ((0, True), (1, False), (1, True)):
        with stopping(table, version, published), pytest.raises(
            StreamingQueryException
        ) as exc_info:
            job(spark, odd_dir, str(tmp_path))
        assert "stopped by the test" in str(exc_info.value)
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)), run_sql_definition(odd_dir, job.__name__)
    )
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 3


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (stream_file_ingest, "extract_files"),
        (stream_state_year_totals, "district_returns"),
        (stream_daily_filings, "district_returns"),
        (stream_revision_alerts, "district_returns"),
    ],
)
def test_handles_late_and_out_of_order_files(
    spark, odd_dir, tmp_path, monkeypatch, job, source
):
    monkeypatch.setattr("blotter.sources.versioned.MAX_PARTS", 2)
    data_dir = write_tables(tmp_path / "data", base=odd_dir, skip=source)
    landing_dir = tmp_path / "data" / f"{source}.parquet"
    landing_dir.mkdir()
    rows = pq.read_table(f"{odd_dir}/{source}.parquet").sort_by(
        [("received_at", "descending")]
    )
    chunk_size = rows.num_rows // 4 + 1
    for chunk_indices in ((0, 1), (2, 3), ()):
        for i in chunk_indices:
            pq.write_table(
                rows.slice(i * chunk_size, chunk_size), landing_dir / f"{i}.parquet"
            )
            mtime = time.time() - i * timedelta(days=30).total_seconds()
            os.utime(landing_dir / f"{i}.parquet", (mtime, mtime))
        result_df = job(spark, data_dir, str(tmp_path / "output"))
    assert_same_rows(result_df, run_sql_definition(odd_dir, job.__name__))


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (stream_file_ingest, "extract_files"),
        (stream_state_year_totals, "district_returns"),
        (stream_hotspot_markers, "district_returns"),
        (stream_hotspot_markers, "state_coords"),
        (stream_daily_filings, "district_returns"),
        (stream_revision_alerts, "district_returns"),
    ],
)
def test_handles_appends_to_single_file_source(
    spark, odd_dir, tmp_path, monkeypatch, job, source
):
    monkeypatch.setattr("blotter.streaming.feed.MIN_BATCHES", 1)
    data_dir = write_tables(tmp_path / "data", base=odd_dir, skip=source)
    rows = pq.read_table(f"{odd_dir}/{source}.parquet")
    for snapshot in (rows[: rows.num_rows // 2], rows):
        pq.write_table(snapshot, f"{data_dir}/{source}.parquet")
        result_df = job(spark, data_dir, str(tmp_path / "output"))
    assert_same_rows(result_df, run_sql_definition(odd_dir, job.__name__))


@pytest.mark.parametrize("source", ["district_returns", "district_crimes_2013"])
def test_incompatible_input_change_raises_error(spark, odd_dir, tmp_path, source):
    data_dir = write_tables(tmp_path / "data", base=odd_dir)
    stream_revision_alerts(spark, data_dir, str(tmp_path / "output"))
    path = f"{data_dir}/{source}.parquet"
    pq.write_table(pq.read_table(path)[20:], path)
    with pytest.raises(InputChangedError, match="new output folder"):
        stream_revision_alerts(spark, data_dir, str(tmp_path / "output"))


def test_file_can_be_rewritten_only_before_ingestion(spark, odd_dir, tmp_path):
    data_dir = write_tables(
        tmp_path / "the data", base=odd_dir, skip="district_returns"
    )
    landing_dir = tmp_path / "the data" / "district_returns.parquet"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    rows = pq.read_table(f"{odd_dir}/district_returns.parquet")
    pq.write_table(rows[:50], landing_dir / "first.parquet")
    stream_state_year_totals(spark, data_dir, output_dir)

    # Simulate a corrupt Parquet file.
    (landing_dir / "second.parquet").write_text("not a Parquet file")
    with pytest.raises(StreamingQueryException):
        stream_state_year_totals(spark, data_dir, output_dir)
    pq.write_table(rows[50:], landing_dir / "second.parquet")
    totals_df = stream_state_year_totals(spark, data_dir, output_dir)
    assert_same_rows(totals_df, run_sql_definition(odd_dir, "stream_state_year_totals"))

    pq.write_table(rows[:60], landing_dir / "first.parquet")
    with pytest.raises(InputChangedError, match="first.parquet was written again"):
        stream_state_year_totals(spark, data_dir, output_dir)


def test_daily_filings_are_independent_of_session_time_zone(spark, odd_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        daily_filings_df = stream_daily_filings(spark, odd_dir)
        assert_same_rows(
            daily_filings_df, run_sql_definition(odd_dir, "stream_daily_filings")
        )
