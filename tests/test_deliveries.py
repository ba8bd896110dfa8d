"""Tests that raw CSV ingestion accounts for every row and reports rejected files."""

import logging
from collections import Counter
from datetime import datetime

import pytest

from blotter.plans.landing.files import (
    delivery_changes,
    infer_file_schemas,
    prepare_facts_from_files,
    quarantine_file_rows,
)
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    write_tables,
)


def test_every_data_line_is_loaded_or_quarantined(spark, odd_dir):
    row_counts_by_file = Counter(
        file_id
        for job in (prepare_facts_from_files, quarantine_file_rows)
        for file_id, *_ in collect_rows(job(spark, odd_dir))
    )
    lines = collect_rows(
        run_sql_definition(odd_dir, "file_lines").select(["file_id", "is_header"])
    )
    assert row_counts_by_file == Counter(
        file_id for file_id, is_header in lines if not is_header
    )


def test_rejected_files_are_recorded_and_logged(spark, odd_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, logger="blotter"):
        prepare_facts_from_files(spark, odd_dir, str(tmp_path))
    expected = [
        (file_id, "header_clash" if collision else "no_total_column")
        for file_id, _, _, missing_columns, collision in collect_rows(
            run_sql_definition(odd_dir, "normalize_file_headers")
        )
        if collision or "total_ipc_crimes" in missing_columns
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "refused_files"))
    assert_same_rows(rejected_df.select("file_id", "refusal"), expected)
    assert f"refused files: rows={len(expected)}" in caplog.text


@pytest.mark.parametrize(
    "job", [prepare_facts_from_files, quarantine_file_rows, infer_file_schemas]
)
def test_chunking_large_files_does_not_change_results(spark, odd_dir, monkeypatch, job):
    monkeypatch.setattr("blotter.operators.deliveries.CHUNK_LINES", 2)
    assert_same_rows(job(spark, odd_dir), run_sql_definition(odd_dir, job.__name__))


def test_detects_changes_between_consecutive_deliveries(spark, tmp_path, spread_out):
    header = "state,district,year,total_ipc_crimes\n"
    deliveries = [
        (9, 1, header + "A,B,2013,12\nA,,x,1\nA,,x,1\nA,C,2013,5\n"),
        (
            2,
            2,
            'Year,District,TOTAL IPC CRIMES,state\n2013,c ,5.005,a\n,,2,A\n2013,"B",12.0,A\n',
        ),
        (3, 2, header + "A,B,2013,12.01\nA,,,2\nA,D,2013,0\n"),
        (4, 3, "state,district\nA,B\n"),
    ]
    files = [
        {
            "file_id": file_id,
            "file_name": "a",
            "received_at": datetime(2015, 1, day),
            "content": content,
        }
        for file_id, day, content in deliveries
    ]
    files.append(files[0] | {"file_id": 5, "file_name": "A"})
    expected = [
        (3, 2, "B", 2013, 12.0, 12.01, "changed"),
        (3, 2, "C", 2013, 5.005, None, "removed"),
        (3, 2, "D", 2013, None, 0.0, "added"),
        (4, 3, "B", 2013, 12.01, None, "removed"),
        (4, 3, None, None, 2.0, None, "removed"),
        (4, 3, "D", 2013, 0.0, None, "removed"),
    ]
    changes_df = delivery_changes(spark, write_tables(tmp_path, extract_files=files))
    assert_same_rows(changes_df.drop("file_name", "state_key"), expected)
