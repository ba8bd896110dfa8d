"""Tests that table updates are order-independent, idempotent and recoverable after a crash."""

import shutil

import pyarrow.parquet as pq
import pytest

from blotter.plans.inputs import load_districts
from blotter.plans.updates.corrections import (
    CorrectedSeries,
    merge_returns,
    return_history,
)
from blotter.plans.updates.panel import IncrementalPanel, add_extracts_to_panel
from blotter.sources.tables import DISTRICT_EXTRACTS, read_table
from blotter.sources.versioned import VersionedTable
from blotter.streaming.totals import IncrementalTotals
from tests.stops import SimulatedCrash, stopping
from tests.support import assert_same_rows, run_sql_definition, write_tables


def test_applying_returns_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    series = CorrectedSeries(spark, str(tmp_path))
    series.start_from(load_districts(spark, odd_dir).rows())
    returns_df = read_table(spark, odd_dir, "district_returns")
    for predicate in (
        "filed_at >= '2015-03-29'",
        "filed_at < '2015-03-29'",
        "filed_at < '2015-06-01'",
    ):
        series.apply(returns_df.filter(predicate))
    assert_same_rows(series.read(), run_sql_definition(odd_dir, "merge_returns"))


def test_interrupted_merge_preserves_previous_version(spark, odd_dir, tmp_path):
    with stopping("corrected_series", version=1), pytest.raises(SimulatedCrash):
        merge_returns(spark, odd_dir, str(tmp_path))
    stored_df = CorrectedSeries(spark, str(tmp_path / "corrected_series")).read()
    assert_same_rows(
        stored_df.drop("origin", "return_id"),
        run_sql_definition(odd_dir, "district_series"),
    )
    merged_df = merge_returns(spark, odd_dir, str(tmp_path))
    assert_same_rows(merged_df, run_sql_definition(odd_dir, "merge_returns"))


def test_merge_reflects_changed_inputs(spark, odd_dir, tmp_path):
    data_dir = write_tables(tmp_path / "data", base=odd_dir)
    extract = pq.read_table(f"{odd_dir}/district_crimes_2013.parquet")
    returns = pq.read_table(f"{odd_dir}/district_returns.parquet").sort_by("return_id")
    changes = [
        ("district_returns", returns[: returns.num_rows // 2]),
        ("district_returns", returns),
        ("district_crimes_2013", extract[extract.num_rows // 3 :]),
        ("district_returns", returns[returns.num_rows // 2 :]),
    ]
    for table_name, rows in changes:
        pq.write_table(rows, f"{data_dir}/{table_name}.parquet")
        merged_df = merge_returns(spark, data_dir, str(tmp_path / "output"))
        assert_same_rows(merged_df, run_sql_definition(data_dir, "merge_returns"))


def test_single_return_reads_and_writes_one_bucket_per_table(spark, odd_dir, tmp_path):
    returns_df = read_table(spark, odd_dir, "district_returns")
    series = CorrectedSeries(spark, str(tmp_path / "series"))
    series.start_from(load_districts(spark, odd_dir).rows())
    totals = IncrementalTotals(
        spark, str(tmp_path), ["state_key", "year"], feed_bytes=0
    )
    totals.apply(returns_df, 0)

    def get_parts(name):
        return set(VersionedTable(spark, str(tmp_path / name)).version.parts)

    for batch_id in (1, 2):
        parts_before = {
            name: get_parts(name) for name in ("series", "figures", "totals")
        }
        single_return_df = spark.sql(
            f"SELECT -{batch_id}L AS return_id, 'A' AS state, 'B' AS district, 2013 AS year,"
            f" {batch_id}L AS total_ipc_crimes, TIMESTAMP_NTZ '2016-01-0{batch_id}' AS filed_at"
        )
        series.apply(single_return_df)
        totals.apply(single_return_df, batch_id)
        for name, old_parts in parts_before.items():
            assert (
                len(old_parts) > 10
                and len(get_parts(name) - old_parts)
                == len(old_parts - get_parts(name))
                == 1
            )
            # Delete the unchanged buckets so the second batch fails if it reads any of them.
            for unchanged_part in old_parts & get_parts(name):
                shutil.rmtree(tmp_path / name / unchanged_part, ignore_errors=True)


@pytest.mark.parametrize("published", [False, True])
def test_interrupted_load_is_not_double_counted(spark, odd_dir, tmp_path, published):
    with stopping("running_panel", version=1, published=published), pytest.raises(
        SimulatedCrash
    ):
        add_extracts_to_panel(spark, odd_dir, str(tmp_path))
    panel_df = add_extracts_to_panel(spark, odd_dir, str(tmp_path))
    assert_same_rows(panel_df, run_sql_definition(odd_dir, "add_extracts_to_panel"))
    assert IncrementalPanel(spark, str(tmp_path / "running_panel")).applied == [
        *DISTRICT_EXTRACTS
    ]


def test_return_history_is_complete_when_keys_span_partitions(
    spark, odd_dir, spread_out
):
    assert_same_rows(
        return_history(spark, odd_dir), run_sql_definition(odd_dir, "return_history")
    )
