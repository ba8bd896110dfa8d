"""Tests for column renaming, type casting and unioning of extracts."""

import math

import pytest

from blotter.errors import HeaderCollisionError
from blotter.operators.columns import (
    cast_columns,
    filter_periods,
    normalize_columns,
    project_columns,
    select_available,
    union_extracts,
)
from blotter.operators.facts import HEADER_ALIASES, merge_extracts
from blotter.sources.files import read_raw_csv
from blotter.sources.local import create_local_df
from tests.support import BOM, assert_same_rows, collect_rows


def make_df_with_headers(spark, headers, *rows):
    return create_local_df(
        spark, rows, ", ".join(f"`{header}` string" for header in headers)
    )


def test_header_aliases_require_exact_match(spark):
    extract_df = make_df_with_headers(
        spark, ["STATE/UT", "Year ", "district.name", "total ipc crimes"]
    )
    renamed_df = normalize_columns(extract_df, HEADER_ALIASES)
    assert renamed_df.columns == ["state", "Year ", "district.name", "total ipc crimes"]


def test_header_collision_raises(spark):
    with pytest.raises(HeaderCollisionError, match="total_ipc_crimes"):
        merge_extracts(
            [
                make_df_with_headers(
                    spark, ["TOTAL IPC CRIMES", "Total Cognizable IPC crimes"]
                )
            ]
        )


def test_header_collision_in_unused_columns_is_ignored(spark):
    headers = [
        "Other IPC crimes",
        "other_ipc_crimes",
        "State",
        "STATE/UT",
        "TOTAL IPC CRIMES",
    ]
    facts_df = merge_extracts(
        [make_df_with_headers(spark, headers, ("1", "2", "no", "yes", "3"))]
    )
    assert collect_rows(facts_df) == [("yes", None, None, 3.0)]


def test_csv_headers_differing_only_in_case_are_preserved(spark, tmp_path):
    (tmp_path / "clash.csv").write_text("Year,YEAR,TOTAL IPC CRIMES\n2013,2014,1\n")
    with pytest.raises(HeaderCollisionError, match="year"):
        merge_extracts([read_raw_csv(spark, str(tmp_path / "clash.csv"))])

    valid_csv = f"{BOM}state,State,total_ipc_crimes,,\nyes,no,1,,\n"
    (tmp_path / "fine.csv").write_text(valid_csv, encoding="utf-8")
    (tmp_path / "empty.csv").write_text("")
    extracts = [
        read_raw_csv(spark, str(tmp_path / name)) for name in ("fine.csv", "empty.csv")
    ]
    assert collect_rows(merge_extracts(extracts)) == [("yes", None, None, 1.0)]


def test_select_available_skips_missing_columns_and_keeps_requested_order(spark):
    assert select_available(
        make_df_with_headers(spark, "abc"), ["c", "x", "a"]
    ).columns == ["c", "a"]


def test_invalid_values_are_cast_to_null(spark):
    rows = [("x", math.inf, 2**40), ("7", 1.5, 2014)]
    raw_df = create_local_df(spark, rows, "text string, number double, year bigint")
    typed_df = cast_columns(
        raw_df, {"text": "double", "number": "double", "year": "int", "gone": "int"}
    )
    assert collect_rows(typed_df) == [(None, None, None), (7.0, 1.5, 2014)]


def test_extract_without_total_column_yields_no_facts(spark):
    with_total_df = make_df_with_headers(
        spark, ["TOTAL IPC CRIMES", "STATE/UT"], ("1", " Goa "), ("2", "")
    )
    without_total_df = make_df_with_headers(
        spark, ["States/UTs", "Year"], ("Goa", "2014")
    )
    facts_df = merge_extracts([without_total_df, with_total_df])
    assert facts_df.columns == ["state", "district", "year", "total_ipc_crimes"]
    assert_same_rows(facts_df, [("Goa", None, None, 1.0), (None, None, None, 2.0)])


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    union_df = union_extracts(
        [
            make_df_with_headers(spark, "ab", "12", "12"),
            make_df_with_headers(spark, "cb", "34"),
        ]
    )
    assert_same_rows(union_df, [("1", "2", None), ("1", "2", None), (None, "4", "3")])


def test_source_column_can_be_projected_to_multiple_aliases(spark):
    projected_df = project_columns(
        make_df_with_headers(spark, "ab", "12"), {"x": "b", "y": "b"}
    )
    assert projected_df.first().asDict() == {"x": "2", "y": "2"}


def test_period_filter_bounds_are_inclusive(spark):
    periods_df = create_local_df(
        spark, [(None,), (1,), (2,), (3,), (4,)], "quarter int"
    )
    assert collect_rows(filter_periods(periods_df, 2, 3, period="quarter")) == [
        (2,),
        (3,),
    ]
