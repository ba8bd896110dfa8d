"""Tests for top-k ranking: ties, inputs with fewer than k rows and custom column names."""

import pytest

from blotter.operators.aggregates import entity_period_totals, entity_totals
from blotter.operators.ranking import preview_rows, rank_entities, get_top_per_group
from blotter.operators.report import ReportLabels, build_report_lines
from blotter.sources.local import create_local_df
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("spread_out")

# Listed in code point order, which differs from their UTF-16 code unit order.
WIDE = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
BOLD = "\N{MATHEMATICAL BOLD CAPITAL A}"


@pytest.fixture
def totals(spark):
    rows = [
        (BOLD, 5.0),
        ("a", 5.0),
        (WIDE, 5.0),
        ("B", 5.0),
        ("Z", 9.0),
        ("Unknown", None),
    ]
    return create_local_df(
        spark, rows, "state string, total_crimes double"
    ).repartition(3)


def test_ties_at_limit_are_broken_by_code_point(totals):
    ranks = collect_rows(rank_entities(totals, 4).drop("total_crimes"))
    assert ranks == [(1, "Z"), (2, "B"), (3, "a"), (4, WIDE)]


def test_input_below_limit_is_fully_ranked_with_nulls_last(totals):
    assert collect_rows(rank_entities(totals))[-1] == (6, "Unknown", None)


def test_unordered_preview_has_no_position_column(totals):
    preview_df = preview_rows(totals, 2)
    assert (preview_df.columns, preview_df.count()) == (totals.columns, 2)


def test_operators_accept_custom_column_names(spark):
    rows = [
        ("North", 1, 4),
        ("North", 1, 3),
        ("South", 1, 5),
        ("South", 2, 6),
        ("North", 2, 1),
    ]
    calls_df = create_local_df(spark, rows, "precinct string, week int, calls int")
    panel_df = entity_period_totals(
        calls_df, "precinct", "week", "calls", total="calls"
    )
    busiest_df = rank_entities(
        entity_totals(panel_df, "precinct", "calls"), 1, "precinct", "calls"
    )
    assert collect_rows(busiest_df) == [(1, "South", 11)]
    weekly_top_df = get_top_per_group(panel_df, "week", "precinct", 1, "calls")
    assert_same_rows(weekly_top_df, [("North", 1, 7, 1), ("South", 2, 6, 1)])


def test_null_state_or_year_counts_in_statistics_but_is_not_listed(spark):
    rows = [("A", 2020, 1000.5), ("B", None, 1.0), (None, 2020, 5000.0)]
    panel_df = create_local_df(
        spark, rows, "state string, year int, total_crimes double"
    )
    lines = sorted(
        collect_rows(build_report_lines(panel_df, ReportLabels(span="2020"), n=1))
    )
    assert lines[0] == (1, 1, "  Total Crimes (2020): 6,001")
    assert lines[4:] == [(2, 1, "  1. A: 1,000"), (3, 1, "  Year 2020: 6,000")]
