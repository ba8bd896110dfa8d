"""Tests for jobs on synthetic extracts with duplicate, conflicting and null-key rows."""

import pytest

from blotter.plans.quality.extracts import repeated_district_years
from blotter.plans.series.states import explain_state_change, totals_rollup
from blotter.sources.tables import OFFENCES
from tests.support import assert_same_rows, run_sql_definition, settings, write_tables


def filed(state, district, year, total, **counts):
    names = {"state_ut": state, "district": district}
    return {**names, "year": year, "total_ipc_crimes": total, **counts}


DUPLICATE_ROWS = [
    filed("A", "Tied", 2001, "20", murder=1, theft=9),
    filed(" a", "TIED", 2001, "20.0", murder=4, arson=-2),
    filed("A", "Tied", 2001, "19", murder=8, riots=7),
    filed("A", "Tied", 2001, None, murder=99),
    filed("A", "Tied", 2002, "12.5", theft=3),
    filed("A", "Tied", 2002, "12.5", theft=3),
    filed("A", "Gap", 2001, "5"),
    filed("A", "Gap", 2002, "-1"),
    filed("A", "Gap", 2003, "7"),
    filed("A", "Gap", 2003, "n/a"),
    filed("A", "Gap", 2005, "0"),
    filed("A", "Gap", 2005, "-0"),
    *[filed("A", "Junk", 2001, "n/a"), filed("A", "Stray", 1999, "3")] * 2,
    *[filed("A", "Total", 2001, "25"), filed("A", "Undated", None, "3")] * 2,
    *[filed(None, "Tied", 2001, "3"), filed("A", None, 2001, "3"), {}] * 2,
    *(
        filed(
            f"State {n % 7}",
            f"District {n}",
            year,
            str(n + year % 5),
            theft=n % year % 9,
        )
        for n in range(800)
        for year in range(2001 + n % 3, 2004 + n % 2)
    ),
]

SKEWED_ROWS = {
    "nothing": [],
    "figure": [
        filed("A", "Tied", 2001, str(n % 40 / 2), murder=n) for n in range(1_000)
    ],
    "state": [
        filed("State 0", f"New {n // 2}", 2001 + n % 3, str(n)) for n in range(1_000)
    ],
    "null key": [filed(None, None, 2001, str(n)) for n in range(1_000)],
}


@pytest.fixture(scope="module", params=SKEWED_ROWS)
def repeats_dir(request, tmp_path_factory):
    rows = [*DUPLICATE_ROWS, *SKEWED_ROWS[request.param]]
    return write_tables(
        tmp_path_factory.mktemp("repeats"), district_crimes_2001_2012=rows
    )


def test_state_changes_and_stored_counts_under_skew(
    spark, repeats_dir, spread_out, tmp_path
):
    changes_df = explain_state_change(spark, repeats_dir, str(tmp_path))
    assert_same_rows(
        changes_df, run_sql_definition(repeats_dir, "explain_state_change"), tolerance=0
    )

    stored_df = spark.read.parquet(str(tmp_path / "figures_by_offence"))
    base_cols = ["district_key", "year", "total_crimes"]
    assert stored_df.columns == ["state_key", *base_cols, *OFFENCES, "unclassified"]
    count_cols = ["murder", "theft", "riots", "arson", "unclassified"]
    expected = [
        ("TIED", 2001, 20.0, 4, 9, 0, -2, 9.0),
        ("TIED", 2002, 12.5, 0, 3, 0, 0, 9.5),
        ("GAP", 2001, 5.0, 0, 0, 0, 0, 5.0),
        ("GAP", 2003, 7.0, 0, 0, 0, 0, 7.0),
        ("GAP", 2005, 0.0, 0, 0, 0, 0, 0.0),
    ]
    assert_same_rows(
        stored_df.filter("state_key = 'A'").select(*base_cols, *count_cols), expected
    )


def test_repeated_district_years_under_skew(spark, repeats_dir, spread_out):
    duplicates = repeated_district_years(spark, repeats_dir).collect()
    assert_same_rows(
        duplicates,
        run_sql_definition(repeats_dir, "repeated_district_years"),
        tolerance=0,
    )
    duplicate_keys = {(row.district_key, row.year) for row in duplicates}
    assert duplicate_keys == {
        ("TIED", 2001),
        ("TIED", 2002),
        ("GAP", 2005),
        ("STRAY", 1999),
    }


def test_totals_rollup_under_skew(spark, repeats_dir, spread_out):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        rollup = totals_rollup(spark, repeats_dir).collect()
    assert_same_rows(
        rollup, run_sql_definition(repeats_dir, "totals_rollup"), tolerance=0
    )
