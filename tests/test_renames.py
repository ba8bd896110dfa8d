"""Tests for linking renamed districts: handwritten cases and renames injected into full tables."""

import random
from itertools import product

import pyarrow.parquet as pq
import pytest

from blotter.plans.names.districts import (
    continuous_district_series,
    link_renamed_districts,
)
from blotter.sources.tables import DISTRICT_EXTRACTS
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    group_by_key,
    collect_rows,
    write_tables,
)


def reports(state, district, first_year, last_year, total=1000, offence="theft"):
    counts = {
        "total_ipc_crimes": str(total),
        offence: total * 4 // 5,
        "murder": total // 5,
    }
    return [
        {"state_ut": state, "district": district, "year": year, **counts}
        for year in range(first_year, last_year + 1)
    ]


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    rows = [
        *reports("Chain", "Ash", 2001, 2003),
        *reports("chain ", "Birch", 2004, 2006, 1050),
        *reports("Chain", "Cedar", 2007, 2009),
        *reports("Chain", "Cedar Town", 2011, 2014),
        *reports("Choice", "Ash", 2001, 2005),
        *reports("Choice", "Birch", 2006, 2014, 980),
        *reports("Choice", "Large", 2006, 2014, 9000),
        *reports("Other mix", "Ash", 2001, 2005),
        *reports("Other mix", "Birch", 2006, 2014, offence="riots"),
        *reports("Other level", "Ash", 2001, 2005),
        *reports("Other level", "Birch", 2006, 2014, 4000),
        *reports("Overlap", "Ash", 2001, 2006),
        *reports("Overlap", "Ashford", 2006, 2014),
        *reports("Long gap", "Ash", 2001, 2004),
        *reports("Long gap", "Ashford", 2009, 2014),
        *reports("Twins", "Maple", 2001, 2005),
        *reports("Twins", "Birch", 2006, 2014),
        *reports("Twins", "Yew", 2006, 2014),
        *reports("Zeros", "Ash", 2001, 2005, 0),
        *reports("Zeros", "Ashford", 2006, 2014, 0),
        *reports("Between", "Ashford", 2001, 2005),
        *reports("Between", "Birch", 2006, 2014, 1020),
        *reports("Between", "New Ashford", 2006, 2014, 1040),
        *reports("Common word", "North Ash", 2001, 2005),
        *reports("Common word", "North Quay", 2006, 2014, 2400),
        *reports(None, "Ash", 2001, 2005),
        *reports(None, "Ashford", 2006, 2014),
    ]
    with_duplicates = rows + rows[:5]
    return write_tables(
        tmp_path_factory.mktemp("renames"), district_crimes_2001_2012=with_duplicates
    )


def test_only_plausible_and_unambiguous_renames_are_linked(
    spark, cases_dir, spread_out
):
    expected = [
        ("BETWEEN", "ASHFORD", 2005, "NEW ASHFORD", 2006, "NEW ASHFORD"),
        ("CHAIN", "ASH", 2003, "BIRCH", 2004, "CEDAR TOWN"),
        ("CHAIN", "BIRCH", 2006, "CEDAR", 2007, "CEDAR TOWN"),
        ("CHAIN", "CEDAR", 2009, "CEDAR TOWN", 2011, "CEDAR TOWN"),
        ("CHOICE", "ASH", 2005, "BIRCH", 2006, "BIRCH"),
        ("ZEROS", "ASH", 2005, "ASHFORD", 2006, "ASHFORD"),
    ]
    assert_same_rows(
        link_renamed_districts(spark, cases_dir).drop("log_odds"), expected
    )


def test_continuous_series_preserves_records_without_duplicates(spark, cases_dir):
    series = continuous_district_series(spark, cases_dir).toArrow()
    as_reported = series.select(["state_key", "reported_as", "year", "total_crimes"])
    assert_same_rows(as_reported, run_sql_definition(cases_dir, "district_series"))
    keys = collect_rows(series.select(["state_key", "district_key", "year"]))
    assert len(set(keys)) == len(keys)
    assert {district for state, district, _ in keys if state == "CHAIN"} == {
        "CEDAR TOWN"
    }


def test_detects_renames_regardless_of_count_per_state_year(spark, tmp_path):
    """Each larger state also has as many unrelated districts ending or starting as renames."""
    rng, rows, expected = random.Random(3), [], {}

    def generate_name():
        return "".join(rng.choices("ABCDEFGHIKLMNOPRSTUVWZ", k=9))

    rename_fns = {
        "NEW": "NEW {}".format,
        "RESPELT": lambda old_name: f"Q{old_name[1:-1]}",
    }
    for (kind, rename), size in product(rename_fns.items(), (1, 100, 1000)):
        state, expected[kind, size] = f"{kind} {size}", set()
        for _ in range(size):
            old_name, total = generate_name(), int(rng.lognormvariate(7, 1))
            rows += reports(state, old_name, 2003, 2005, total)
            rows += reports(
                state, rename(old_name), 2006, 2008, int(total * rng.gauss(1, 0.1))
            )
            expected[kind, size].add((state, old_name, rename(old_name)))
        for years in [(2003, 2005), (2006, 2008)] * (size // 2):
            rows += reports(
                state, f"NEW {generate_name()}", *years, int(rng.lognormvariate(7, 1))
            )

    links_df = link_renamed_districts(
        spark, write_tables(tmp_path, district_crimes_2001_2012=rows)
    )
    actual = set(
        collect_rows(links_df.select("state_key", "district_key", "successor_key"))
    )
    assert all(
        len(actual & renames) >= 0.95 * len(renames) for renames in expected.values()
    )
    assert len(actual & set().union(*expected.values())) >= 0.99 * len(actual)


def test_links_on_rare_stems_but_not_common_stems(spark, tmp_path):
    """Forty districts with equal totals end in one year and forty start, sharing only name stems."""
    rare_stems = ["".join(letters) for letters in product("BCDF", "AEIOU", "X")]
    stems = rare_stems + ["NORTH"] * 20
    rng, rows = random.Random(4), []
    for stem, (letters, *years) in product(
        stems, [("GHKLMP", 2003, 2005), ("RSTVWZ", 2006, 2008)]
    ):
        rows += reports("Large", stem + "".join(rng.choices(letters, k=8)), *years)
    links_df = link_renamed_districts(
        spark, write_tables(tmp_path, district_crimes_2001_2012=rows)
    )
    linked_stems_df = links_df.selectExpr(
        "left(district_key, 3)", "left(successor_key, 3)"
    )
    assert_same_rows(linked_stems_df, zip(rare_stems, rare_stems))


def test_detects_injected_renames(spark, medium_dir, tmp_path):
    """Rename one in eight districts with a complete series: half to similar names, half to random."""
    rng = random.Random(7)
    years_by_district = group_by_key(
        (row[:2], row[2])
        for row in collect_rows(run_sql_definition(medium_dir, "district_series"))
    )
    complete_districts = sorted(
        district for district, years in years_by_district.items() if len(years) == 14
    )
    injected = {}
    for index, (state, name) in enumerate(
        rng.sample(complete_districts, len(complete_districts) // 8)
    ):
        random_name = "".join(rng.choices("BCDFGHKLMNPRSTVWZ", k=8))
        new_name = random_name if index % 2 else f"{name} NAGAR"
        injected[state, name] = (new_name, rng.randint(2004, 2012))

    tables = {}
    for table in DISTRICT_EXTRACTS:
        tables[table] = pq.read_table(f"{medium_dir}/{table}.parquet").to_pylist()
        for row in tables[table]:
            names = (row.get("state_ut") or row.get("states_uts"), row["district"])
            replacement, start_year = injected.get(
                tuple((n or "").strip().upper() for n in names), (None, None)
            )
            year = str(row["year"]).strip()
            if replacement and year.isdigit() and int(year) >= start_year:
                row["district"] = replacement

    links = collect_rows(
        link_renamed_districts(spark, write_tables(tmp_path, **tables))
    )
    is_correct = [
        link[3] == injected[link[:2]][0] for link in links if link[:2] in injected
    ]
    assert sum(is_correct) >= 0.8 * len(injected)
    assert sum(is_correct) >= 0.95 * len(is_correct)
