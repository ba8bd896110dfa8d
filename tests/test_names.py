"""Tests for edit-distance joins and connected components against brute-force results."""

import random
from collections import Counter
from functools import cache
from itertools import product

import pyarrow.parquet as pq
import pytest

from blotter.operators.components import label_components
from blotter.operators.edit_distance import link_similar_names, fuzzy_match_names
from blotter.plans.maps.layers import repaired_hotspot_markers
from blotter.plans.names.states import (
    TABLES_WITH_STATES,
    group_state_spellings,
    suggest_lookup_keys,
)
from blotter.sources.local import create_local_df
from tests.support import (
    PADDING,
    assert_same_rows,
    find_connected_components,
    run_sql_definition,
    group_by_key,
    collect_rows,
    write_tables,
)


@cache
def edits(a, b):
    """Return the Levenshtein distance if it is at most 3, otherwise some value above 3."""
    if abs(len(a) - len(b)) > 3 or len(set(a) - set(b)) > 3:
        return 4
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def key_edit_distance(a, b):
    return edits(*(key.replace("&", "AND").replace(" ", "") for key in (a, b)))


def read_first_column(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").column(0).to_pylist()


def texts(spark, values):
    return create_local_df(spark, [(value,) for value in values], "text string")


def make_edge_case_names():
    """Generate very short names, names with a common prefix or suffix, and near-duplicates."""
    rng = random.Random(5)
    letters = "ABÉ\N{GOTHIC LETTER AHSA}"
    names = {
        "".join(chars) for size in range(5) for chars in product("AB", repeat=size)
    }
    for _ in range(40):
        token = "".join(rng.choices(letters, k=rng.randint(2, 9)))
        names |= {f"NORTHERN TERRITORY {token}", f"{token} ISLES"}
    for _ in range(120):
        name = "".join(rng.choices("CDEFGHIJKLMNOPQRSTUVWXYZ", k=rng.randint(7, 12)))
        names.add(name)
        for _ in range(rng.randint(2, 3)):
            pos = rng.randrange(len(name) + 1)
            inserted, num_removed = rng.choice([("", 1), ("A", 1), ("B", 0)])
            name = name[:pos] + inserted + name[pos + num_removed :]
        names.add(name)
    return sorted(names)


# These limits make none, some and all of the blocks oversized, respectively.
BLOCK_SIDES = pytest.mark.parametrize("block_side", [1000, 8, 0])


@BLOCK_SIDES
def test_fuzzy_match_finds_all_pairs(spark, block_side):
    names = make_edge_case_names()[1:]
    targets = make_edge_case_names()[:-9]
    expected = [
        (a, b, edits(a, b)) for a, b in product(names, targets) if edits(a, b) <= 2
    ]
    assert_same_rows(
        fuzzy_match_names(texts(spark, names), texts(spark, targets), block_side),
        expected,
    )


@BLOCK_SIDES
def test_link_components_match_brute_force(spark, block_side):
    names = make_edge_case_names()
    links = set(
        map(
            frozenset, collect_rows(link_similar_names(texts(spark, names), block_side))
        )
    )
    expected = find_connected_components(names, lambda a, b: edits(a, b) <= 2)
    assert find_connected_components(names, lambda a, b: {a, b} in links) == expected


def test_link_count_is_linear_when_all_names_are_similar(spark):
    chars = [chr(0x4E00 + n) for n in range(40)]
    names = [f"WARD {a}{b}" for a, b in product(chars, repeat=2)]
    assert link_similar_names(
        texts(spark, names), block_side=8
    ).distinct().count() < 10 * len(names)


@pytest.mark.parametrize("block_side", [8, 1])
def test_finds_all_matches_for_long_names_in_oversized_blocks(spark, block_side):
    rng, names = random.Random(8), set()
    for base_name in ("AB" * 30, "A" * 40, "".join(rng.choices("ABCDÉ", k=75))):
        for _ in range(30):
            name = base_name
            for _ in range(rng.randint(1, 3)):
                pos = rng.choice([0, rng.randrange(len(name)), len(name) - 1])
                inserted, num_removed = rng.choice([("", 1), ("X", 1), ("B", 0)])
                name = name[:pos] + inserted + name[pos + num_removed :]
            names.add(name)
    matches = [
        (a, b, edits(a, b))
        for a, b in product(names, names)
        if edits(*sorted((a, b))) <= 2
    ]
    assert_same_rows(
        fuzzy_match_names(texts(spark, names), texts(spark, names), block_side), matches
    )
    links = set(
        map(
            frozenset, collect_rows(link_similar_names(texts(spark, names), block_side))
        )
    )
    expected = find_connected_components(
        names, lambda a, b: edits(*sorted((a, b))) <= 2
    )
    assert find_connected_components(names, lambda a, b: {a, b} in links) == expected


def test_linking_scales_to_many_long_names_with_common_prefix(spark):
    rng = random.Random(9)
    prefix, *suffixes = (
        "".join(rng.choices("ABCDEFGHIJKLMNOP", k=600)) for _ in range(5001)
    )
    names = [prefix + suffix for suffix in suffixes]
    typo = names[0][:700] + "X" + names[0][701:-1]
    links = collect_rows(link_similar_names(texts(spark, [*names, typo])))
    assert set(map(frozenset, links)) == {frozenset((names[0], typo))}


def test_labels_components_for_chain_star_and_isolated_nodes(spark, spread_out):
    edges = [(n, n + 1) for n in range(300)] + [(n, 400) for n in range(401, 500)]
    edges += [(600, 601), (601, 600), (600, 601), (700, 700)]
    nodes = sorted({node for edge in edges for node in edge} | {800})
    labelled_df = label_components(
        create_local_df(spark, [(node,) for node in nodes], "id int"),
        "id",
        create_local_df(spark, edges, "a int, b int"),
    )
    groups = group_by_key(
        (component, node) for node, component in collect_rows(labelled_df)
    )
    expected = [list(range(301)), list(range(400, 500)), [600, 601], [700], [800]]
    assert sorted(map(sorted, groups.values())) == expected
    assert all(label in members for label, members in groups.items())


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_suggests_nearest_lookup_key(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lookup_keys = read_first_column(data_dir, "state_coords")
    expected = []
    for key in run_sql_definition(data_dir, "unmapped_states")["state_key"].to_pylist():
        matches = sorted(
            (key_edit_distance(key, k), k)
            for k in lookup_keys
            if key_edit_distance(key, k) <= 2
        )
        distance, best_match = matches[0] if matches else (None, None)
        expected.append((key, best_match, distance, len(matches)))
    assert any(row[3] for row in expected)
    assert_same_rows(suggest_lookup_keys(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_spelling_groups(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    names = [
        name
        for table in TABLES_WITH_STATES
        for name in read_first_column(data_dir, table)
        if name
    ]
    keys = (name.strip(PADDING).upper().strip() for name in names)
    counts = Counter(key for key in keys if key and not key.startswith("TOTAL ("))
    expected = [
        (
            key,
            counts[key],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for group in find_connected_components(
            counts, lambda a, b: key_edit_distance(a, b) <= 2
        )
        for key in group
    ]
    assert any(row[3] > 1 for row in expected)
    assert_same_rows(group_state_spellings(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_repaired_markers_merge_unambiguous_misspellings(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lookup_keys = read_first_column(data_dir, "state_coords")
    series = collect_rows(run_sql_definition(data_dir, "district_series"))

    @cache
    def repair_key(key):
        distance, nearest = min(
            group_by_key((key_edit_distance(key, k), k) for k in lookup_keys).items()
        )
        return nearest[0] if distance <= 2 and len(nearest) == 1 else key

    reported_totals = group_by_key(
        ((repair_key(key), *district_year), total)
        for key, *district_year, total in series
    )
    totals = group_by_key(
        (record_key[0], max(values)) for record_key, values in reported_totals.items()
    )
    spelling_counts = Counter(map(repair_key, {row[0] for row in series}))
    low, high = (agg(map(sum, totals.values())) for agg in (min, max))
    expected = [
        (
            key,
            spelling_counts[key],
            sum(subtotals),
            (sum(subtotals) - low) / (high - low),
        )
        for key, subtotals in totals.items()
        if key in lookup_keys
    ]
    assert any(row[1] > 1 for row in expected)
    markers = collect_rows(repaired_hotspot_markers(spark, data_dir))
    assert_same_rows([marker[:4] for marker in markers], expected)


def test_repaired_markers_deduplicate_and_use_nearest_lookup_key(spark, tmp_path):
    records = [
        ("Alphaland", "One", "100"),
        ("Alphalandd", "One", "100"),
        ("Kor & Mil", "One", "30"),
        ("Kor and Mil", "Two", "4"),
        ("Kor and Mul", "One", "7"),
    ]
    columns = ("year", "state_ut", "district", "total_ipc_crimes")
    rows = [dict(zip(columns, (2005, *row))) for row in records]
    keys = ("ALPHALAND", "KOR AND MIL", "KOR AND MAL")
    lookup = [{"state_key": key, "lat": 1.0, "lon": 2.0} for key in keys]
    data_dir = write_tables(
        tmp_path, district_crimes_2001_2012=rows, state_coords=lookup
    )
    markers_df = repaired_hotspot_markers(spark, data_dir)[
        ["state_key", "spellings", "total_crimes"]
    ]
    assert_same_rows(markers_df, [("ALPHALAND", 2, 100.0), ("KOR AND MIL", 2, 34.0)])
