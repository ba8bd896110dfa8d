"""Tests for K-means tiers and offence-mix clustering."""

import math
from itertools import combinations

import numpy as np
import pytest

from blotter.errors import ModelFitError
from blotter.operators.clustering import (
    assign_clusters,
    fit_clusters,
    materialize_in_order,
    standardize,
)
from blotter.operators.tiers import TierModel, fit_tiers, fit_quantile_seeded_centres
from blotter.plans.maps.layers import state_outlook_markers
from blotter.plans.models.clusters import (
    choose_cluster_count,
    cluster_offence_mix,
    repeatable_district_tiers,
    score_saved_tiers,
)
from blotter.plans.stages.analysis import cluster_states
from blotter.plans.steps.models import kmeans_centres, kmeans_members
from blotter.sources.local import create_local_df
from blotter.sources.tables import OFFENCES
from tests.support import (
    assert_same_rows,
    assert_tiers_converged,
    run_sql_definition,
    group_by_key,
    collect_rows,
    write_tables,
)

EDGE_CASE_TOTALS = {
    "one row": [4.0],
    "all equal": [0.1] * 30,
    "fewer than five distinct": [0.1, 0.1, 0.1, 2.0, 3.0],
    "exactly five distinct": [0.0] * 50 + [1.0, 2.0, 3.0, 1e9],
    "one outlier squeezes the rest into a bin": [*map(float, range(60)), 1e12],
    "mostly zero": [0.0] * 70 + [float(n * n) for n in range(30)],
    "negative": [-1.0, -50.0, -51.0, 0.0, 3.0, 40.0, 41.0, 900.0],
}


def totals(spark, values):
    return create_local_df(spark, [(value,) for value in values], "total_crimes double")


def compute_district_totals(data_dir):
    series = collect_rows(run_sql_definition(data_dir, "district_series"))
    return {
        key: sum(values)
        for key, values in group_by_key((r[:2], r[3]) for r in series).items()
    }


def reference_lloyd(values, iterations=20):
    values = np.sort(values)
    centres = values[[math.ceil(len(values) * (2 * i + 1) / 10) - 1 for i in range(5)]]
    for _ in range(iterations):
        tiers = np.abs(values[:, None] - centres).argmin(axis=1)
        for tier in set(tiers):
            centres[tier] = values[tiers == tier].mean()
    return centres


@pytest.mark.parametrize("values", EDGE_CASE_TOTALS.values(), ids=EDGE_CASE_TOTALS)
def test_tiers_converge_on_edge_case_totals(spark, values):
    df = totals(spark, values)
    assert_tiers_converged(collect_rows(fit_tiers(df).assign(df).drop("total_crimes")))


def test_tier_cost_matches_brute_force_optimum(spark):
    values = np.sort(np.random.default_rng(4).lognormal(5, 1.2, 22).round())
    min_cost = min(
        sum(
            ((segment - segment.mean()) ** 2).sum()
            for segment in np.split(values, split_points)
        )
        for split_points in combinations(range(1, len(values)), 4)
    )
    assert fit_tiers(totals(spark, values)).cost == pytest.approx(min_cost)


def test_state_tiers(spark, odd_dir):
    clusters_df = cluster_states(spark, odd_dir)
    assert_same_rows(
        clusters_df.select("state", "total_crimes"),
        run_sql_definition(odd_dir, "totals_by_state"),
    )
    scaled_df = clusters_df.select("state", "scaled_total")
    assert_same_rows(scaled_df, run_sql_definition(odd_dir, "scaled_state_features"))
    assert_tiers_converged(
        collect_rows(clusters_df.select("scaled_total", "cluster", "centre"))
    )


def test_outlook_joins_tier_forecast_and_coordinates(spark, odd_dir):
    outlook = state_outlook_markers(spark, odd_dir).toArrow()
    forecasts = [
        (r[0], r[3])
        for r in collect_rows(run_sql_definition(odd_dir, "state_forecasts"))
        if r[1] == 2020
    ]
    assert_same_rows(outlook.select(["state_key", "forecast_2020"]), forecasts)
    assert_tiers_converged(
        collect_rows(outlook.select(["total_crimes", "cluster", "centre"]))
    )
    latitudes = dict(collect_rows(outlook.select(["state_key", "lat"])))
    assert (latitudes["ADRIFT"], latitudes["NULL"]) == (91, None)


def test_each_k_converges_and_reports_correct_cost(spark, medium_dir):
    district_totals = np.array(list(compute_district_totals(medium_dir).values()))
    z_scores = (district_totals - district_totals.mean()) / district_totals.std(ddof=1)
    fits = collect_rows(choose_cluster_count(spark, medium_dir))
    assert [fit[:2] for fit in fits] == [
        (k, len(district_totals)) for k in range(2, 11)
    ]
    for k, _, centres, sizes, cost in fits:
        tiers = np.abs(z_scores[:, None] - centres).argmin(axis=1)
        assigned_centres = np.array(centres)[tiers]
        assert_tiers_converged(zip(z_scores, tiers, assigned_centres), k)
        assert np.bincount(tiers).tolist() == sizes
        assert cost == pytest.approx(((z_scores - assigned_centres) ** 2).sum())


def test_k_is_capped_at_number_of_distinct_totals(spark, tmp_path):
    rows = [
        {"state_ut": "A", "district": str(n), "year": 2013, "total_ipc_crimes": n % 3}
        for n in range(9)
    ]
    fits_df = choose_cluster_count(
        spark, write_tables(tmp_path, district_crimes_2013=rows)
    )
    assert [fit.k for fit in fits_df.collect()] == [2, 3]


def test_repeatable_tiers_match_reference_lloyd(spark, medium_dir):
    district_totals = compute_district_totals(medium_dir)
    centres = reference_lloyd(list(district_totals.values()))
    tiers = {
        key: int(np.abs(total - centres).argmin())
        for key, total in district_totals.items()
    }
    expected = [
        (*key, district_totals[key], tier, float(centres[tier]))
        for key, tier in tiers.items()
    ]
    assert_same_rows(repeatable_district_tiers(spark, medium_dir), expected)


@pytest.mark.parametrize("name", ["one row", "mostly zero", "exactly five distinct"])
def test_fit_matches_reference_lloyd_with_duplicate_initial_centres(spark, name):
    values = EDGE_CASE_TOTALS[name]
    assert fit_quantile_seeded_centres(totals(spark, values)) == pytest.approx(
        reference_lloyd(values)
    )


def test_saved_tier_model_is_fitted_on_training_years_only(spark, odd_dir, tmp_path):
    scored_rows = collect_rows(score_saved_tiers(spark, odd_dir, str(tmp_path)))
    assert_same_rows(
        [row[:4] for row in scored_rows], run_sql_definition(odd_dir, "district_series")
    )
    training_rows = [row for row in scored_rows if row[2] <= 2012]
    assert_tiers_converged([row[4:] for row in training_rows])

    model = TierModel.load(spark, str(tmp_path / "tier_model"))
    values = np.array([row[3] for row in training_rows])
    assert (model.mean, model.deviation) == pytest.approx(
        (values.mean(), values.std(ddof=1))
    )
    for *_, total, z_score, cluster, _ in scored_rows:
        assert z_score == pytest.approx((total - model.mean) / model.deviation)
        assert cluster == np.abs(total - np.array(model.centres)).argmin()


def test_offence_mix_clusters_converge_and_are_numbered_by_size(spark, medium_dir):
    cases = group_by_key(
        ((state, district, offence), count or 0)
        for state, district, _, offence, count in collect_rows(
            run_sql_definition(medium_dir, "offence_cases")
        )
    )
    districts = {key[:2] for key, counts in cases.items() if key[1] and sum(counts)}
    assignments = collect_rows(cluster_offence_mix(spark, medium_dir))
    assert sorted(row[:2] for row in assignments) == sorted(districts)

    counts = np.array(
        [[sum(cases[*row[:2], offence]) for offence in OFFENCES] for row in assignments]
    )
    assert counts.sum(axis=1).tolist() == [row[2] for row in assignments]
    shares = counts / counts.sum(axis=1, keepdims=True)
    z_scores = (shares - shares.mean(axis=0)) / shares.std(axis=0, ddof=1)
    clusters = np.array([row[3] for row in assignments])
    sizes = np.bincount(clusters).tolist()
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)
    means = np.array(
        [z_scores[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_clusters = ((z_scores[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_clusters == clusters).mean() >= 0.98


@pytest.mark.parametrize("mixes", [1, 3, 5, 6])
def test_distinct_offence_mixes_get_separate_clusters_up_to_k(spark, tmp_path, mixes):
    rows = [
        {
            "state_ut": "A",
            "district": f"{mix} {size}",
            "murder": size,
            "theft": size * 10**mix,
        }
        for mix in range(mixes)
        for size in (1, 3, 7)
    ]
    assignments = cluster_offence_mix(
        spark, write_tables(tmp_path, district_crimes_2013=rows)
    ).collect()
    assert {row.cluster for row in assignments} == set(range(min(mixes, 5)))
    assert len({(row.district_key[0], row.cluster) for row in assignments}) == mixes


@pytest.mark.parametrize(
    ("values", "scores"), [([1, 2, 3], [-1, 0, 1]), ([2, 2], [0, 0])]
)
def test_standardize_uses_sample_stddev(spark, values, scores):
    scaled_rows = standardize(totals(spark, values), ["total_crimes"]).collect()
    assert [row.scaled_features[0] for row in scaled_rows] == pytest.approx(scores)


def test_mllib_clusters_are_numbered_by_ascending_centre(spark):
    df = totals(
        spark, [base + offset for base in range(0, 5000, 1000) for offset in (1, 2)]
    )
    clustered_df = assign_clusters(fit_clusters(df), df).orderBy("total_crimes")
    assert [row.cluster for row in clustered_df.collect()] == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
    ]


def test_clusters_converge_with_extreme_outlier(spark):
    values = np.array([*np.random.default_rng(9).lognormal(0, 1, 2000), 1e9])
    df = materialize_in_order(totals(spark, values))
    clustered_df = assign_clusters(fit_clusters(df), df).select(
        "total_crimes", "cluster"
    )
    values, clusters = (np.array(column) for column in zip(*collect_rows(clustered_df)))
    means = np.array([values[clusters == cluster].mean() for cluster in range(5)])
    assert (np.abs(values[:, None] - means).argmin(axis=1) == clusters).mean() >= 0.98


def test_fit_retries_or_raises_at_max_iterations(spark, monkeypatch):
    monkeypatch.setattr("blotter.operators.clustering.MAX_ITERATIONS", 1)
    totals_df = materialize_in_order(
        spark.range(60).selectExpr("double(id * id) AS total_crimes")
    )
    kmeans = fit_clusters(totals_df, k=2).stages[-1]
    assert kmeans.summary.numIter < kmeans.getMaxIter()
    monkeypatch.setattr("blotter.operators.clustering.MAX_ATTEMPTS", 1)
    with pytest.raises(ModelFitError, match="settled"):
        fit_clusters(totals_df, k=2)


def test_tier_initialization_is_robust_to_extreme_outlier(spark, monkeypatch):
    monkeypatch.setattr("blotter.operators.tiers.MAX_PASSES", 3)
    totals_df = spark.range(20_000).selectExpr(
        "if(id = 0, 1e13, exp(id / 2000)) AS total_crimes"
    )
    assert len(fit_tiers(totals_df).centres) == 5


def test_mllib_state_assignments_match_cluster_sizes(spark, small_dir):
    members = sorted(row[1:] for row in collect_rows(kmeans_members(spark, small_dir)))
    centres = collect_rows(kmeans_centres(spark, small_dir))
    expected = [
        cluster for cluster, _, state_count in centres for _ in range(state_count)
    ]
    assert len(centres) == 5
    assert [cluster for _, cluster in members] == expected
