"""District clustering by crime volume (tiers) or by offence mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.errors import ModelFitError
from blotter.operators.clustering import (
    assign_clusters,
    fit_clusters,
    materialize_in_order,
)
from blotter.operators.facts import DISTRICT, IS_DISTRICT
from blotter.operators.tiers import (
    TierModel,
    assign_nearest,
    fit_tier_counts,
    fit_tiers,
    fit_quantile_seeded_centres,
)
from blotter.plans.inputs import load_districts, load_keyed_rows, build_offence_sums
from blotter.sources.local import create_local_df
from blotter.sources.storage import join_path, materialize, resolve_output_dir
from blotter.sources.tables import OFFENCES


def choose_cluster_count(
    spark: SparkSession, data_dir: str, max_k: int = 10
) -> DataFrame:
    """Cluster standardised district totals for each k from 2 to ``max_k``.

    Returns the centres, sizes and cost of each fit, for choosing k with the elbow method.
    """
    totals_df = materialize(
        load_districts(spark, data_dir).totals().select("total_crimes")
    )
    fit_results = [
        (k, sum(model.sizes), model.scaled_centres, model.sizes, model.scaled_cost)
        for k, model in fit_tier_counts(totals_df, range(2, max_k + 1)).items()
        if len(model.centres) == k
    ]
    schema = "k int, districts bigint, centres array<double>, sizes array<bigint>, cost double"
    return create_local_df(spark, fit_results, schema)


def repeatable_district_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five deterministic district tiers: 20 K-means iterations seeded by exact quantiles."""
    totals_df = materialize(load_districts(spark, data_dir).totals())
    tiers_df = assign_nearest(
        totals_df, fit_quantile_seeded_centres(totals_df), "total_crimes"
    )
    return tiers_df.withColumnRenamed("cluster", "tier")


def score_saved_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_training_year: int = 2012,
) -> DataFrame:
    """Fit five tiers on data up to ``last_training_year``, save the model and score all years.

    Later data does not affect the tiers, so labels are comparable over time.
    """
    series_df = load_districts(spark, data_dir).materialized().rows()
    model = fit_tiers(series_df.filter(f"year <= {last_training_year:d}"))
    if not model.centres:
        raise ModelFitError(
            f"there are no figures up to {last_training_year} to learn tiers from"
        )
    path = join_path(resolve_output_dir(spark, output_dir), "tier_model")
    model.save(spark, path)
    return TierModel.load(spark, path).assign(series_df)


def cluster_offence_mix(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster districts by their ten offence shares, numbering clusters by descending size."""
    districts_df = (
        load_keyed_rows(spark, data_dir)
        .filter(IS_DISTRICT)
        .groupBy(*DISTRICT)
        .agg(*build_offence_sums())
        .selectExpr("*", f"{' + '.join(OFFENCES)} AS cases")
        .filter("cases > 0")
    )
    share_exprs = (f"{offence} / cases AS {offence}" for offence in OFFENCES)
    features_df = materialize_in_order(
        districts_df.selectExpr(*DISTRICT, "cases", *share_exprs), OFFENCES
    )
    if features_df.isEmpty():
        return features_df.selectExpr(*DISTRICT, "cases", "int(NULL) AS cluster")
    clustered_df = assign_clusters(
        fit_clusters(features_df, OFFENCES, k), features_df, largest_first=True
    )
    return clustered_df.select(*DISTRICT, "cases", "cluster")
