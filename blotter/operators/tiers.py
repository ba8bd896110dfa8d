"""One-dimensional K-means for clustering states or districts into crime tiers.

Totals are long-tailed, so randomly initialized K-means needs dozens of iterations, varies between
runs and may leave clusters empty. In one dimension clusters are intervals, so the optimal split of
a fixed-size histogram gives near-optimal initial centres. Lloyd iterations over all rows then
confirm or refine them, usually in one pass. The input is read several times, so materialize it if
it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from blotter.errors import ModelFitError
from blotter.functions.expressions import quoted, sql_columns
from blotter.operators.ordering import cumulative_distribution, value_at
from blotter.sources.files import read_parquet, write_parquet
from blotter.sources.local import create_local_df
from blotter.sources.storage import materialize

HISTOGRAM_BINS = 512
HISTOGRAM_RANGE = 1e18
MAX_PASSES = 100

# A fit has converged once another iteration would lower its cost by at most this fraction.
CONVERGENCE_TOLERANCE = 1e-3

MODEL_SCHEMA = "mean double, deviation double, centres array<double>, sizes array<bigint>, cost double"


@dataclass(frozen=True)
class TierModel:
    """A fitted K-means model: scaling parameters, centres, cluster sizes and training cost.

    ``centres`` are sorted ascending and, like ``cost``, are unscaled. A model fitted on empty input
    has no centres.
    """

    mean: float = 0.0
    deviation: float = 0.0
    centres: tuple[float, ...] = ()
    sizes: tuple[int, ...] = ()
    cost: float = 0.0

    @property
    def scaled_centres(self) -> list[float]:
        """The centres as z-scores."""
        return [
            (c - self.mean) / self.deviation if self.deviation else 0.0
            for c in self.centres
        ]

    @property
    def scaled_cost(self) -> float:
        """The within-cluster sum of squares, computed on z-scores."""
        return self.cost / self.deviation**2 if self.deviation else 0.0

    def assign(self, df: DataFrame, total: str = "total_crimes") -> DataFrame:
        """Add ``scaled_total``, the nearest ``cluster`` and its ``centre`` as a z-score."""
        z_score = f"({quoted(total)} - {_to_sql_double(self.mean)}) / {_to_sql_double(self.deviation)}"
        scaled = df.withColumn(
            "scaled_total", expr(z_score if self.deviation else "0D")
        )
        return assign_nearest(scaled, self.scaled_centres, "scaled_total")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single Parquet row, overwriting ``path``."""
        write_parquet(create_local_df(spark, [astuple(self)], MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TierModel:
        """Load a model written by ``save``."""
        row = read_parquet(spark, path, MODEL_SCHEMA).first()
        return cls(
            row.mean, row.deviation, tuple(row.centres), tuple(row.sizes), row.cost
        )


def assign_nearest(df: DataFrame, centres: Sequence[float], value: str) -> DataFrame:
    """Add the nearest ``centre`` and its index, ``cluster``. Ties go to the lowest index."""
    with_centres = df.withColumn("_centres", expr(_to_sql_array(centres)))
    return _add_nearest_centre(with_centres, quoted(value), len(centres)).drop(
        "_centres"
    )


def fit_tiers(df: DataFrame, k: int = 5, total: str = "total_crimes") -> TierModel:
    """Fit ``k`` non-empty tiers, or one for each distinct total if there are fewer."""
    return fit_tier_counts(df, [k], total)[k]


def fit_tier_counts(
    df: DataFrame, k_values: Iterable[int], total: str = "total_crimes"
) -> dict[int, TierModel]:
    """Fit one model for each of ``k_values``. All models share the same passes over the data."""
    k_values = list(k_values)
    points = df.selectExpr(f"double({quoted(total)}) AS value", "1 AS rows").dropna()
    mean, stddev, min_value, max_value = points.selectExpr(
        "avg(value)", "stddev_samp(value)", "min(value)", "max(value)"
    ).first()
    if mean is None:
        return dict.fromkeys(k_values, TierModel())
    if min_value == max_value:
        stddev = 0.0

    initial_centres = _find_optimal_splits(
        _build_histogram(points, min_value, max_value), max(k_values)
    )
    pending = {k: initial_centres[min(k, len(initial_centres)) - 1] for k in k_values}
    models = {}
    for _ in range(MAX_PASSES):
        for k, tiers in _run_lloyd_iteration(points, pending).items():
            centres = [pending[k][tier.cluster] for tier in tiers]
            cost = sum(tier.cost for tier in tiers)
            cost_reduction = sum(
                tier.rows * (tier.mean - c) ** 2 for tier, c in zip(tiers, centres)
            )
            extra_centres = _choose_extra_centres(tiers, k - len(tiers))
            if extra_centres or cost_reduction > CONVERGENCE_TOLERANCE * cost:
                pending[k] = sorted([tier.mean for tier in tiers] + extra_centres)
            else:
                sizes = tuple(tier.rows for tier in tiers)
                models[k] = TierModel(mean, stddev, tuple(centres), sizes, cost)
                del pending[k]
        if not pending:
            return {k: models[k] for k in k_values}
    raise ModelFitError(f"the tiers did not settle in {MAX_PASSES} passes")


def fit_quantile_seeded_centres(
    df: DataFrame, k: int = 5, max_iterations: int = 20, total: str = "total_crimes"
) -> list[float]:
    """Fit centres with up to ``max_iterations`` Lloyd iterations from ``k`` quantile midpoints.

    The computation is exact, so it is reproducible. An empty cluster keeps its previous centre.
    Each iteration reads one weighted row per distinct total.
    """
    distribution = cumulative_distribution(
        df.selectExpr(f"{quoted(total)} AS value"), [], "value"
    )
    points = materialize(
        distribution.select("value", "rows", "running_rows", "all_rows")
    )
    midpoint_ranks = [
        f"(all_rows * {2 * i + 1} + {2 * k - 1}) DIV {2 * k}" for i in range(k)
    ]
    centres = list(
        points.agg(*(value_at("value", rank) for rank in midpoint_ranks)).first()
    )
    if None in centres:
        return []
    for _ in range(max_iterations):
        means = {
            tier.cluster: tier.mean
            for tier in _run_lloyd_iteration(points, {k: centres})[k]
        }
        new_centres = [
            means.get(cluster, centre) for cluster, centre in enumerate(centres)
        ]
        if new_centres == centres:
            break
        centres = new_centres
    return centres


def _run_lloyd_iteration(
    points: DataFrame, centres_by_k: Mapping[int, Sequence[float]]
) -> dict[int, list[Row]]:
    """For each ``k``, assign points to the nearest centre and summarize the non-empty clusters."""
    centre_structs = ", ".join(
        f"struct({k}, {_to_sql_array(centres)})" for k, centres in centres_by_k.items()
    )
    agg_exprs = sql_columns(
        "sum(rows) AS rows",
        # Clamp the mean to [min, max] against rounding error, especially when all values are equal.
        "greatest(min(value), least(max(value), sum(rows * value) / sum(rows))) AS mean",
        "min(value) AS least",
        "max(value) AS greatest",
        "sum(rows * (value - centre) * (value - centre)) AS cost",
    )
    # Pass the centres as data so that every iteration reuses the same generated code.
    with_centres = points.selectExpr(
        "value", "rows", f"inline(array({centre_structs})) AS (k, _centres)"
    )
    assigned = _add_nearest_centre(with_centres, "value", max(centres_by_k))
    tiers = sorted(assigned.groupBy("k", "cluster").agg(*agg_exprs).collect())
    return {k: [tier for tier in tiers if tier.k == k] for k in centres_by_k}


def _choose_extra_centres(tiers: Sequence[Row], num_missing: int) -> list[float]:
    """Choose up to ``num_missing`` new centres at the farthest values of the highest-cost tiers."""
    splittable = sorted(
        (t for t in tiers if t.least < t.greatest), key=lambda t: -t.cost
    )
    return [
        t.least if t.mean - t.least > t.greatest - t.mean else t.greatest
        for t in splittable[:num_missing]
    ]


def _build_histogram(
    points: DataFrame, min_value: float, max_value: float
) -> list[Row]:
    """Return each non-empty bin's count and mean, ascending. Bins widen toward the long tail."""
    normalized = f"(value - {_to_sql_double(min_value)}) / {_to_sql_double(max_value - min_value or 1)}"
    # Extra log-spaced bin edges preserve resolution for the bulk of the data despite an outlier.
    scales = (
        f"sqrt({normalized})",
        f"log(1 + {HISTOGRAM_RANGE}, 1 + {HISTOGRAM_RANGE} * ({normalized}))",
    )
    bin_index = " + ".join(f"floor({scale} * {HISTOGRAM_BINS})" for scale in scales)
    bins = points.groupBy(expr(f"{bin_index} AS bin"))
    return sorted(
        bins.agg(*sql_columns("count(*) AS rows", "avg(value) AS mean")).collect()
    )


def _find_optimal_splits(bins: Sequence[Row], max_k: int) -> list[list[float]]:
    """Return the means of the least-squares split of the bins into 1 to ``max_k`` intervals."""
    cum_counts = np.cumsum([0] + [entry.rows for entry in bins])
    overall_mean = np.average(
        [entry.mean for entry in bins], weights=np.diff(cum_counts)
    )
    cum_sums = np.cumsum(
        [0] + [entry.rows * (entry.mean - overall_mean) for entry in bins]
    )

    # explained[a, b] is the reduction in squared error from giving bins a to b - 1 their own centre.
    interval_counts = cum_counts[None, :] - cum_counts[:, None]
    squared_sums = (cum_sums[None, :] - cum_sums[:, None]) ** 2
    explained = np.where(
        interval_counts > 0, squared_sums / np.maximum(interval_counts, 1), -np.inf
    )

    # Dynamic programming: best[b] is the largest reduction for the first b bins, split at cuts[b].
    best, cuts = explained[0], [[0, end] for end in range(len(cum_counts))]
    splits = []
    for _ in range(min(max_k, len(bins))):
        splits.append(
            (
                overall_mean
                + np.diff(cum_sums[cuts[-1]]) / np.diff(cum_counts[cuts[-1]])
            ).tolist()
        )
        scores = best[:, None] + explained
        best = scores.max(axis=0)
        cuts = [[*cuts[start], end] for end, start in enumerate(scores.argmax(axis=0))]
    return splits


def _add_nearest_centre(df: DataFrame, value: str, max_k: int) -> DataFrame:
    """Add the nearest ``cluster`` and ``centre`` from ``_centres``, of length at most ``max_k``."""
    distances = ", ".join(
        f"abs({value} - get(_centres, {i}))" for i in range(max(max_k, 1))
    )
    return df.selectExpr("*", f"array({distances}) AS _distances").selectExpr(
        "* EXCEPT (_distances)",
        "int(array_position(_distances, array_min(_distances))) - 1 AS cluster",
        "get(_centres, cluster) AS centre",
    )


def _to_sql_double(number: float) -> str:
    return f"{float(number)!r}D"


def _to_sql_array(numbers: Sequence[float]) -> str:
    return f"CAST(array({', '.join(map(_to_sql_double, numbers))}) AS array<double>)"
