"""MLlib k-means clustering over any number of standardised features.

For a single feature, ``tiers`` finds better clusters in fewer passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from blotter.errors import ModelFitError
from blotter.operators.partitioning import repartition_by_hash
from blotter.sources.storage import materialize

# The iteration limit doubles on each retry.
MAX_ITERATIONS = 200
MAX_ATTEMPTS = 5

# The first attempt stops when no centre moves by more than this many standard deviations. It
# counts as converged if the tolerance is a small fraction of the root-mean-square cluster radius.
CENTRE_TOLERANCE = 1e-3
CONVERGENCE_RADIUS_FRACTION = 0.01


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns``, which must not contain nulls, into a ``features`` vector."""
    return _build_assembler(columns).transform(df)


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``features`` and ``scaled_features`` (sample z-scores, or 0 for constant features)."""
    return _fit_scaling(df, columns).transform(df)


def materialize_in_order(
    df: DataFrame, columns: Sequence[str] = ("total_crimes",)
) -> DataFrame:
    """Materialize ``df`` in a deterministic order so MLlib's seeded initialisation is repeatable."""
    return materialize(repartition_by_hash(df, *columns).sortWithinPartitions(*columns))


def fit_clusters(
    df: DataFrame,
    columns: Sequence[str] = ("total_crimes",),
    k: int = 5,
    seed: int = 42,
) -> PipelineModel:
    """Fit ``k`` non-empty clusters, or one per distinct row if there are fewer than ``k``.

    MLlib may return too few or empty clusters, stop early on very tight ones, or hit the iteration
    limit. The fit is then retried with more initialisation steps and zero tolerance, raising
    ``ModelFitError`` if no attempt converges. ``df`` is read several times, so pass it through
    ``materialize_in_order`` first.
    """
    scaler_model = _fit_scaling(df, columns)
    scaled_df = scaler_model.transform(df)
    for attempt in range(MAX_ATTEMPTS):
        tolerance = 0.0 if attempt else CENTRE_TOLERANCE
        max_iterations = MAX_ITERATIONS << attempt
        model = KMeans(
            featuresCol="scaled_features",
            predictionCol="cluster",
            k=k,
            seed=seed + attempt,
            initSteps=2 + attempt * k,
            maxIter=max_iterations,
            tol=tolerance,
            # The block solver fails when there are fewer distinct rows than clusters.
            solver="row",
        ).fit(scaled_df)
        sizes = model.summary.clusterSizes
        radius = math.sqrt(model.summary.trainingCost / sum(sizes))
        num_clusters = sum(size > 0 for size in sizes)
        has_all_clusters = (
            num_clusters == k or num_clusters == df.select(*columns).distinct().count()
        )
        converged = model.summary.numIter < max_iterations
        if (
            has_all_clusters
            and converged
            and tolerance <= CONVERGENCE_RADIUS_FRACTION * radius
        ):
            return PipelineModel([*scaler_model.stages, model])
    raise ModelFitError(f"no {k} clusters settled in {MAX_ATTEMPTS} attempts")


def assign_clusters(
    model: PipelineModel, df: DataFrame, largest_first: bool = False
) -> DataFrame:
    """Label each row with the ``cluster`` of its nearest centre.

    MLlib's labels are arbitrary, so clusters are renumbered from 0 by ascending centre. With
    ``largest_first`` they are ordered by descending training row count instead, which requires a
    model fitted in this session.
    """
    kmeans = model.stages[-1]
    if largest_first:
        sort_keys = [-size for size in kmeans.summary.clusterSizes]
    else:
        sort_keys = [tuple(centre) for centre in kmeans.clusterCenters()]
    labels = sorted(range(len(sort_keys)), key=sort_keys.__getitem__)
    label_mapping = lit([labels.index(label) for label in range(len(labels))])
    return model.transform(df).withColumn("cluster", get(label_mapping, "cluster"))


def _build_assembler(columns: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def _fit_scaling(df: DataFrame, columns: Sequence[str]) -> PipelineModel:
    if df.isEmpty():
        raise ModelFitError("there are no rows to learn a scaling from")
    scaler = StandardScaler(
        inputCol="features", outputCol="scaled_features", withMean=True
    )
    return Pipeline(stages=[_build_assembler(columns), scaler]).fit(df)
