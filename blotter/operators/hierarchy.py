"""Hierarchical forecast reconciliation.

Finds the coherent forecasts closest to the base forecasts by weighted least squares, with weights
of 1 / ``variance``. On a tree this takes two passes and no matrix operations. The bottom-up pass
combines each node's forecast with the sum of its children. The top-down pass distributes the
difference between a node's reconciled value and that sum to its children, in proportion to their
variances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from blotter.sources.files import write_temp_table


def reconcile(
    levels: Sequence[DataFrame], keys: Sequence[str], value_cols: Sequence[str]
) -> list[DataFrame]:
    """Return the levels, from root to leaves, each with ``coherent_<value>`` columns added.

    Level n has one row for each combination of the first n ``keys``, with a positive ``variance``
    and the base forecasts in ``value_cols``, which are reconciled independently. Nodes above the
    leaf level that have no children are dropped.
    """
    estimates = {f"_estimate_{value}": col(value) for value in value_cols}
    blended = [
        write_temp_table(
            levels[-1].withColumns({**estimates, "_variance": col("variance")})
        )
    ]
    for depth in reversed(range(len(keys))):
        blended.insert(
            0,
            write_temp_table(
                _blend_bottom_up(levels[depth], blended[0], keys[:depth], value_cols)
            ),
        )

    reconciled = [
        blended[0].withColumns(
            {f"coherent_{v}": col(f"_estimate_{v}") for v in value_cols}
        )
    ]
    for depth, children in enumerate(blended[1:]):
        reconciled.append(
            _distribute_top_down(reconciled[-1], children, keys[:depth], value_cols)
        )
    return [
        df.select(*level.columns, *(f"coherent_{value}" for value in value_cols))
        for level, df in zip(levels, reconciled)
    ]


def _blend_bottom_up(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute each parent's estimate and variance from its subtree by inverse-variance weighting."""
    sums = [
        F.sum(f"_estimate_{value}").alias(f"_parts_{value}") for value in value_cols
    ]
    child_totals = children.groupBy(*keys).agg(
        F.sum("_variance").alias("_parts_variance"), *sums
    )
    weight = expr("_parts_variance / (_parts_variance + variance)")
    estimates = {
        f"_estimate_{value}": weight * col(value)
        + (1 - weight) * col(f"_parts_{value}")
        for value in value_cols
    }
    joined = _join_summary(parents, child_totals, keys).filter(
        "_parts_variance IS NOT NULL"
    )
    return joined.withColumns({**estimates, "_variance": weight * col("variance")})


def _distribute_top_down(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    adjustments = parents.selectExpr(
        *keys,
        *(
            f"(coherent_{v} - _parts_{v}) / _parts_variance AS _gap_{v}"
            for v in value_cols
        ),
    )
    coherent_cols = {
        f"coherent_{v}": expr(f"_estimate_{v} + _variance * _gap_{v}")
        for v in value_cols
    }
    return _join_summary(children, adjustments, keys).withColumns(coherent_cols)


def _join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a summary that has one row per key, or a single row if ``keys`` is empty."""
    if keys:
        return df.join(summary, list(keys))
    global_summary = summary.select(struct(*summary.columns)).scalar()
    return df.withColumn("_whole", global_summary).select(*df.columns, "_whole.*")
