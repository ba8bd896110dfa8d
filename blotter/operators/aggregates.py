"""Aggregations of a measure by entity and period.

The *panel* holds one total per entity and period. All other totals are rolled up from it, so the
facts are read once. Partial aggregation before the shuffle prevents skew from hot entities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg


def entity_period_totals(
    facts: DataFrame,
    entity: str = "state",
    period: str = "year",
    measure: str = "total_ipc_crimes",
    total: str = "total_crimes",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Sum ``measure`` by entity and period, adding any extra aggregates in ``also``.

    Null keys form their own groups. Subtotal and duplicate rows are not removed, so they are
    double-counted.
    """
    return facts.groupBy(entity, period).agg(F.sum(measure).alias(total), *also)


def entity_totals(
    panel: DataFrame, entity: str = "state", total: str = "total_crimes"
) -> DataFrame:
    """Sum each entity's totals over all periods, including the null entity."""
    return panel.groupBy(entity).agg(F.sum(total).alias(total))


def period_totals(
    panel: DataFrame, period: str = "year", total: str = "total_crimes"
) -> DataFrame:
    """Sum each period's totals over all entities, including the null period."""
    return panel.groupBy(period).agg(F.sum(total).alias(total))


def summary_stats(panel: DataFrame, total: str = "total_crimes") -> DataFrame:
    """Return one row with the ``sum``, ``mean``, ``max`` and ``min`` of the panel's totals."""
    return panel.agg(
        F.sum(total).alias("sum"),
        avg(total).alias("mean"),
        F.max(total).alias("max"),
        F.min(total).alias("min"),
    )


def total_bounds(totals: DataFrame, total: str = "total_crimes") -> DataFrame:
    """Return one row with the minimum (``least``) and maximum (``greatest``) total."""
    return totals.agg(F.min(total).alias("least"), F.max(total).alias("greatest"))


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the ``row_count``."""
    return df.selectExpr("count(*) AS row_count")
