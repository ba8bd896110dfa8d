"""Z-score and min-max scaling of totals.

The statistics are aggregated and attached to every row, because a window would shuffle all rows
into one partition. The input is read twice, so materialize it if it is expensive to compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from blotter.functions.expressions import quoted


def add_minmax_intensity(
    df: DataFrame, total: str = "total_crimes", per_period: str | None = None
) -> DataFrame:
    """Add ``intensity``: the total min-max scaled to [0, 1], or 0 if all totals are equal."""
    return add_scaled_totals(df, total, per_period).drop("scaled_total")


def add_scaled_totals(
    df: DataFrame, total: str = "total_crimes", per_period: str | None = None
) -> DataFrame:
    """Add the z-score ``scaled_total`` and min-max ``intensity``; both 0 if all totals are equal.

    With ``per_period``, each period is scaled separately. One row per period is broadcast, so that
    column must have low cardinality, such as the fourteen reporting years.
    """
    value = quoted(total)
    stats = expr(
        f"struct(min({value}) AS least, max({value}) AS greatest,"
        f" avg({value}) AS mean, stddev_samp({value}) AS deviation) AS _spread"
    )
    if per_period:
        with_stats = df.join(broadcast(df.groupBy(per_period).agg(stats)), per_period)
    else:
        with_stats = df.withColumn("_spread", df.agg(stats).scalar())

    def scale(offset: str, divisor: str) -> str:
        return f"if(_spread.least = _spread.greatest, 0D, try_divide({value} - {offset}, {divisor}))"

    return with_stats.selectExpr(
        *map(quoted, df.columns),
        f"{scale('_spread.mean', '_spread.deviation')} AS scaled_total",
        f"{scale('_spread.least', '_spread.greatest - _spread.least')} AS intensity",
    )
