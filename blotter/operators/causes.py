"""Decomposition of each state's year-over-year change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, struct, when, zeroifnull

from blotter.functions.expressions import sql_columns
from blotter.operators.columns import union_extracts
from blotter.operators.facts import DISTRICT, DISTRICT_YEAR_KEYS, USABLE_TOTAL
from blotter.operators.partitioning import split_skewed_partitions


def figures_by_offence(keyed_df: DataFrame, offences: Sequence[str]) -> DataFrame:
    """Return each district-year total with its offence counts and ``unclassified`` remainder.

    Each count is the maximum among the rows reporting that total, or 0 if all are null.
    """
    count_exprs = (
        f"zeroifnull(max(struct(usable, {name})).{name}) AS {name}" for name in offences
    )
    agg_exprs = sql_columns("max(usable) AS total_crimes", *count_exprs)
    usable_df = keyed_df.withColumn("usable", expr(USABLE_TOTAL))
    # Partial aggregates repeat the total for every count, so shuffling raw rows is much cheaper.
    splits = split_skewed_partitions(
        usable_df.select(*DISTRICT_YEAR_KEYS, "usable", *offences), DISTRICT
    )
    figures = union_extracts(
        split.groupBy(*DISTRICT_YEAR_KEYS).agg(*agg_exprs) for split in splits
    )
    classified_sum = " + ".join(f"bigint({name})" for name in offences)
    return figures.filter("total_crimes IS NOT NULL").selectExpr(
        "*", f"total_crimes - ({classified_sum}) AS unclassified"
    )


def change_by_cause(figures: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Compute the ``change`` per ``cause`` for each state with figures in consecutive years.

    ``count_cols`` must add up to the total. Each is one cause, measured over districts present in
    both years. Districts that ``entered`` or ``left`` are the other two causes. The changes sum to
    ``state_change``.
    """
    district_window = Window.partitionBy(*DISTRICT).orderBy("year")
    has_prev_year = (lag("year").over(district_window) + 1).eqNullSafe(col("year"))
    has_next_year = (lead("year").over(district_window) - 1).eqNullSafe(col("year"))
    deltas = {
        **{
            n: when(has_prev_year, col(n).cast("double") - lag(n).over(district_window))
            for n in count_cols
        },
        "entered": when(~has_prev_year, col("total_crimes")),
        "leaving": when(~has_next_year, col("total_crimes")),
    }
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in deltas]
    # Range partitioning co-locates a state's districts, so their deltas are partially aggregated
    # before the next shuffle. A large state still spans many tasks.
    partitioned_df = figures.repartitionByRange(*DISTRICT)
    state_deltas = (
        partitioned_df.withColumns(deltas).groupBy("state_key", "year").agg(*sum_exprs)
    )

    causes = [*count_cols, "entered", "left"]
    state_window = Window.partitionBy("state_key").orderBy("year")
    prev_row = lag(struct("year", "leaving")).over(state_window)
    return (
        state_deltas.withColumn("before", prev_row)
        .filter("before.year = year - 1")
        .withColumn("left", 0 - col("before.leaving"))
        .withColumn("state_change", sum(map(col, causes)))
        .unpivot(["state_key", "year", "state_change"], causes, "cause", "change")
        .select("state_key", "year", "cause", "change", "state_change")
    )
