"""Exact ranks, running sums and order statistics for groups of any size.

A window sorts each group in a single task, which does not scale to a global ranking of states,
low-cardinality keys such as year, or hot keys. This module range-partitions the rows evenly, runs
windows within each partition, and combines the results for groups that span partitions using one
summary row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lead,
    min_by,
    struct,
    zeroifnull,
)

from blotter.functions.expressions import sql_columns
from blotter.operators.partitioning import get_shuffle_partitions
from blotter.sources.storage import materialize

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def scan_in_order(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    leads: Sequence[str] = (),
    many_groups: bool = False,
) -> DataFrame:
    """Add running sums and lead values within each ordered group.

    ``group`` lists non-null columns and may be empty. ``order`` lists SQL expressions sorted
    ascending, so ``-total`` puts the largest first; together they should leave no ties. For each
    ``name: SQL expression`` in ``sums``, ``running_<name>`` is the sum up to and including the row
    and ``all_<name>`` is the group total; a running sum of ``1`` is a rank. If ``leads`` lists
    columns, the struct ``next`` holds their values in the next row, or null in a group's last row.

    Set ``many_groups`` when most rows belong to small groups. It adds a pass to find the few groups
    that can span partitions, which avoids aggregating all the others.
    """
    sort_keys = sql_columns(*order)
    sum_aggs = {name: F.sum(F.expr(expr)) for name, expr in (sums or {}).items()}

    # Range boundaries are sampled. Materialize so that both uses below, and any retried task, see
    # the same partitions.
    partitioned = df.repartitionByRange(*group, *sort_keys)
    rows = materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS _slice", "0 AS _whole")
    )
    group = group or ["_whole"]
    local_keys = [*group, "_slice"]

    group_window = Window.partitionBy(*group).orderBy("_slice")
    local_window = Window.partitionBy(*local_keys).orderBy(*sort_keys)
    partial_aggs, carry_cols, output_cols = [], {}, {}
    for name, sum_agg in sum_aggs.items():
        partial_aggs.append(sum_agg.alias(f"_{name}"))
        carry_cols[f"_before_{name}"] = F.sum(f"_{name}").over(
            group_window.rowsBetween(_FIRST, -1)
        )
        carry_cols[f"_all_{name}"] = F.sum(f"_{name}").over(
            group_window.rowsBetween(_FIRST, _LAST)
        )
        local_running_sum = sum_agg.over(local_window.rowsBetween(_FIRST, 0))
        local_total = sum_agg.over(local_window.rowsBetween(_FIRST, _LAST))
        output_cols[f"running_{name}"] = (
            zeroifnull(f"_before_{name}") + local_running_sum
        )
        output_cols[f"all_{name}"] = coalesce(f"_all_{name}", local_total)
    if leads:
        lead_struct = struct(*leads)
        partial_aggs.append(min_by(lead_struct, struct(*sort_keys)).alias("_head"))
        carry_cols["_after"] = lead("_head").over(group_window)
        output_cols["next"] = coalesce(lead(lead_struct).over(local_window), "_after")

    # Only the first and last groups of a partition can span into another, so both broadcasts hold
    # at most two rows per shuffle partition.
    candidates = rows
    if many_groups:
        first_groups = rows.groupBy("_slice").agg(F.min(struct(*group)).alias("opener"))
        candidates = rows.join(
            broadcast(first_groups.select("opener.*")), list(group), "left_semi"
        )
    spanning_groups = (
        candidates.groupBy(*local_keys)
        .agg(*partial_aggs)
        .withColumns(
            {
                **carry_cols,
                "_pieces": count("*").over(group_window.rowsBetween(_FIRST, _LAST)),
            }
        )
        .filter("_pieces > 1")
        .select(*local_keys, *carry_cols)
    )
    joined = rows.join(broadcast(spanning_groups), local_keys, "left")
    repartitioned = joined.repartitionById(get_shuffle_partitions(df), "_slice")
    return repartitioned.withColumns(output_cols).select(*df.columns, *output_cols)


def cumulative_distribution(
    df: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact cumulative distribution of a non-null column, one row per distinct value.

    ``rows`` is the value's count, ``running_rows`` the cumulative count and ``all_rows`` the group
    size. ``running_amount`` and ``all_amount`` are the corresponding sums of the values.
    """
    counts = df.groupBy(*group, value_col).agg(count("*").alias("rows"))
    return scan_in_order(
        counts, group, [value_col], {"rows": "rows", "amount": f"rows * {value_col}"}
    )


def value_at(value_col: str, position: str) -> Column:
    """Aggregate a ``cumulative_distribution`` to the value at a 1-based ascending position.

    ``position`` is a SQL expression and may use ``all_rows``.
    """
    return F.expr(f"min({value_col}) FILTER (WHERE running_rows >= {position})")


def exact_medians(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median``, averaging the two middle values if the count is even."""
    lower = value_at(value_col, "(all_rows + 1) DIV 2")
    upper = value_at(value_col, "all_rows DIV 2 + 1")
    return (
        cumulative_distribution(df, group, value_col)
        .groupBy(*group)
        .agg(((lower + upper) / 2).alias("median"))
    )


def top_share_thresholds(
    df: DataFrame, group: Sequence[str], value_col: str, one_in: int
) -> DataFrame:
    """Compute each group's ``threshold``: the lowest value exceeded by under 1/``one_in`` of rows."""
    threshold = value_at(value_col, f"all_rows - (all_rows - 1) DIV {one_in:d}")
    return (
        cumulative_distribution(df, group, value_col)
        .groupBy(*group)
        .agg(threshold.alias("threshold"))
    )


def concentration(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Compute per-group concentration metrics for a non-negative column.

    Returns the group's ``rows`` and ``amount``, its ``gini`` coefficient, and ``rows_for_half``, the
    fewest rows that account for half of the amount. The last two are null if the amount is 0.
    """
    # In the sum of pairwise differences, a value is added once for each smaller row and subtracted
    # once for each greater row, so no self-join is needed.
    gini_weight = "(running_rows - rows) - (all_rows - running_rows)"
    remaining_to_half = "all_amount / 2 - (all_amount - running_amount)"
    rows_needed = f"ceil(greatest(0, least(rows, ({remaining_to_half}) / {value_col})))"
    metrics = sql_columns(
        "sum(rows) AS rows",
        "max(all_amount) AS amount",
        f"try_divide(sum({value_col} * rows * ({gini_weight})), sum(rows) * max(all_amount))"
        " AS gini",
        f"sum(CASE WHEN {value_col} > 0 THEN {rows_needed} END) AS rows_for_half",
    )
    return cumulative_distribution(df, group, value_col).groupBy(*group).agg(*metrics)
