"""Sorted views and top-k lists. To number *all* rows of a large table, see ``ordering``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    isnull,
    negative,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from blotter.functions.expressions import ColumnOrName


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending, with nulls first and strings ordered by code point."""
    return df.orderBy(*keys)


def sort_by_total(
    totals: DataFrame, entity: str = "state", total_col: str = "total_crimes"
) -> DataFrame:
    """Sort by descending total, breaking ties by entity for a deterministic order."""
    return totals.orderBy(*_order_by_total_desc(entity, total_col))


def get_top_entities(
    totals: DataFrame,
    n: int = 10,
    entity: str = "state",
    total_col: str = "total_crimes",
) -> DataFrame:
    """Return the ``n`` largest totals. Each task emits only its top ``n``, avoiding a full sort."""
    return sort_by_total(totals, entity, total_col).limit(n)


def rank_entities(
    totals: DataFrame,
    n: int = 10,
    entity: str = "state",
    total_col: str = "total_crimes",
) -> DataFrame:
    """Return the ``n`` largest totals with a 1-based ``rank``."""
    order_by = [isnull(total_col), negative(total_col), entity]
    return add_row_numbers(
        get_top_entities(totals, n, entity, total_col), order_by, "rank"
    )


def get_top_per_group(
    totals: DataFrame,
    group: str,
    entity: str,
    n: int = 10,
    total_col: str = "total_crimes",
) -> DataFrame:
    """Return the ``n`` largest totals in each group with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so even a huge group shuffles few rows.
    """
    rank = row_number().over(
        Window.partitionBy(group).orderBy(*_order_by_total_desc(entity, total_col))
    )
    return totals.withColumn("rank", rank).filter(f"rank <= {n:d}")


def preview_rows(
    df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by`` with a 1-based ``position``."""
    if not order_by:
        return df.limit(n)
    return add_row_numbers(sort_by_keys(df, order_by).limit(n), order_by, "position")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add 1-based row numbers, ascending by ``order_by``. Only suitable for small DataFrames."""
    entry = struct(struct(*order_by).alias("place"), struct("*").alias("row"))
    numbered = df.select(posexplode(sort_array(collect_list(entry))))
    return numbered.select((col("pos") + 1).alias(output_col), "col.row.*")


def _order_by_total_desc(entity: str, total_col: str) -> list[Column]:
    return [desc(total_col), asc(entity)]
