"""Returns: late figures, corrections and withdrawals filed by districts.

A return replaces the whole figure, and a null total withdraws it. The latest filing takes
precedence, with ties going to the greater ``return_id``. A redelivered return is an exact duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from blotter.functions.expressions import sql_columns
from blotter.operators.columns import union_extracts
from blotter.operators.facts import DISTRICT_YEAR_KEYS, with_keys
from blotter.operators.ordering import scan_in_order

_LATEST_RETURN_SQL = "max(struct(filed_at, return_id, total_crimes))"


def filter_valid_returns(feed: DataFrame) -> DataFrame:
    """Keep the returns whose keys and filing time are non-null, with their ``total_crimes``."""
    returns = with_keys(feed).selectExpr(
        *DISTRICT_YEAR_KEYS, "filed_at", "return_id", "total_ipc_crimes AS total_crimes"
    )
    return returns.filter(_all_not_null_sql([*DISTRICT_YEAR_KEYS, "filed_at"]))


def superseding_returns(known: DataFrame, arriving: DataFrame) -> DataFrame:
    """Select the latest return per district-year, with the known total as ``replaced_total``."""
    versions = known.selectExpr(*arriving.columns, "true AS is_known").unionByName(
        arriving.withColumn("is_known", lit(False))
    )
    agg_exprs = sql_columns(
        f"{_LATEST_RETURN_SQL} AS latest",
        "max(total_crimes) FILTER (WHERE is_known) AS replaced_total",
    )
    return (
        versions.groupBy(*DISTRICT_YEAR_KEYS)
        .agg(*agg_exprs)
        .select(*DISTRICT_YEAR_KEYS, "latest.*", "replaced_total")
    )


def apply_returns(stored: DataFrame, returns: DataFrame) -> DataFrame:
    """Upsert returns into the stored figures, tracking the provenance of each.

    ``stored`` has the columns of ``filter_valid_returns`` plus ``in_extract``. Figures that were
    never revised have null ``filed_at`` and ``return_id``, so any return supersedes them. A
    withdrawn figure is kept as a tombstone with a null total, so that a late-arriving older return
    cannot restore it. Rows are partially aggregated before the shuffle.
    """
    versions = stored.unionByName(returns.withColumn("in_extract", lit(False)))
    agg_exprs = sql_columns(
        f"{_LATEST_RETURN_SQL} AS latest", "bool_or(in_extract) AS in_extract"
    )
    return (
        versions.groupBy(*DISTRICT_YEAR_KEYS)
        .agg(*agg_exprs)
        .select(*DISTRICT_YEAR_KEYS, "latest.*", "in_extract")
    )


def build_version_history(returns: DataFrame) -> DataFrame:
    """Deduplicate returns and give each a ``version`` number and validity period (SCD Type 2).

    A district-year may have any number of returns, so they are numbered without a per-key window.
    """
    ordered = scan_in_order(
        returns.distinct(),
        group=DISTRICT_YEAR_KEYS,
        order=["filed_at", "return_id"],
        sums={"returns": "1"},
        leads=["filed_at"],
        many_groups=True,
    )
    return ordered.selectExpr(
        "return_id",
        *DISTRICT_YEAR_KEYS,
        "int(running_returns) AS version",
        "total_crimes",
        "filed_at AS valid_from",
        "next.filed_at AS valid_to",
    )


def compute_totals_by_filing_month(
    published: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute each year's total as of the end of every month with ``returns`` filed for it.

    Each version from ``build_version_history`` adds its total at ``valid_from`` and subtracts it at
    ``valid_to``. The published figure is the initial version, valid until the first return.
    """
    first_returns = history.filter("version = 1").selectExpr(
        *DISTRICT_YEAR_KEYS, "valid_from AS valid_to"
    )
    initial_versions = published.join(first_returns, list(DISTRICT_YEAR_KEYS), "left")
    deltas = union_extracts([history, initial_versions]).selectExpr(
        "year",
        "stack(2, valid_from, total_crimes, nvl2(return_id, 1, 0),"
        " valid_to, nvl2(valid_to, -total_crimes, 0), 0) AS (moment, change, returns)",
    )
    monthly_deltas = deltas.groupBy(
        "year", expr("trunc(moment, 'month') AS filing_month")
    ).agg(*sql_columns("sum(returns) AS returns", "zeroifnull(sum(change)) AS change"))
    running_total = F.sum("change").over(
        Window.partitionBy("year").orderBy("filing_month")
    )
    return monthly_deltas.withColumn("total_crimes", running_total).filter(
        "returns > 0"
    )


def find_large_revisions(
    feed: DataFrame, published: DataFrame, factor: float = 2
) -> DataFrame:
    """Find the distinct returns that multiply or divide a positive figure by ``factor`` or more."""
    returns = (
        with_keys(feed)
        .select("return_id", *DISTRICT_YEAR_KEYS, "total_ipc_crimes")
        .distinct()
    )
    column_mapping = {
        "total_crimes": "published_total",
        "total_ipc_crimes": "returned_total",
    }
    return (
        published.filter("total_crimes > 0")
        .join(returns, list(DISTRICT_YEAR_KEYS))
        .withColumnsRenamed(column_mapping)
        .filter(
            f"returned_total >= {factor} * published_total"
            f" OR returned_total <= published_total / {factor}"
        )
        .selectExpr(
            "return_id",
            *DISTRICT_YEAR_KEYS,
            "published_total",
            "returned_total",
            "returned_total / published_total AS ratio",
        )
    )


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)
