"""Data quality checks for rows dropped during preparation and inconsistencies in the extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, lag, lead, lit

from blotter.functions.expressions import sql_columns
from blotter.operators.columns import conform_extract, normalize_columns, union_extracts
from blotter.operators.facts import (
    ALIASES,
    FACT_TYPES,
    DISTRICT_YEAR_KEYS,
    IS_DISTRICT,
    IS_SUBTOTAL,
    standardize_extracts,
    with_clean_names,
)
from blotter.operators.partitioning import split_skewed_partitions
from blotter.plans.inputs import OFFENCE_TYPES, load_keyed_rows
from blotter.sources.tables import DISTRICT_EXTRACTS, OFFENCES, read_table

# Totals that differ by less than this are considered equal.
TOLERANCE = 0.01


def fact_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, dropped for a null or invalid total, and retained per extract.

    Also counts the retained rows with a null state or year.
    """

    def count_extract_rows(table: str) -> DataFrame:
        extract = normalize_columns(read_table(spark, data_dir, table), ALIASES)
        flagged = extract.selectExpr("*", "total_ipc_crimes IS NOT NULL AS stated")
        df = with_clean_names(
            conform_extract(flagged, {}, {**FACT_TYPES, "stated": "boolean"})
        )
        return df.selectExpr("*", "total_ipc_crimes IS NOT NULL AS kept").selectExpr(
            f"'{table}' AS source_table",
            "count(*) AS rows_read",
            "count_if(NOT stated) AS null_totals",
            "count_if(stated AND NOT kept) AS junk_totals",
            "count_if(kept) AS rows_kept",
            "count_if(kept AND state IS NULL) AS null_states",
            "count_if(kept AND year IS NULL) AS null_years",
        )

    return union_extracts(map(count_extract_rows, DISTRICT_EXTRACTS))


def repeated_district_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate district-years, whether their totals match, and the overcounted amount."""
    total_expr = f"CASE WHEN {IS_DISTRICT} AND year IS NOT NULL THEN total_ipc_crimes END AS total"
    totals = load_keyed_rows(spark, data_dir).selectExpr(
        *DISTRICT_YEAR_KEYS, total_expr
    )
    non_skewed, skewed = split_skewed_partitions(totals, DISTRICT_YEAR_KEYS)

    # A single sort serves to filter out unique keys and make equal totals adjacent. The duplicates
    # are aggregated in the same order, which needs no memory beyond that of the sort.
    window = Window.partitionBy(*DISTRICT_YEAR_KEYS).orderBy(asc_nulls_first("total"))
    lag_lead_cols = {
        "previous": lag("total").over(window),
        "next": lead("total").over(window),
    }
    over_clause = f"OVER (PARTITION BY {', '.join(DISTRICT_YEAR_KEYS)})"
    duplicates = (
        non_skewed.withColumns(lag_lead_cols)
        .filter("previous IS NOT NULL OR next IS NOT NULL")
        .select(
            "*",
            *_build_duplicate_aggregates(
                "count_if(total IS DISTINCT FROM previous)", over_clause
            ),
        )
        .filter("next IS NULL")
        .drop("total", *lag_lead_cols)
    )
    skewed_stats = skewed.groupBy(*DISTRICT_YEAR_KEYS).agg(
        *_build_duplicate_aggregates("count(DISTINCT total)")
    )
    return union_extracts([duplicates, skewed_stats.filter("fact_rows > 1")])


def _build_duplicate_aggregates(
    distinct_count: str, over_clause: str = ""
) -> list[Column]:
    """Build aggregates of a district-year's totals, windowed if ``over_clause`` is given."""
    return sql_columns(
        f"count(total) {over_clause} AS fact_rows",
        f"{distinct_count} {over_clause} AS distinct_totals",
        f"min(total) {over_clause} AS min_total",
        f"max(total) {over_clause} AS max_total",
        f"sum(total) {over_clause} - max(total) {over_clause} AS excess",
    )


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile subtotal rows against the sum of the detail rows for each state and year."""
    agg_exprs = sql_columns(
        f"sum(total_ipc_crimes) FILTER (WHERE {IS_SUBTOTAL}) AS stated_total",
        f"sum(total_ipc_crimes) FILTER (WHERE NOT {IS_SUBTOTAL}) AS detail_total",
    )
    return (
        load_keyed_rows(spark, data_dir)
        .filter("state_key IS NOT NULL AND year IS NOT NULL")
        .groupBy("state_key", "year")
        .agg(*agg_exprs)
        .filter("stated_total IS NOT NULL OR detail_total IS NOT NULL")
        .selectExpr(
            "*",
            "stated_total - detail_total AS difference",
            f"""CASE WHEN stated_total IS NULL THEN 'no_subtotal'
                     WHEN detail_total IS NULL THEN 'no_details'
                     WHEN abs(stated_total - detail_total) < {TOLERANCE} THEN 'match'
                     ELSE 'mismatch' END AS status""",
        )
    )


def offence_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows whose total differs from the sum of their ten offence counts.

    Rows with an invalid total or a missing count cannot be checked and are excluded.
    """
    extracts = (
        read_table(spark, data_dir, table).withColumn("source_table", lit(table))
        for table in DISTRICT_EXTRACTS
    )
    df = standardize_extracts(
        extracts, types={"source_table": "string", **OFFENCE_TYPES}
    )
    return (
        with_clean_names(df)
        .selectExpr(
            "source_table",
            "state",
            "district",
            "year",
            "total_ipc_crimes AS stated_total",
            f"{' + '.join(f'bigint({offence})' for offence in OFFENCES)} AS offence_sum",
        )
        .filter("stated_total <> offence_sum")
    )
