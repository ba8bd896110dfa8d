"""Reconcile the place tables against their row totals, column totals and the district extracts."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from blotter.functions.expressions import sql_columns, to_sql_literals
from blotter.operators.columns import union_extracts
from blotter.operators.facts import IS_GRAND_TOTAL
from blotter.plans.inputs import load_offence_rows
from blotter.plans.places.layouts import (
    LAYOUTS,
    PlaceLayout,
    explode_by_place_and_offence,
)
from blotter.plans.quality.extracts import TOLERANCE
from blotter.sources.tables import ALL_PLACES, PROPERTY_OFFENCES

NATIONWIDE = "TOTAL (NATIONWIDE)"


def place_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported row totals that differ from the sum of their place columns.

    Checks involving a null or non-finite value are skipped.
    """
    row_sums_df = union_extracts(
        _compute_row_sums(layout.read(spark, data_dir), layout) for layout in LAYOUTS
    )
    return row_sums_df.filter(f"abs(stated - summed) >= {TOLERANCE}")


def place_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the sum over states matches the nationwide row for each measure column."""
    measures_df = union_extracts(
        _unpivot_measures(layout.distinct_rows(spark, data_dir), layout)
        for layout in LAYOUTS
    )
    agg_exprs = sql_columns(
        f"{_stable_sum_sql('if(nationwide, cell, NULL)')} AS stated",
        f"{_stable_sum_sql('if(subtotal, NULL, cell)')} AS summed",
    )
    column_sums_df = measures_df.groupBy("year", "column_name").agg(*agg_exprs)
    return column_sums_df.selectExpr(
        "*", f"abs(stated - summed) < {TOLERANCE} AS agrees"
    )


def place_district_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's property crime counts between the place tables and district extracts."""
    place_totals_df = union_extracts(
        layout.per_state(
            spark,
            data_dir,
            year=lit(layout.year),
            place_cases=layout.sums("cases", [layout.places]),
        )
        for layout in LAYOUTS
    )
    sums_sql = ", ".join(f"sum({offence})" for offence in PROPERTY_OFFENCES)
    district_totals_df = (
        load_offence_rows(spark, data_dir, range(LAYOUTS[0].year, LAYOUTS[-1].year + 1))
        .groupBy("state_key", "year")
        .agg(expr(f"array({sums_sql}) AS district_cases"))
    )
    joined_df = place_totals_df.join(district_totals_df, ["state_key", "year"], "full")
    return explode_by_place_and_offence(
        joined_df, [ALL_PLACES], "place_cases", "district_cases"
    ).selectExpr("* EXCEPT (place)", "place_cases - district_cases AS difference")


def _compute_row_sums(df: DataFrame, layout: PlaceLayout) -> DataFrame:
    """Return the ``stated`` total and ``summed`` place values per row, offence and measure."""
    check_exprs = []
    for offence, measure in product(PROPERTY_OFFENCES, layout.suffixes):
        columns = (
            layout.column(place, offence, measure)
            for place in (ALL_PLACES, *layout.places)
        )
        total_expr, *place_exprs = map(layout.number, columns)
        check_exprs.append(
            f"struct('{offence}' AS offence, '{measure}' AS measure,"
            f" double({total_expr}) AS stated, double({' + '.join(place_exprs)}) AS summed)"
        )
    return df.selectExpr(
        f"{layout.year} AS year", "state", f"inline(array({', '.join(check_exprs)}))"
    )


def _unpivot_measures(df: DataFrame, layout: PlaceLayout) -> DataFrame:
    """Unpivot the measure columns into ``cell``, flagging ``subtotal`` and ``nationwide`` rows."""
    names_sql = to_sql_literals(layout.columns())
    values_sql = ", ".join(
        f"double({layout.number(name)})" for name in layout.columns()
    )
    # Append an all-null row so every measure appears in the result even if the table is empty.
    padded_df = union_extracts([df, df.sparkSession.range(1, numPartitions=1)])
    return padded_df.selectExpr(
        f"{layout.year} AS year",
        f"state_key = '{NATIONWIDE}' AS nationwide",
        f"{IS_GRAND_TOTAL} AS subtotal",
        f"inline(arrays_zip(array({names_sql}), array({values_sql}))) AS (column_name, cell)",
    )


def _stable_sum_sql(value: str) -> str:
    """Build SQL for a numerically stable sum of doubles that rounds only once.

    Stolen values can sum to more than 2 ** 53, where a plain sum's rounding error far exceeds the
    tolerance. Summing the high-order and low-order bits separately keeps both partial sums exact.
    """
    low_bits = f"{value} % {2**20}"
    return f"sum({value} - {low_bits}) + sum({low_bits})"
