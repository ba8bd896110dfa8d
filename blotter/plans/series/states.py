"""District totals aggregated by state, by year and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from blotter.functions.expressions import sql_columns
from blotter.operators.aggregates import entity_totals
from blotter.operators.causes import change_by_cause, figures_by_offence
from blotter.operators.columns import union_extracts
from blotter.operators.facts import DISTRICT, DISTRICT_YEAR_KEYS
from blotter.operators.ordering import scan_in_order
from blotter.operators.ranking import get_top_per_group
from blotter.operators.series import aggregate_per_year
from blotter.plans.inputs import (
    REPORTING_YEARS,
    load_districts,
    load_keyed_rows,
    load_offence_rows,
    load_states,
    build_offence_sums,
)
from blotter.sources.files import write_and_reload
from blotter.sources.storage import join_path, resolve_output_dir
from blotter.sources.tables import OFFENCES


def state_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the deduplicated district totals by state and year, alongside the uncorrected sum."""
    raw_totals = aggregate_per_year("sum(total_ipc_crimes)", REPORTING_YEARS).alias(
        "filed"
    )
    year_structs = ", ".join(
        f"struct({year} AS year, count(totals[{index}]) AS districts,"
        f" sum(totals[{index}]) AS total_crimes, sum(filed[{index}]) AS uncorrected_total)"
        for index, year in enumerate(REPORTING_YEARS)
    )
    districts = load_districts(spark, data_dir, also=[raw_totals]).folded
    states = districts.groupBy("state_key").agg(expr(f"array({year_structs}) AS years"))
    return states.selectExpr("state_key", "inline(years)").filter("districts > 0")


def yearly_state_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the states within each year and compute the places gained since the previous year."""
    series = load_states(spark, data_dir).rows()
    ordered = scan_in_order(
        series, ["year"], ["-total_crimes", "state_key"], {"states": "1"}
    )
    ranked = ordered.selectExpr(
        "state_key", "year", "total_crimes", "running_states AS rank"
    )
    prev_year_window = (
        Window.partitionBy("state_key").orderBy("year").rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "places_risen", F.max("rank").over(prev_year_window) - col("rank")
    )


def top_districts_per_state(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return each state's top ``n`` districts by crimes, with their share of the state total."""
    districts = load_districts(spark, data_dir).totals()
    states = entity_totals(districts, "state_key").toDF("state_key", "state_total")
    top_districts = get_top_per_group(districts, "state_key", "district_key", n)
    return top_districts.join(states, "state_key").selectExpr(
        "state_key",
        "rank",
        "district_key",
        "total_crimes",
        "try_divide(total_crimes, state_total) AS share",
    )


def totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up crimes, record counts and district counts from district level to the grand total."""
    # Co-locate each state's districts so they are partially aggregated before the final shuffle.
    series = load_districts(spark, data_dir).gathered_by(["state_key"])

    # A district has one record per year and one earliest record overall. Counting those gives the
    # number of districts at every level without a distinct count.
    first_index = expr(
        "array_position(transform(totals, total -> total IS NULL), false) - 1"
    )
    with_first_year = series.with_column("first_year", series.years[0] + first_index)
    district_years = with_first_year.rows(also=["first_year", "totals"])

    # Both branches read the same rows and columns of the series, so Spark reuses its shuffle.
    districts = district_years.filter("year = first_year").selectExpr(
        *DISTRICT,
        "aggregate(array_compact(totals), 0D, (so_far, total) -> so_far + total) AS total_crimes",
        "bigint(size(array_compact(totals))) AS figures",
        "1L AS districts",
    )
    agg_exprs = sql_columns(
        "sum(total_crimes) AS total_crimes",
        "count(total_crimes) AS figures",
        "count(district_key) FILTER (WHERE year = first_year) AS firsts",
    )
    cube_totals = (
        district_years.cube("state_key", "year")
        .agg(*agg_exprs)
        .filter("figures > 0")
        .selectExpr("*", "nvl2(year, figures, firsts) AS districts")
    )
    level = """CASE WHEN district_key IS NOT NULL THEN 'district'
                    WHEN state_key IS NOT NULL THEN nvl2(year, 'state_year', 'state')
                    ELSE nvl2(year, 'year', 'all') END AS level"""
    all_levels = union_extracts([districts, cube_totals])
    return all_levels.selectExpr(
        level, *DISTRICT_YEAR_KEYS, "total_crimes", "figures", "districts"
    )


def state_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot totals to a row per state and a column per year for display. Null means unreported."""
    states = load_states(spark, data_dir).folded
    return states.filter("array_max(totals) IS NOT NULL").selectExpr(
        "state_key",
        *(f"totals[{index}] AS y{year}" for index, year in enumerate(REPORTING_YEARS)),
        f"{' + '.join(f'zeroifnull(y{year})' for year in REPORTING_YEARS)} AS total_crimes",
    )


def offence_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's share of a state's cases and its ratio to the overall share."""
    sum_exprs = build_offence_sums()
    states = load_offence_rows(spark, data_dir).groupBy("state_key").agg(*sum_exprs)
    all_cases = " + ".join(OFFENCES)
    shares = ", ".join(
        f"'{offence}', try_divide({offence}, {all_cases})" for offence in OFFENCES
    )
    overall_shares = states.agg(*sum_exprs).selectExpr(f"map({shares})").scalar()
    return (
        states.withColumn("all_cases", expr(all_cases))
        .unpivot(["state_key", "all_cases"], list(OFFENCES), "offence", "cases")
        .selectExpr(
            "state_key", "offence", "cases", "try_divide(cases, all_cases) AS share"
        )
        .withColumn(
            "relative_share", try_divide("share", overall_shares[col("offence")])
        )
    )


def explain_state_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute each state's year-over-year change to offences and to added or removed districts.

    Also writes the intermediate offence counts per district-year to ``figures_by_offence``.
    """
    counts = figures_by_offence(
        load_keyed_rows(spark, data_dir, REPORTING_YEARS), OFFENCES
    )
    reloaded = write_and_reload(
        counts, join_path(resolve_output_dir(spark, output_dir), "figures_by_offence")
    )
    return change_by_cause(reloaded, [*OFFENCES, "unclassified"])
