"""Stage 3: build the map markers, rankings, statistics and text report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.expressions import sql_columns
from blotter.operators.aggregates import period_totals
from blotter.operators.columns import drop_missing
from blotter.operators.facts import standardize_extracts
from blotter.operators.markers import to_geojson_features, build_marker_table
from blotter.operators.ordering import scan_in_order
from blotter.operators.ranking import preview_rows, rank_entities
from blotter.operators.report import (
    DEFAULT_LABELS,
    ReportLabels,
    build_report_lines,
    add_headings,
)
from blotter.plans.concurrency import run_concurrently
from blotter.plans.inputs import (
    load_coordinates,
    load_panel,
    load_spelling_totals,
    read_extracts,
)
from blotter.plans.stages.analysis import state_year_panel
from blotter.plans.stages.outputs import MARKERS, REPORT, REPORT_FILE
from blotter.sources.files import write_and_reload, write_text_file
from blotter.sources.storage import join_path, resolve_output_dir


def present(panel: DataFrame, lookup: DataFrame, output_dir: str) -> None:
    """Overwrite the marker and report outputs using a stored panel."""
    run_concurrently(
        panel.sparkSession,
        lambda: write_markers(panel, lookup, output_dir),
        lambda: write_report(panel, output_dir),
    )


def write_markers(panel: DataFrame, lookup: DataFrame, output_dir: str) -> DataFrame:
    """Build and write the marker table for a stored panel."""
    return write_and_reload(
        build_marker_table(panel, lookup), join_path(output_dir, MARKERS)
    )


def write_report(
    panel: DataFrame, output_dir: str, labels: ReportLabels = DEFAULT_LABELS
) -> DataFrame:
    """Write the report's data lines for a stored panel, then render the text file from them."""
    lines = write_and_reload(
        build_report_lines(panel, labels), join_path(output_dir, REPORT)
    )
    write_text_file(add_headings(lines, labels), join_path(output_dir, REPORT_FILE))
    return lines


def hotspot_markers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hotspot map's marker table, with one marker per state that has coordinates.

    Higher totals get larger, redder markers. Spelling variants of a state produce separate markers
    at the same coordinates.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    panel = state_year_panel(spark, data_dir, output_dir)
    return write_markers(panel, load_coordinates(spark, data_dir), output_dir)


def hotspot_geojson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hotspot markers as newline-delimited GeoJSON features styled for map rendering."""
    output_dir = resolve_output_dir(spark, output_dir)
    path = join_path(output_dir, "markers_geojson")
    features = to_geojson_features(hotspot_markers(spark, data_dir, output_dir))
    features.write.mode("overwrite").text(path)
    return spark.read.text(path).toDF("feature")


def summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the text report of overall statistics, the top ten states and the yearly totals.

    Returns the report's data lines. Numbers are truncated, not rounded.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    return write_report(state_year_panel(spark, data_dir, output_dir), output_dir)


def preview_panel(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` state-year totals, ordered by state and year with nulls first."""
    return preview_rows(load_panel(spark, data_dir), n, order_by=["state", "year"])


def top_states(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` states by total crimes, breaking ties by name in ascending order."""
    return rank_entities(load_spelling_totals(spark, data_dir), n)


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by total crimes, with the cumulative share of crime at each rank."""
    ranked = scan_in_order(
        load_spelling_totals(spark, data_dir),
        group=[],
        order=["-total_crimes", "state"],
        sums={"states": "1", "crimes": "total_crimes"},
    )
    return ranked.selectExpr(
        "state",
        "running_states AS rank",
        "total_crimes",
        "try_divide(running_crimes, all_crimes) AS running_share",
    )


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the crimes for each year in the data, including rows with a null state."""
    df = drop_missing(standardize_extracts(read_extracts(spark, data_dir)), "year")
    totals = period_totals(df.withColumnRenamed("total_ipc_crimes", "total_crimes"))
    return drop_missing(totals, "total_crimes")


def panel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of panel statistics, with the min and max state totals that scale the map."""
    partial_aggs = sql_columns(
        "count(*) AS years",
        "sum(total_crimes) AS total",
        "max(total_crimes) AS greatest",
        "min(total_crimes) AS least",
    )
    state_stats = load_panel(spark, data_dir).groupBy("state").agg(*partial_aggs)
    return state_stats.selectExpr(
        "zeroifnull(sum(years)) AS panel_rows",
        "sum(total) AS total_crimes",
        "sum(total) / sum(years) AS mean_crimes",
        "max(greatest) AS max_crimes",
        "min(least) AS min_crimes",
        "max(total) FILTER (WHERE state IS NOT NULL) AS max_state_total",
        "min(total) FILTER (WHERE state IS NOT NULL) AS min_state_total",
    )
