"""Names and schemas of the stage outputs, and the reader used by downstream stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.errors import StageInputError
from blotter.operators.facts import FACT_SCHEMA
from blotter.sources.files import read_csv, is_write_complete, read_parquet
from blotter.sources.storage import join_path

FACTS = "facts"
PANEL = "panel"
CLUSTERS = "clusters"
FORECAST = "forecast"
MARKERS = "markers"
REPORT = "report"
REPORT_FILE = "report.txt"

SCHEMAS = {
    FACTS: FACT_SCHEMA,
    PANEL: "state string, year int, total_crimes double",
    CLUSTERS: "state string, total_crimes double, scaled_total double, cluster int, centre double,"
    " features array<double>, scaled_features array<double>",
    FORECAST: "year int, prediction double",
    MARKERS: "state string, state_key string, lat double, lon double, total_crimes double,"
    " intensity double, radius double, lightness double, color string, label string",
    REPORT: "section int, position int, line string",
}


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a stage output with its schema. The facts are CSV; all other outputs are Parquet."""
    path = join_path(output_dir, name)
    if not is_write_complete(spark, path):
        raise StageInputError(
            f"{path} is missing or unfinished: run the stage that writes it"
        )
    if name == FACTS:
        return read_csv(spark, path, SCHEMAS[name], line_breaks=True)
    return read_parquet(spark, path, SCHEMAS[name])
