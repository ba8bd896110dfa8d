"""Export the panel and report for other tools. Each job reloads and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.inputs import load_panel
from blotter.plans.stages.outputs import REPORT_FILE
from blotter.plans.stages.presentation import summary_report
from blotter.sources.files import read_csv, write_csv, read_parquet, write_parquet
from blotter.sources.storage import join_path, resolve_output_dir


def export_panel_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel as CSV with a header row."""
    panel = load_panel(spark, data_dir)
    path = join_path(resolve_output_dir(spark, output_dir), "panel_csv")
    write_csv(panel, path)
    return read_csv(spark, path, panel.schema, line_breaks=True)


def export_panel_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel as Parquet partitioned by year to enable partition pruning."""
    panel = load_panel(spark, data_dir)
    path = join_path(resolve_output_dir(spark, output_dir), "panel_by_year")
    write_parquet(panel.hint("rebalance", "year"), path, partition_by=["year"])
    return read_parquet(spark, path, panel.schema).select(*panel.columns)


def export_report_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the text report and return every line of the file, including headings."""
    output_dir = resolve_output_dir(spark, output_dir)
    summary_report(spark, data_dir, output_dir)
    return spark.read.text(join_path(output_dir, REPORT_FILE)).toDF("line")
