"""Stage 1: merge extracts with differing schemas into one typed fact table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.facts import merge_extracts
from blotter.operators.metrics import logged_counts
from blotter.plans.inputs import read_extracts
from blotter.plans.stages.outputs import FACTS, read_output
from blotter.sources.files import write_csv
from blotter.sources.storage import join_path, resolve_output_dir


def prepare(extracts: Iterable[DataFrame], output_dir: str) -> None:
    """Overwrite the CSV fact table with the merged extracts and log the row count."""
    with logged_counts(merge_extracts(extracts), "cleaned facts") as facts:
        write_csv(facts, join_path(output_dir, FACTS))


def prepare_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the district extracts into one typed fact table and write it as CSV.

    A row is kept if its total is a finite decimal. Names are trimmed; empty names and non-integer
    years become null. Subtotals, duplicates and out-of-range years are retained for downstream
    quality checks.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    prepare(read_extracts(spark, data_dir), output_dir)
    return read_output(spark, output_dir, FACTS)
