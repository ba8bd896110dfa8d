"""Fact extraction and data quality reports for delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.deliveries import (
    infer_column_types,
    extract_facts_and_audit_rows,
    parse_header_layouts,
    find_rejected_lines,
)
from blotter.operators.metrics import logged_counts
from blotter.operators.redeliveries import diff_deliveries
from blotter.plans.concurrency import run_concurrently
from blotter.sources.files import (
    read_csv,
    write_csv,
    write_parquet,
    write_temp_table,
    write_and_reload,
)
from blotter.sources.storage import join_path, resolve_output_dir
from blotter.sources.tables import read_table


def prepare_facts_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each delivered file using its own header and write the typed facts as CSV.

    Files with conflicting headers or no total column are rejected without failing the job. They
    are counted in the log and listed in the ``refused_files`` table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    passthrough_types = {
        "file_id": "bigint",
        "file_name": "string",
        "refusal": "string",
    }
    parsed_df = write_temp_table(
        extract_facts_and_audit_rows(
            _load_header_layouts(spark, data_dir), passthrough_types
        )
    )
    facts_df = parsed_df.filter("total_ipc_crimes IS NOT NULL").drop(
        "file_name", "refusal"
    )
    path = join_path(output_dir, "file_facts")
    run_concurrently(
        spark,
        lambda: write_csv(facts_df, path),
        lambda: _report_rejected_files(parsed_df, output_dir),
    )
    return read_csv(spark, path, facts_df.schema, line_breaks=True)


def quarantine_file_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected data lines for repair, with their source location and rejection reason."""
    path = join_path(resolve_output_dir(spark, output_dir), "quarantine")
    return write_and_reload(
        find_rejected_lines(_load_header_layouts(spark, data_dir)), path
    )


def delivery_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit trail of the values added, removed or changed by each redelivered file."""
    changes_df = diff_deliveries(read_table(spark, data_dir, "extract_files"))
    return write_and_reload(
        changes_df, join_path(resolve_output_dir(spark, output_dir), "delivery_changes")
    )


def normalize_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each file's headers and report missing or duplicate columns."""
    return _load_header_layouts(spark, data_dir).select(
        "file_id", "names", "kept", "missing", "clash"
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, both with and without ``NULL`` tokens."""
    return infer_column_types(_load_header_layouts(spark, data_dir))


def _load_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_header_layouts(read_table(spark, data_dir, "extract_files"))


def _report_rejected_files(parsed_df: DataFrame, output_dir: str) -> None:
    rejected_df = parsed_df.filter("refusal IS NOT NULL").select(
        "file_id", "file_name", "refusal"
    )
    count_exprs = {
        reason: f"count_if(refusal = '{reason}')"
        for reason in ("header_clash", "no_total_column")
    }
    with logged_counts(rejected_df, "refused files", **count_exprs) as observed_df:
        write_parquet(observed_df, join_path(output_dir, "refused_files"))
