"""Streaming ingestion of delivered and redelivered CSV files into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from blotter.operators.columns import drop_missing
from blotter.operators.deliveries import (
    extract_facts_and_audit_rows,
    parse_header_layouts,
)
from blotter.operators.facts import FACT_SCHEMA
from blotter.sources.storage import join_path, resolve_output_dir
from blotter.sources.versioned import VersionedTable
from blotter.streaming.feed import process_available_batches, stream_table

DELIVERY_TYPES = {
    "file_name": "string",
    "file_id": "bigint",
    "received_at": "timestamp_ntz",
}


class DeliveredFacts:
    """Merge-on-read fact table that exposes the latest delivery of each file name.

    Each batch appends its facts plus one *audit row* (a row with a null total) per delivery. A
    newer audit row supersedes all earlier rows for its file name, even if the new file has no
    facts. Superseded rows are filtered on read and removed by compaction, so a batch never
    rewrites the facts of other files.
    """

    def __init__(self, spark: SparkSession, path: str):
        delivery_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in DELIVERY_TYPES.items()
        )
        self._table = VersionedTable(
            spark, path, f"{delivery_schema}, {FACT_SCHEMA}", _drop_superseded_rows
        )

    def apply(self, files_df: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch of deliveries, skipping it if it is already committed."""
        if self._table.awaits(batch_id):
            self._table.append(
                extract_facts_and_audit_rows(
                    parse_header_layouts(files_df), DELIVERY_TYPES
                )
            )

    def read(self) -> DataFrame:
        """Return the current facts with their source file name and ID."""
        current_df = _drop_superseded_rows(self._table.read())
        return drop_missing(current_df, "total_ipc_crimes").drop("received_at")


def _drop_superseded_rows(rows: DataFrame) -> DataFrame:
    audit_df = rows.filter("total_ipc_crimes IS NULL")
    latest_file_id = expr("max(struct(received_at, file_id)).file_id AS file_id")
    latest_files_df = audit_df.groupBy("file_name").agg(latest_file_id)
    return rows.join(latest_files_df, ["file_name", "file_id"], "left_semi")


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest delivered files into the fact table, replacing redelivered files.

    The delivery with the latest ``received_at`` takes precedence, regardless of processing order.
    """
    work_dir = join_path(resolve_output_dir(spark, output_dir), "live_facts")
    facts = DeliveredFacts(spark, join_path(work_dir, "facts"))
    process_available_batches(
        stream_table(spark, data_dir, "extract_files", work_dir), facts.apply, work_dir
    )
    return facts.read()
