"""Helpers to read an input table as a stream and process all available micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.errors import InputChangedError
from blotter.sources.files import list_data_files, read_parquet, write_temp_table
from blotter.sources.storage import Folder, join_path
from blotter.sources.tables import read_table, get_table_path, get_table_schema

# Minimum number of micro-batches for a backlog, and maximum number of files in each.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 4000

# By default Spark skips a file that lands with a timestamp a week older than the newest one.
MAX_FILE_AGE = "36500d"

# A single-file table gets one split per core per batch, with the split size clamped to this range.
MIN_SPLIT_BYTES = 2**19
MAX_SPLIT_BYTES = 2**27

CHECKPOINT = "checkpoint"
# The checkpoint's source log records the files of each batch and their modification times.
SOURCE_LOG_SCHEMA = "path string, timestamp long, batchId long"


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, work_dir: str
) -> DataFrame:
    """Read an input table as a file stream.

    A directory table is read in place, and new files are picked up as they arrive. A single-file
    table is split into staging files under ``work_dir``, and rows added later are appended there.

    Raises ``InputChangedError`` if a staged row was updated or deleted in the source, or if a file
    in a directory table was overwritten after ingestion. Deleting an ingested file is allowed.
    """
    path = get_table_path(data_dir, table_name)
    table = Folder(spark, path)
    num_files, size_bytes = table.usage()
    if table.is_file():
        num_files = MIN_BATCHES * _pieces(spark, size_bytes / MIN_BATCHES)
        path = join_path(work_dir, "inbox")
        new_rows_df = _find_undelivered_rows(
            read_table(spark, data_dir, table_name), path
        )
        if new_rows_df is not None:
            new_rows_df.repartition(num_files).write.parquet(path, mode="append")
    else:
        _check_no_rewritten_files(spark, path, work_dir)
    files_per_batch = min(max(num_files // MIN_BATCHES, 1), MAX_FILES_PER_BATCH)
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(get_table_schema(table_name)).parquet(path)


def process_available_batches(
    stream_df: DataFrame, on_batch: Callable[[DataFrame, int], None], work_dir: str
) -> None:
    """Call ``on_batch`` with each available micro-batch and its ID, blocking until all are done.

    After a restart, Spark replays the uncommitted batch with the same ID. ``on_batch`` stays
    idempotent by committing batch n as version n of its tables and skipping committed versions.
    """
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", join_path(work_dir, CHECKPOINT))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _find_undelivered_rows(source_df: DataFrame, staging_path: str) -> DataFrame | None:
    """Return the source rows not yet staged, preserving duplicates, or None if all are staged."""
    if not Folder(source_df.sparkSession, staging_path).exists():
        return source_df
    staged_df = read_parquet(source_df.sparkSession, staging_path, source_df.schema)
    if not staged_df.exceptAll(source_df).isEmpty():
        raise InputChangedError(
            f"rows that were delivered to {staging_path} have since been changed or removed in the input;"
            " a stream cannot take them back, so run it on a new output folder"
        )
    new_rows_df = write_temp_table(source_df.exceptAll(staged_df))
    return None if new_rows_df.isEmpty() else new_rows_df


def _check_no_rewritten_files(
    spark: SparkSession, source_dir: str, work_dir: str
) -> None:
    """Raise ``InputChangedError`` if a source file was overwritten after ingestion.

    Spark tracks files by name and would silently skip the new content. A file only counts as
    ingested once its batch commits, so a corrupt file that fails the stream can be replaced.
    """
    checkpoint = Folder(spark, join_path(work_dir, CHECKPOINT))
    committed_ids = [
        int(name) for name in checkpoint.names("commits") if name.isdigit()
    ]
    if not committed_ids:
        return
    commits_df = list_data_files(
        spark, join_path(checkpoint.path, "commits")
    ).selectExpr(
        "try_cast(substring_index(path, '/', -1) AS long) AS batch",
        "modificationTime AS ended",
    )
    # Normalize the join key: the two listings differ in the number of slashes after the URI scheme.
    # Old commits are purged, so use the earliest retained commit as an upper bound on their time.
    path_key_expr = "regexp_replace({}, '^[^/]*/+', '') AS place".format
    source_log_df = spark.read.json(
        join_path(checkpoint.path, "sources", "0"), SOURCE_LOG_SCHEMA
    ).selectExpr(
        path_key_expr("path"),
        "timestamp",
        f"greatest(batchId, {min(committed_ids)}) AS batch",
    )
    current_files_df = list_data_files(spark, source_dir).selectExpr(
        path_key_expr("uri"), "path", "modificationTime"
    )
    ingested_df = current_files_df.join(source_log_df, "place").join(
        commits_df, "batch"
    )
    modified_df = ingested_df.filter(
        "modificationTime > ended AND unix_millis(modificationTime) <> timestamp"
    )
    if rewritten_file := modified_df.first():
        raise InputChangedError(
            f"{rewritten_file.path} was written again after the stream had taken it in;"
            " deliver new rows under a new name, or run the stream on a new output folder"
        )


def _pieces(spark: SparkSession, size_bytes: float) -> int:
    bytes_per_core = size_bytes / spark.sparkContext.defaultParallelism
    return math.ceil(
        size_bytes / min(max(bytes_per_core, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
    )
