"""CSV, Parquet and text I/O for intermediate stage results and published outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.sources.storage import Folder, resolve_output_dir

# CSV with a header row and embedded quotes doubled, per RFC 4180. There is no other escape character.
CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Spark writes this marker once all part files in a directory are complete. Some clusters disable
# it, so the writers enable it explicitly.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

# A multiline CSV file is not splittable and is read by a single task, so cap its size.
ROWS_PER_CSV_FILE = 2_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_value: str | None = None,
    infer_schema: bool = True,
    line_breaks: bool = False,
) -> DataFrame:
    """Read a CSV file with a header row, or a directory of files that share the same header.

    Without a ``schema``, types are inferred at the cost of an extra pass over the data, or all
    columns are strings if ``infer_schema`` is false. ``null_value`` is a token, such as ``NULL``,
    to read as null. Set ``line_breaks`` to read the output of ``write_csv``, whose quoted fields
    may span multiple lines.

    Spark matches columns across files by position, so a mismatched header raises an error here.
    Read files with different headers separately and union them by name.
    """
    reader = spark.read.options(**CSV_DIALECT, enforceSchema=False)
    if line_breaks:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(
        path, schema=schema, inferSchema=infer_schema, nullValue=null_value
    )


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV columns as strings, preserving the header names exactly.

    Spark adds numeric suffixes to headers that differ only in case, such as ``Year`` and ``YEAR``,
    so neither would be found by name. All files in a directory must have the same header.
    """
    reader = spark.read.options(
        **CSV_DIALECT, enforceSchema=Folder(spark, path).is_file()
    )
    raw_df = reader.csv(path)
    headers = reader.csv(path, raw_df.schema, header=False).first()
    return raw_df.toDF(*(header or "" for header in headers)) if headers else raw_df


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory with CSV files that have a header row, preserving strings exactly."""
    df.write.options(
        **CSV_DIALECT, **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=ROWS_PER_CSV_FILE
    ).csv(
        path,
        mode="overwrite",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a directory with Parquet files, optionally partitioned by the given columns."""
    df.write.options(**SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static").parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory with ``df`` and read it back."""
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


def write_temp_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table under the checkpoint directory and read it back.

    A checkpoint keeps Spark's size estimate, whereas a table has an actual size. Use this for an
    intermediate result whose size should determine whether a join broadcasts it.
    """
    return write_and_reload(df, resolve_output_dir(df.sparkSession))


def write_text_file(lines: DataFrame, path: str) -> None:
    """Overwrite one text file with a short report given as ``(section, position, line)`` rows."""
    staging_dir = Folder(lines.sparkSession, resolve_output_dir(lines.sparkSession))
    sorted_lines = lines.repartition(1).sortWithinPartitions("section", "position")
    sorted_lines.select("line").write.text(staging_dir.path, compression="none")
    (part_file,) = (name for name in staging_dir.names() if name.startswith("part-"))
    staging_dir.copy_file(part_file, path)


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List each data file's ``path``, ``uri``, ``length`` and ``modificationTime`` without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(list(paths))
    return files.selectExpr(
        "path", "_metadata.file_path AS uri", "length", "modificationTime"
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains the ``_SUCCESS`` marker of a completed write."""
    return Folder(spark, path).exists(SUCCESS_MARKER)
