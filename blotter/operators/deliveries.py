"""Parse delivered CSV files, each stored as one ``content`` value with its own header.

Files are scanned once, regardless of the number of layouts. The scan splits them into chunks of
lines, which are repartitioned before parsing so that a large file does not create a straggler task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, split, transform, when

from blotter.functions.delimited import (
    LINE_END,
    csv_fields,
    header_line,
    lines_before_header,
    unquoted,
)
from blotter.functions.expressions import prevent_inlining, sql_columns, to_sql_literals
from blotter.functions.parsing import TYPE_WIDENING_ORDER, narrowest_type, parse_number
from blotter.functions.text import clean_text
from blotter.operators.columns import drop_missing
from blotter.operators.facts import (
    FACT_TYPES,
    HEADER_ALIASES,
    standardize_extracts,
    with_clean_names,
)
from blotter.operators.partitioning import repartition_by_hash

CHUNK_LINES = 2000


def parse_header_layouts(files: DataFrame) -> DataFrame:
    """Parse each file's header and add columns describing its layout.

    ``headers`` holds the raw column names and ``names`` the standardised ones. ``kept`` and
    ``missing`` list the fact columns that are present and absent, and ``clash`` flags a duplicate
    fact column. ``refusal`` is the file's rejection reason, or null if it is accepted.
    """
    aliases = f"map({to_sql_literals(text for pair in HEADER_ALIASES.items() for text in pair)})"
    fact_cols = f"array({to_sql_literals(FACT_TYPES)})"
    headers = coalesce(transform(csv_fields("header_line"), unquoted), array())
    return (
        files.withColumn("header_line", header_line("content"))
        .withColumn("headers", prevent_inlining(headers))
        .selectExpr(
            "*",
            f"transform(headers, h -> coalesce(try_element_at({aliases}, h), h)) AS names",
            f"array_intersect({fact_cols}, names) AS kept",
            f"array_except({fact_cols}, names) AS missing",
            f"size(filter(names, name -> array_contains({fact_cols}, name))) > size(kept) AS clash",
            """CASE WHEN clash THEN 'header_clash'
                    WHEN array_contains(missing, 'total_ipc_crimes') THEN 'no_total_column'
               END AS refusal""",
        )
    )


def file_facts(layouts: DataFrame, passthrough_types: Mapping[str, str]) -> DataFrame:
    """Extract facts from ``parse_header_layouts`` output, with the passthrough columns first."""
    return drop_missing(
        extract_facts_and_audit_rows(layouts, passthrough_types), "total_ipc_crimes"
    )


def extract_facts_and_audit_rows(
    layouts: DataFrame, passthrough_types: Mapping[str, str]
) -> DataFrame:
    """Return ``file_facts`` plus one audit row with a null total per file, in a single scan."""
    types = {**passthrough_types, **FACT_TYPES, "is_data": "boolean"}
    df = with_clean_names(
        standardize_extracts([_extract_fact_cells(layouts)], aliases={}, types=types)
    )
    return df.filter("total_ipc_crimes IS NOT NULL OR NOT is_data").drop("is_data")


def find_rejected_lines(layouts: DataFrame) -> DataFrame:
    """Return data lines that yield no fact, with ``line_number`` and the first failure ``reason``."""
    line_error = when(
        clean_text("total_ipc_crimes").isNull(), "missing_total"
    ).otherwise("bad_total")
    lines = _extract_fact_cells(layouts).filter("is_data")
    rejected = lines.filter(parse_number("total_ipc_crimes").isNull())
    reason = coalesce("refusal", line_error).alias("reason")
    return rejected.select("file_id", "line_number", reason, "line")


def infer_column_types(layouts: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, both with and without ``NULL`` tokens."""
    # Include the first line with null cells so that a file with no data still reports its columns.
    cells = (
        _lines(layouts)
        .selectExpr("*", "posexplode(headers) AS (slot, header)")
        .selectExpr("*", "slot + 1 AS position", "get(fields, slot) AS cell")
        .withColumn("cell", unquoted("cell"))
        .withColumn("cell", clean_text("cell"))
        .withColumn("rung", narrowest_type("cell"))
    )
    agg_exprs = sql_columns(
        "max(rung) AS widest",
        "max(rung) FILTER (WHERE cell <> 'NULL') AS widest_but_null",
        "count_if(is_data AND cell IS NULL) AS missing_cells",
    )
    type_order = f"array({to_sql_literals(TYPE_WIDENING_ORDER)})"
    group_keys = ["file_id", "position", "header"]
    return (
        cells.groupBy(*group_keys)
        .agg(*agg_exprs)
        .selectExpr(
            *group_keys,
            f"coalesce(get({type_order}, widest), 'string') AS inferred_type",
            f"coalesce(get({type_order}, widest_but_null), 'string') AS type_ignoring_null",
            "missing_cells",
        )
    )


def _extract_fact_cells(layouts: DataFrame) -> DataFrame:
    """Return ``_lines`` with each fact column as a string, or null if the file was rejected."""
    index_cols = {
        f"{name}_slot": expr(
            f"if(refusal IS NULL, int(array_position(names, '{name}')) - 1, -1)"
        )
        for name in FACT_TYPES
    }
    return (
        _lines(layouts.withColumns(index_cols))
        .withColumns({name: expr(f"get(fields, {name}_slot)") for name in FACT_TYPES})
        .withColumns({name: unquoted(name) for name in FACT_TYPES})
    )


def _lines(files: DataFrame) -> DataFrame:
    """Explode files into data lines with ``line_number`` and ``fields``.

    Each file's first line is also included, with null ``fields``.
    """
    chunk_expr = f"struct(skipped, slice(lines, skipped + 1, {CHUNK_LINES}) AS chunk)"
    chunks = (
        files.withColumn("header_index", lines_before_header("content"))
        .withColumn("lines", split("content", LINE_END))
        .selectExpr(
            "* EXCEPT (content, lines)",
            f"inline(transform(sequence(0, size(lines) - 1, {CHUNK_LINES}), skipped -> {chunk_expr}))",
        )
    )
    return (
        repartition_by_hash(chunks, "file_id", "skipped")
        .selectExpr("* EXCEPT (chunk)", "posexplode(chunk) AS (index, line)")
        .selectExpr("*", "skipped + index + 1 AS line_number")
        .selectExpr("*", "skipped + index > header_index AS is_data")
        .filter(
            expr("line_number = 1") | col("is_data") & clean_text("line").isNotNull()
        )
        .withColumn(
            "fields", prevent_inlining(when(col("is_data"), csv_fields("line")))
        )
    )
