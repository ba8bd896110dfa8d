"""Parse CSV text stored in a column.

``from_csv`` requires one schema for all rows. Each incoming file has its own schema, so lines are
split into arrays instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from blotter.functions.expressions import column_function

LINE_END = r"\r?\n"

# Optional byte-order mark and blank lines before the header.
PREAMBLE_PATTERN = r"\A\x{FEFF}?+(?:[\x00-\x20]*\n)?+"
HEADER_PATTERN = (
    PREAMBLE_PATTERN + r"(?=[\x00-\x20]*+[^\x00-\x20])([^\n]*?)(?:\r?\n|\z)"
)

# One field and its trailing comma. Possessive quantifiers prevent stack overflows on long fields.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


@column_function
def header_line(content: Column) -> Column:
    """Return a file's first non-blank line without the byte-order mark, or null if there is none."""
    return nullif(regexp_extract(content, HEADER_PATTERN, 1), lit(""))


@column_function
def lines_before_header(content: Column) -> Column:
    """Count the leading blank lines in a file."""
    return regexp_count(regexp_extract(content, PREAMBLE_PATTERN, 0), lit(r"\n"))


@column_function
def csv_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, preserving quotes."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN))
    return when(line.contains('"'), fields).otherwise(split(line, ","))


@column_function
def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)
