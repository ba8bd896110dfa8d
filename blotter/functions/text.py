"""Normalise state and district names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract_all,
    replace,
    substring,
    upper,
    when,
)

from blotter.functions.expressions import column_function

# Regex character classes: control characters plus space, and all Unicode whitespace.
PADDING = r"\x00-\x20"
WHITE_SPACE = r"\p{IsWhite_Space}"


@column_function
def clean_text(text: Column) -> Column:
    """Trim padding, returning null if the result is empty. Preserve case and non-breaking spaces."""
    return when(_has_visible_ascii_ends(text), text).otherwise(_strip(text, PADDING))


@column_function
def canonical_key(name: Column) -> Column:
    """Build a join key from a name by trimming padding and whitespace, then upper-casing.

    Accents and internal spaces are preserved. Returns null if the trimmed name is empty.
    """
    stripped = _strip(_strip(name, PADDING), WHITE_SPACE)
    return upper(when(_has_visible_ascii_ends(name), name).otherwise(stripped))


@column_function
def short_form(key: Column) -> Column:
    """Replace ``&`` with ``AND`` and remove spaces, so that ``A & B`` matches ``A AND B``."""
    return replace(replace(key, lit("&"), lit("AND")), lit(" "))


def _strip(text: Column, char_class: str) -> Column:
    """Trim characters in ``char_class`` from both ends, returning null if the result is empty."""
    pattern = lit(f"(?s)[^{char_class}](?:.*[^{char_class}])?")
    return get(regexp_extract_all(text, pattern, 0), 0)


def _has_visible_ascii_ends(text: Column) -> Column:
    """Check that both ends are visible ASCII. This fast path skips the regex for almost all rows."""
    last_byte = substring(text.cast("binary"), -1, 1)
    return text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
