"""Strict numeric parsing. Malformed values become null, regardless of ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, when

from blotter.functions.expressions import column_function

# Spark's cast also accepts "1d", "0x1p3" and "NaN", and incurs exception overhead on every malformed
# value, so text is validated against one of these patterns first.
INTEGER_PATTERN = r"\A[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+\z"
DECIMAL_PATTERN = r"\A[\x00-\x20]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[\x00-\x20]*+\z"

# Column types from narrowest to widest: each accepts every value of the preceding types.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


@column_function
def finite(number: Column) -> Column:
    """Return the number as a double, or null if it is NaN or infinite."""
    # Modulo infinity preserves finite numbers and turns infinite ones into NaN. Unlike a
    # conditional, it evaluates its argument only once.
    return nanvl(number % math.inf, lit(None))


@column_function
def parse_number(text: Column) -> Column:
    """Parse a finite, optionally padded decimal such as ``12``, ``.5`` or ``1.2E+03``."""
    return finite(when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


@column_function
def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign and padding."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


@column_function
def narrowest_type(text: Column) -> Column:
    """Infer the text's narrowest type as an index into ``TYPE_WIDENING_ORDER``. Nulls stay null."""
    type_index = TYPE_WIDENING_ORDER.index
    fallback_type = when(parse_number(text).isNull(), type_index("string")).otherwise(
        type_index("double")
    )
    bigint_value = text.try_cast("bigint")
    integer_type = (
        when(bigint_value.between(-(2**31), 2**31 - 1), type_index("int"))
        .when(bigint_value.isNotNull(), type_index("bigint"))
        .otherwise(fallback_type)
    )
    return when(text.rlike(INTEGER_PATTERN), integer_type).when(
        text.isNotNull(), fallback_type
    )
