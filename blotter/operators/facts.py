"""Convert raw district extracts to typed facts and one trusted figure per district and year.

A *fact* is an extract row with a numeric total. Facts retain spelling variants, subtotals and
duplicates so that results can be traced to the source. A *figure* is a district's total for a year
after merging spelling variants by key and removing subtotals and duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from blotter.functions.text import canonical_key, clean_text
from blotter.operators.columns import conform_extract, drop_missing, union_extracts

# Maps headers in the published CSV extracts to standard column names.
HEADER_ALIASES = {
    "STATE/UT": "state",
    "States/UTs": "state",
    "DISTRICT": "district",
    "District": "district",
    "YEAR": "year",
    "Year": "year",
    "TOTAL IPC CRIMES": "total_ipc_crimes",
    "Total Cognizable IPC crimes": "total_ipc_crimes",
    "Other IPC crimes": "other_ipc_crimes",
}

# The equivalent mapping for the Parquet tables.
TABLE_ALIASES = {
    "state_ut": "state",
    "states_uts": "state",
    "area_name": "state",
    "total_cognizable_ipc_crimes": "total_ipc_crimes",
}

ALIASES = {**HEADER_ALIASES, **TABLE_ALIASES}
FACT_TYPES = {
    "state": "string",
    "district": "string",
    "year": "int",
    "total_ipc_crimes": "double",
}
FACT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FACT_TYPES.items())

DISTRICT = ("state_key", "district_key")
DISTRICT_YEAR_KEYS = (*DISTRICT, "year")

# SQL predicates on keyed rows. A district named TOTAL is a state subtotal; a state with a name like
# TOTAL (NATIONWIDE) is a grand total over several states.
IS_SUBTOTAL = "(district_key <=> 'TOTAL')"
IS_DISTRICT = "(state_key IS NOT NULL AND district_key <> 'TOTAL')"
IS_GRAND_TOTAL = "startswith(state_key, 'TOTAL (')"

# SQL expression for a row's total if it is a valid district figure, otherwise null.
USABLE_TOTAL = (
    f"CASE WHEN {IS_DISTRICT} AND total_ipc_crimes >= 0 THEN total_ipc_crimes END"
)


def standardize_extracts(
    extracts: Iterable[DataFrame],
    aliases: Mapping[str, str] = ALIASES,
    types: Mapping[str, str] = FACT_TYPES,
) -> DataFrame:
    """Conform extracts to one schema and union them. Invalid years and totals become null."""
    return union_extracts(
        conform_extract(extract, aliases, types) for extract in extracts
    )


def with_clean_names(df: DataFrame) -> DataFrame:
    """Trim ``state`` and ``district``, converting empty strings to null."""
    return df.withColumns({name: clean_text(name) for name in ("state", "district")})


def with_keys(df: DataFrame) -> DataFrame:
    """Add ``state_key`` and ``district_key``."""
    return df.withColumns(
        {f"{name}_key": canonical_key(name) for name in ("state", "district")}
    )


def merge_extracts(
    extracts: Iterable[DataFrame],
    aliases: Mapping[str, str] = ALIASES,
    types: Mapping[str, str] = FACT_TYPES,
) -> DataFrame:
    """Combine extracts with different headers into one fact table. ``types`` may add columns."""
    return drop_missing(
        with_clean_names(standardize_extracts(extracts, aliases, types)),
        "total_ipc_crimes",
    )
