"""Rename, cast, filter and union extracts with different schemas, without shuffling."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from blotter.errors import HeaderCollisionError
from blotter.functions.expressions import as_column, quoted
from blotter.functions.parsing import finite, parse_integer, parse_number

logger = logging.getLogger(__name__)

_STRICT_CASTS = {
    ("string", "double"): parse_number,
    ("string", "int"): parse_integer,
    ("double", "double"): finite,
    ("float", "double"): finite,
}


def normalize_columns(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename columns using ``aliases``. Matching is exact, including case and whitespace."""
    headers = df.columns
    names = [aliases.get(header, header) for header in headers]
    collisions = sorted({name for name in aliases.values() if names.count(name) > 1})
    if collisions:
        raise HeaderCollisionError(
            f"several of the columns {headers} stand for {', '.join(collisions)}"
        )
    return df.toDF(*names)


def select_available(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    names = df.columns
    selected = [name for name in columns if name in names]
    if len({name.lower() for name in names}) < len(names):
        # Spark resolves names case-insensitively, so "State" would make "state" ambiguous.
        df = df.toDF(*(name if name in selected else "_unwanted" for name in names))
    return df.selectExpr(*map(quoted, selected))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns in ``types`` where present. Values that cannot be cast become null."""
    casts = {
        name: cast
        for name, source_type in df.dtypes
        if name in types and (cast := _cast(name, source_type, types[name])) is not None
    }
    return df.withColumns(casts) if casts else df


def _cast(name: str, source_type: str, target_type: str) -> Column | None:
    if (source_type, target_type) in _STRICT_CASTS:
        return _STRICT_CASTS[source_type, target_type](name)
    return None if source_type == target_type else as_column(name).try_cast(target_type)


def project_columns(df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    """Select one column per ``output: input`` entry. An input may feed several outputs."""
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for new, old in outputs.items())
    )


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null."""
    return df.filter(f"{quoted(column)} IS NOT NULL")


def filter_periods(
    df: DataFrame, start: int, end: int, period: str = "year"
) -> DataFrame:
    """Keep rows whose period is between ``start`` and ``end``, inclusive."""
    return df.filter(f"{quoted(period)} >= {start:d} AND {quoted(period)} <= {end:d}")


def union_extracts(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_extract(
    extract: DataFrame, aliases: Mapping[str, str], types: Mapping[str, str]
) -> DataFrame:
    """Rename, select and cast columns to match ``types``, filling missing columns with null.

    Extracts are cast before the union, because in ANSI mode the union of a numeric column with one
    containing non-numeric text fails.
    """
    relevant_aliases = {
        header: name for header, name in aliases.items() if name in types
    }
    identity_aliases = {name: name for name in types}
    selected_df = select_available(
        normalize_columns(extract, identity_aliases | relevant_aliases), types
    )
    typed_df = cast_columns(selected_df, types)
    missing_cols = [name for name in types if name not in selected_df.columns]
    if not missing_cols:
        return typed_df
    logger.warning(
        "none of the columns %s stands for %s", extract.columns, ", ".join(missing_cols)
    )
    null_cols = {name: lit(None).cast(types[name]) for name in missing_cols}
    return select_available(typed_df.withColumns(null_cols), types)
