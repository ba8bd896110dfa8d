"""Match state keys against the coordinate lookup table, which has one row per ``state_key``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions.expressions import sql_columns
from blotter.functions.text import short_form
from blotter.operators.columns import drop_missing
from blotter.operators.edit_distance import MAX_EDITS, fuzzy_match_names
from blotter.sources.storage import materialize


def attach_coordinates(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str = "state_key",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join ``lat`` and ``lon`` from the lookup table.

    The lookup grows with the data, so there is no broadcast hint: Spark broadcasts it if its
    measured size allows, and falls back to a shuffle join otherwise.
    """
    return df.join(
        lookup.select(join_key, "lat", "lon"),
        join_key,
        "left" if keep_unmatched else "inner",
    )


def find_missing_coordinates(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the rows that have a ``state_key`` with no match in the lookup."""
    return drop_missing(df, "state_key").join(lookup, "state_key", "left_anti")


def suggest_lookup_matches(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Suggest the closest lookup key for each unmatched key.

    ``candidates`` counts the lookup keys within two edits, and ``suggested_key`` is the closest, at
    edit ``distance``. Ties are broken by sort order; ``unrivalled`` flags a unique best match.
    """
    unmatched = find_missing_coordinates(df, lookup).select("state_key").distinct()
    unmatched = materialize(unmatched.withColumn("name", short_form("state_key")))
    target_aggs = sql_columns("min(state_key) AS first_key", "count(*) AS keys")
    targets = materialize(
        lookup.groupBy(short_form("state_key").alias("target")).agg(*target_aggs)
    )
    matches = fuzzy_match_names(
        unmatched.select("name").distinct(), targets.select("target")
    )
    distances = range(MAX_EDITS + 1)
    counts_by_distance = ", ".join(
        f"sum(keys) FILTER (WHERE distance = {d})" for d in distances
    )
    match_aggs = sql_columns(
        "min(struct(distance, first_key)) AS best",
        "sum(keys) AS candidates",
        f"array({counts_by_distance})[min(distance)] AS equally_near",
    )
    best_matches = matches.join(targets, "target").groupBy("name").agg(*match_aggs)
    return unmatched.join(best_matches, "name", "left").selectExpr(
        "state_key",
        "best.first_key AS suggested_key",
        "best.distance",
        "zeroifnull(candidates) AS candidates",
        "equally_near <=> 1 AS unrivalled",
    )
