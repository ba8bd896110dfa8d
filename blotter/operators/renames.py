"""Record linkage between districts that stop reporting and districts that start.

A renamed district reappears in the same state, a year or two later, with a similar crime level and
offence mix, and often under a related name. Each feature is scored as the log-likelihood ratio of
a rename versus a chance match (Fellegi and Sunter, 1969).

The more competing candidates (``rivals``) a transition has in its state and year, the likelier a
chance match is. A shared blocking key (``clue``) narrows the candidates to those with that key: a
word of the name, a word prefix of any length (stem), an edit-distance segment, or a grid cell of
level and offence mix. Keys are weighted by rarity, so a rare word is equally strong evidence in
large and small states. Candidate pairs come from a join on the blocking keys. A very frequent key
cannot give any pair positive log odds, so it is pruned before the join without losing matches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    ln,
    log1p,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from blotter.functions.expressions import prevent_inlining, sql_columns
from blotter.functions.statistics import array_median
from blotter.operators.columns import union_extracts
from blotter.operators.edit_distance import MAX_EDITS, with_segments
from blotter.operators.facts import DISTRICT
from blotter.operators.series import YearlySeries
from blotter.sources.files import write_temp_table
from blotter.sources.storage import materialize

# Maximum years between the last report under the old name and the first under the new one.
MAX_GAP = 2

# The level at either end of a series is the median of this many years.
EDGE_YEARS = 3

# Standard deviation of the log-level difference across a rename, and between unrelated districts.
RENAME_LEVEL_STDDEV = 0.22
UNRELATED_LEVEL_STDDEV = 1.3

# Expected drift in a district's offence mix, as the squared distance between square-root shares.
MIX_DRIFT = 0.002

# Log odds that each kind of evidence adds.
SAME_MIX_WEIGHT = 2.0
RELATED_NAME_WEIGHT = 5.0
UNRELATED_NAME_WEIGHT = -1.0
SKIPPED_YEAR_WEIGHT = -1.5
SINGLE_REPORT_WEIGHT = -1.5
# Penalty, relative to a related name, when two words share only a prefix.
STEM_ONLY_WEIGHT = -2.0
# Districts in the same cell have similar figures by construction, so discount that similarity.
SAME_CELL_WEIGHT = -2.0

# Upper bound on the combined level and offence mix scores.
MAX_NUMERIC_SCORE = (
    math.log(UNRELATED_LEVEL_STDDEV / RENAME_LEVEL_STDDEV) + SAME_MIX_WEIGHT
)

# Cell width in log level. At a difference of half this width, the level score is about zero.
CELL_WIDTH = 0.85

# Minimum number of characters in a stem.
STEM_LENGTH = 3

_BLOCKING_KEYS = ["state_key", "year", "kind", "clue"]
_TRANSITION_KEYS = ["state_key", "year", "district_key"]
_SUCCESSOR_KEYS = ["state_key", "year", "successor_key"]


def link_renames(districts: YearlySeries) -> DataFrame:
    """Return one row per rename: ``district_key``, ``successor_key`` and latest ``current_key``.

    Each of ``districts`` needs an ``offences`` array of case counts. A pair is linked if its
    ``log_odds`` are positive and it is the unique best match for both districts.
    """
    scored = _score_pairs(_candidates(_build_transitions(districts))).filter(
        "log_odds > 0"
    )
    # Only small blocks give positive log odds, so these window partitions stay small.
    candidate_counts = [
        count("*").over(Window.partitionBy("state_key", side).orderBy(desc("log_odds")))
        for side in ("district_key", "successor_key")
    ]
    best = scored.withColumn("contenders", greatest(*candidate_counts)).filter(
        "contenders = 1"
    )
    return _resolve_rename_chains(best.drop("contenders"))


def apply_current_names(series: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each district key with its latest name, keeping the original in ``reported_as``."""
    renamed = series.join(
        links.select(*DISTRICT, "current_key"), list(DISTRICT), "left"
    )
    return renamed.selectExpr(
        "state_key",
        "coalesce(current_key, district_key) AS district_key",
        *(name for name in series.columns if name not in DISTRICT),
        "district_key AS reported_as",
    )


def _build_transitions(districts: YearlySeries) -> DataFrame:
    """Return a row for the year a district starts, and for each year its successor could start."""
    first = districts.years[0]
    last = districts.years[-1]
    reported_years = (
        f"filter(sequence({first}, {last}), year -> totals[year - {first}] IS NOT NULL)"
    )
    successor_years = ", ".join(
        f"array_max(years) + {gap}" for gap in range(1, MAX_GAP + 1)
    )
    edge_totals = expr(
        f"slice(array_compact(if(ends, reverse(totals), totals)), 1, {EDGE_YEARS})"
    )
    return materialize(
        districts.folded.filter(f"totals[0] IS NULL OR totals[{last - first}] IS NULL")
        .selectExpr("*", f"{reported_years} AS years")
        .selectExpr("*", f"explode(array(array_min(years), {successor_years})) AS year")
        .filter(f"year > {first} AND year <= {last}")
        .selectExpr("*", "array_max(years) AS last_year", "year > last_year AS ends")
        .withColumns({"reports": size("years"), "level": array_median(edge_totals)})
        .drop("totals", "years")
    )


def _explode_blocking_keys(transitions: DataFrame) -> DataFrame:
    """Return a row per transition and blocking key, including a catch-all per state and year."""
    words = (
        r"array_distinct(regexp_extract_all(district_key, '[\\p{L}\\p{M}\\p{N}]+', 0))"
    )
    # A district that stops reporting also probes the nearest adjacent cell.
    scaled = f"log1p(level) / {CELL_WIDTH}"
    level_bins = f"if(ends, array(floor({scaled} - 0.5), floor({scaled} + 0.5)), array(floor({scaled})))"
    ranked_offences = "sort_array(transform(offences, (n, i) -> struct(-n, i))).i"
    cells = f"transform({level_bins}, cell -> xxhash64(cell, sort_array(slice({ranked_offences}, 1, 3))))"
    words_df = transitions.selectExpr("*", f"explode({words}) AS word")
    stems_df = words_df.selectExpr("*", "explode(sequence(1, length(word))) AS letters")
    blocking_rules = {
        "state": (transitions, "0L"),
        "word": (words_df, "xxhash64(word)"),
        "stem": (
            stems_df.filter(f"letters >= {STEM_LENGTH}"),
            "xxhash64(left(word, letters))",
        ),
        "segment": (with_segments(transitions, "district_key", "ends"), "segment"),
        "cell": (transitions, f"explode({cells})"),
    }
    return union_extracts(
        df.selectExpr(
            *_TRANSITION_KEYS, "ends", f"'{kind}' AS kind", f"{key_sql} AS clue"
        )
        for kind, (df, key_sql) in blocking_rules.items()
    ).distinct()


def _select_candidate_blocks(keys_df: DataFrame) -> DataFrame:
    """Return the blocks that could yield a link, with their ``holders`` and ``rivals`` counts.

    The rarer a stem is across all states and years, the higher its ``stem_odds``.
    """
    side_counts = sql_columns(
        "count_if(ends) AS endings", "count_if(NOT ends) AS starts"
    )
    block_counts = keys_df.groupBy(*_BLOCKING_KEYS).agg(*side_counts)
    blocks = write_temp_table(
        block_counts.selectExpr("*", "greatest(endings, starts) AS holders")
    )
    states = blocks.filter("kind = 'state'")
    frequency = expr("sum(endings + starts) AS uses")
    stems = write_temp_table(
        blocks.filter("kind = 'stem'").groupBy("kind", "clue").agg(frequency)
    )

    cell_score = _score_unrelated_names("holders") + SAME_CELL_WEIGHT
    max_name_score = when(col("kind") == "cell", cell_score).otherwise(
        _score_related_names("holders")
    )
    rarity_score = ln(states.agg(frequency).scalar() / col("uses")) - ln("rivals")
    stem_odds = least(rarity_score, _score_related_names("holders")) + STEM_ONLY_WEIGHT
    return write_temp_table(
        blocks.filter(max_name_score + MAX_NUMERIC_SCORE > 0)
        .join(
            states.selectExpr("state_key", "year", "holders AS rivals"),
            ["state_key", "year"],
        )
        .join(stems, ["kind", "clue"], "left")
        .withColumn("stem_odds", when(col("kind") == "stem", stem_odds))
    )


def _candidates(transitions: DataFrame) -> DataFrame:
    """Return the ``old``/``new`` pairs that could have positive log odds, with match features.

    ``rivals``, ``namesakes`` and ``lookalikes`` are the block sizes of the state and year, the
    rarest shared word or segment, and the shared cell. ``common_words`` is the rarity-weighted
    fraction of shared words, for whichever name has the larger one. ``stem_odds`` is the score of
    the best shared stem.
    """
    keys_df = write_temp_table(_explode_blocking_keys(transitions))
    rarity = expr("if(kind = 'word', 1 / (endings + starts), 0)")
    share = try_divide(
        rarity, F.sum(rarity).over(Window.partitionBy(*_TRANSITION_KEYS))
    )
    weighted = keys_df.join(
        _select_candidate_blocks(keys_df), _BLOCKING_KEYS
    ).withColumn("share", share)
    successors = weighted.filter("NOT ends").selectExpr(
        *_BLOCKING_KEYS, "district_key AS successor_key", "share AS new_share"
    )
    match_features = sql_columns(
        "min(holders) FILTER (WHERE kind IN ('word', 'segment')) AS namesakes",
        "min(holders) FILTER (WHERE kind = 'cell') AS lookalikes",
        "max(stem_odds) AS stem_odds",
        "max(rivals) AS rivals",
        "greatest(sum(share), sum(new_share), 0) AS common_words",
    )
    pairs = (
        weighted.filter("ends")
        .join(successors, _BLOCKING_KEYS)
        .groupBy(*_TRANSITION_KEYS, "successor_key")
    )
    attributes = transitions.selectExpr(
        *_TRANSITION_KEYS, "struct(last_year, reports, level, offences)"
    )
    return (
        pairs.agg(*match_features)
        .join(attributes.toDF(*_TRANSITION_KEYS, "old"), _TRANSITION_KEYS)
        .join(attributes.toDF(*_SUCCESSOR_KEYS, "new"), _SUCCESSOR_KEYS)
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Compute the ``log_odds`` that each candidate pair is a rename."""
    skipped_years = expr("year - old.last_year - 1")
    # A name reported only once is more often a typo of a third district than a real district.
    single_reports = expr("int(old.reports = 1) + int(new.reports = 1)")
    prior = SKIPPED_YEAR_WEIGHT * skipped_years + SINGLE_REPORT_WEIGHT * single_reports
    log_odds = prior + _score_level() + _score_offence_mix() + _score_name_match()
    return pairs.withColumn("log_odds", prevent_inlining(log_odds)).selectExpr(
        *DISTRICT, "old.last_year", "successor_key", "year AS first_year", "log_odds"
    )


def _score_level() -> Column:
    """Score the log-level change as a Gaussian log-likelihood ratio. Small counts are noisier."""
    log_diff = log1p("new.level") - log1p("old.level")
    counting_noise = expr("1 / (old.level + 1) + 1 / (new.level + 1)")
    unrelated_var = lit(UNRELATED_LEVEL_STDDEV**2)
    rename_var = least(RENAME_LEVEL_STDDEV**2 + counting_noise, unrelated_var)
    return (
        ln(unrelated_var / rename_var)
        - log_diff**2 * (1 / rename_var - 1 / unrelated_var)
    ) / 2


def _score_offence_mix() -> Column:
    """Score offence mix similarity, at full weight within twice the expected drift and noise."""
    old_cases, new_cases = (
        _array_sum(col(f"{side}.offences")) for side in ("old", "new")
    )

    def squared_diff(old: Column, new: Column) -> Column:
        return (sqrt(old / old_cases) - sqrt(new / new_cases)) ** 2

    distance = _array_sum(zip_with("old.offences", "new.offences", squared_diff))
    sampling_noise = (size("old.offences") - 1) / 4 * (1 / old_cases + 1 / new_cases)
    penalty = greatest(distance / (MIX_DRIFT + sampling_noise) - 2, lit(0))
    return when(old_cases * new_cases > 0, SAME_MIX_WEIGHT - penalty).otherwise(0)


def _score_name_match() -> Column:
    """Score name similarity, discounted by the number of competing candidates.

    Names match fully if one contains the other or their edit distance is small. Otherwise their
    similarity is their word overlap.
    """
    old = col("district_key")
    new = col("successor_key")
    edit_distance = levenshtein(old, new, MAX_EDITS)
    is_fuzzy_match = edit_distance.between(0, greatest(length(old), length(new)) / 4)
    is_related = old.contains(new) | new.contains(old) | is_fuzzy_match
    similarity = when(is_related, 1).otherwise(col("common_words"))
    base_score = greatest(
        _score_unrelated_names("rivals"),
        _score_unrelated_names("lookalikes") + SAME_CELL_WEIGHT,
    )
    related_score = _score_related_names(least("namesakes", "rivals"))
    return greatest(
        base_score, base_score + similarity * (related_score - base_score), "stem_odds"
    )


def _score_unrelated_names(block_size: Column | str) -> Column:
    return UNRELATED_NAME_WEIGHT - ln(block_size)


def _score_related_names(block_size: Column | str) -> Column:
    """Score related names. A frequent name is penalized as both weak evidence and ambiguous."""
    return RELATED_NAME_WEIGHT - 2 * ln(block_size)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _resolve_rename_chains(links: DataFrame) -> DataFrame:
    """Add the last name in each rename chain by pointer jumping, doubling the hops each time."""
    links = materialize(links.withColumn("current_key", col("successor_key")))
    while True:
        next_links = links.select(*DISTRICT, "current_key").toDF(
            "state_key", "current_key", "later"
        )
        if links.join(next_links, ["state_key", "current_key"]).isEmpty():
            return links
        joined = links.join(next_links, ["state_key", "current_key"], "left")
        updated = joined.withColumn("current_key", coalesce("later", "current_key"))
        links = materialize(updated.select(*links.columns))
