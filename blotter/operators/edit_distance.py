"""Exact similarity joins for names within two edits (Levenshtein, on code points) of each other.

If a name is split into three segments, every match contains one of them unchanged, near the same
position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Names are therefore compared only within
*blocks* that share a segment, which is cheap for names of any length.

Oversized blocks, such as all names starting with ``NORTH``, are not compared pairwise. Instead,
their shared text is stripped and each *remainder* is segmented again. Once the remainders are
short, they are joined on their *variants*, the strings produced by deleting up to two characters
(Bocek, Hunt and Stiller, "FastSS", 2007). This generates a few hundred rows per name, but only
pairs names that are nearly equal. No step loses a matching pair.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from blotter.functions.expressions import sql_columns
from blotter.operators.partitioning import repartition_by_hash
from blotter.sources.files import write_temp_table

MAX_EDITS = 2

# A block is oversized if it has more than this many names on both sides of the join.
BLOCK_SIDE = 64

# The number of variants is quadratic in the length, so longer texts are shortened first.
SHORT_LENGTH = 32

# ``crowd`` identifies a text's oversized block and ``rest`` is the remainder to compare within it.
# ``intact`` means only common prefixes and suffixes were stripped, which preserves edit distance.
_ENTRY_COLUMNS = ["text", "is_target", "crowd", "rest", "intact"]


def fuzzy_match_names(
    names: DataFrame, targets: DataFrame, block_side: int = BLOCK_SIDE
) -> DataFrame:
    """Return every ``name`` and ``target`` pair within ``MAX_EDITS``, with its ``distance``.

    Both inputs must have one column of distinct, non-null strings, and are read more than once.
    """
    pairs, oversized_entries = _find_candidates_by_segment(names, targets, block_side)
    if oversized_entries is not None:
        variants = _find_shared_variants(
            oversized_entries, "bool_or(is_target) AND bool_or(NOT is_target)"
        )
        pairs = pairs.unionByName(_join_candidates_on_key(variants, "hash"))
    return _filter_by_edit_distance(pairs).distinct()


def link_similar_names(names: DataFrame, block_side: int = BLOCK_SIDE) -> DataFrame:
    """Return a subset of matching pairs with the same connected components as the full set.

    The edge count is linear in the number of names, even when thousands all match each other,
    provided they differ within a short span. ``names`` must have one column of distinct, non-null
    strings, and is read more than once.
    """
    pairs, oversized_entries = _find_candidates_by_segment(names, names, block_side)
    if oversized_entries is None:
        return _filter_by_edit_distance(pairs.filter("name < target")).drop("distance")
    has_multiple_texts = "min(xxhash64(text)) < max(xxhash64(text))"
    variants = _find_shared_variants(
        oversized_entries.drop("is_target").distinct(), has_multiple_texts
    )
    # Removing an inner segment can produce false positives, so those pairs must be verified.
    spliced = variants.filter("NOT intact").selectExpr(
        "*", "explode(array(true, false)) is_target"
    )
    pairs = pairs.unionByName(_join_candidates_on_key(spliced, "hash").distinct())
    edges = _filter_by_edit_distance(pairs.filter("name < target")).drop("distance")
    return edges.union(_link_by_variant(variants.filter("intact")))


def with_segments(df: DataFrame, text: str, is_target: str) -> DataFrame:
    """Explode each row by ``segment`` key, so that a text shares a key with every matching target.

    The segment has index ``part`` in a text of length ``size``, and spans ``start`` to ``stop``.
    """
    parts = range(MAX_EDITS + 1)
    # Probe every possible target length and segment shift for each name. At least one unchanged
    # segment has at most `part` edits before it and at most `MAX_EDITS - part` after it.
    probe_specs = ", ".join(
        f"struct{part, before, before + after}"
        for part in parts
        for before in range(-part, part + 1)
        for after in range(part - MAX_EDITS, MAX_EDITS - part + 1)
    )
    target_specs = ", ".join(f"struct{part, 0, 0}" for part in parts)
    segment_specs = f"if({is_target}, array({target_specs}), array({probe_specs}))"
    return (
        df.selectExpr("*", f"inline({segment_specs}) AS (part, shift, surplus)")
        .selectExpr(
            "* EXCEPT (shift, surplus)",
            f"length({text}) - surplus AS size",
            f"int(size * part DIV {MAX_EDITS + 1}) + shift AS start",
            f"int(size * (part + 1) DIV {MAX_EDITS + 1}) + shift AS stop",
        )
        .filter(f"size >= 0 AND start >= 0 AND stop <= length({text})")
        .selectExpr(
            "*",
            f"xxhash64(size, part, substr({text}, start + 1, stop - start)) segment",
        )
    )


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    # Spark's levenshtein takes quadratic time. An edit affects at most one chunk of the target, so
    # counting the chunks missing from a long name prunes most pairs first.
    chunk_size = "int(length(target) DIV 8)"
    chunks = (f"substr(target, {i} * {chunk_size} + 1, {chunk_size})" for i in range(8))
    missing_count = " + ".join(f"int(NOT contains(name, {chunk}))" for chunk in chunks)
    can_prune = f"length(target) > {SHORT_LENGTH} AND {missing_count} > {MAX_EDITS}"
    distance = (
        f"if({can_prune}, -1, levenshtein(name, target, {MAX_EDITS})) AS distance"
    )
    return pairs.selectExpr("name", "target", distance).filter("distance >= 0")


def _join_candidates_on_key(entries: DataFrame, join_key: str) -> DataFrame:
    names = entries.filter("NOT is_target").selectExpr(join_key, "text AS name")
    targets = entries.filter("is_target").selectExpr(join_key, "text AS target")
    return names.join(targets, join_key).drop(join_key)


def _find_candidates_by_segment(
    names: DataFrame, targets: DataFrame, block_side: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return candidate pairs from small blocks, and short entries from oversized blocks or None."""
    entries = _union_all(
        texts.toDF("text")
        .selectExpr("text", f"{is_target}", "0L", "text", "true")
        .toDF(*_ENTRY_COLUMNS)
        for texts, is_target in ((names, False), (targets, True))
    )
    agg_exprs = sql_columns(
        "least(count_if(is_target), count_if(NOT is_target)) AS side",
        f"max(size) > {SHORT_LENGTH} AS is_long",
    )
    pair_dfs, short_entry_dfs = [], []
    while True:
        segments = with_segments(entries, "rest", "is_target")
        blocks = segments.withColumn("block", xxhash64("crowd", "segment"))
        block_stats = blocks.groupBy("block").agg(*agg_exprs)
        oversized = write_temp_table(block_stats.filter(f"side > {block_side:d}"))
        is_long_values = {
            is_long for (is_long,) in oversized.select("is_long").distinct().collect()
        }
        small_blocks = (
            blocks.join(oversized, "block", "left_anti") if is_long_values else blocks
        )
        pair_dfs.append(_join_candidates_on_key(small_blocks, "block"))
        if False in is_long_values:
            short_entry_dfs.append(
                blocks.join(oversized.filter("NOT is_long"), "block").select(
                    *_ENTRY_COLUMNS
                )
            )
        if True not in is_long_values:
            return _union_all(pair_dfs), (
                _union_all(short_entry_dfs).distinct() if short_entry_dfs else None
            )
        entries = _strip_shared_text(
            blocks.join(oversized.filter("is_long"), "block", "left_semi")
        )


def _strip_shared_text(blocks: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix, or its shared segment if that is longer.

    The block ID becomes the ``crowd`` of the returned entries.
    """

    def common_prefix_length(text: str) -> str:
        # The common prefix of the lexicographic minimum and maximum is shared by all texts.
        char_arrays = f"split(min({text}), ''), split(max({text}), '')"
        char_matches = (
            f"array_append(zip_with({char_arrays}, (a, b) -> a <=> b), false)"
        )
        return f"int(array_position({char_matches}, false)) - 1"

    affix_lengths = blocks.groupBy("block").agg(
        *sql_columns(
            f"{common_prefix_length('rest')} AS head",
            f"{common_prefix_length('reverse(rest)')} AS tail",
            "min(length(rest)) AS shortest",
        )
    )
    affix_lengths = write_temp_table(
        affix_lengths.selectExpr(
            "block", "head", "least(tail, shortest - head) AS tail"
        )
    )
    should_trim = "head + tail >= stop - start"
    trimmed = "substr(rest, head + 1, length(rest) - head - tail)"
    spliced = "left(rest, start) || substr(rest, stop + 1)"
    entries = blocks.join(affix_lengths, "block").selectExpr(
        "text",
        "is_target",
        "block",
        f"if({should_trim}, {trimmed}, {spliced})",
        f"intact AND {should_trim}",
    )
    return write_temp_table(entries.toDF(*_ENTRY_COLUMNS).distinct())


def _find_shared_variants(entries: DataFrame, condition: str) -> DataFrame:
    """Return the deletion variants of each ``rest`` whose ``hash`` group satisfies ``condition``.

    ``hash`` covers ``crowd`` and ``variant``, and ``condition`` is a SQL aggregate. ``first_gap``
    and ``second_gap`` are the 1-based positions in ``variant`` before which a character was
    deleted, or 0 for no deletion. Nearly all variants are unique, so only hashes are shuffled to
    find the shared ones.
    """

    def delete_char(text: str, position: str) -> str:
        return f"left({text}, {position} - 1) || substr({text}, {position} + 1)"

    variants = (
        repartition_by_hash(entries, "text")
        .selectExpr("*", "explode(sequence(0, length(rest))) AS second_gap")
        .selectExpr("*", f"{delete_char('rest', 'second_gap')} AS shorter")
        .selectExpr(
            "*", "explode(sequence(0, greatest(second_gap - 1, 0))) AS first_gap"
        )
        .selectExpr(
            *entries.drop("rest").columns,
            f"{delete_char('shorter', 'first_gap')} AS variant",
            "xxhash64(crowd, variant) AS hash",
            "first_gap",
            "second_gap - least(first_gap, 1) AS second_gap",
        )
    )
    hashes = (
        variants.groupBy("hash").agg(expr(f"{condition} AS shared")).filter("shared")
    )
    return write_temp_table(
        variants.join(write_temp_table(hashes.select("hash")), "hash", "left_semi")
    )


def _link_by_variant(variants: DataFrame) -> DataFrame:
    """Link each text to one representative of every group of texts that all match it.

    Two texts with a common variant differ by one edit per distinct deletion position (gap), since
    a deletion at the same position in both is a single substitution.
    """
    variant_keys = ["crowd", "variant"]
    gap_keys = [*variant_keys, "first_gap", "second_gap"]
    one_gap = variants.filter("first_gap = 0")
    two_gaps = variants.filter("first_gap > 0")
    hubs = one_gap.groupBy(*variant_keys).agg(
        *sql_columns("min(text) AS hub", "collect_set(second_gap) AS hub_gaps")
    )
    two_gap_hubs = two_gaps.groupBy(*gap_keys).agg(expr("min(text) AS hub"))
    gaps_overlap = "arrays_overlap(hub_gaps, array(0, first_gap, second_gap))"
    return (
        one_gap.join(hubs, variant_keys)
        .select("text", "hub")
        .union(
            two_gaps.join(hubs, variant_keys).filter(gaps_overlap).select("text", "hub")
        )
        .union(two_gaps.join(two_gap_hubs, gap_keys).select("text", "hub"))
        .filter("text <> hub")
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
