"""Remove near-duplicate lines from a corpus using an exact similarity join.

Each line is treated as a set of words. Identical sets are deduplicated to their first occurrence,
and the distinct sets are joined using ``prefix_filter``. One earlier match is enough to remove a
line, so the join runs in two passes. The first verifies only each line's best candidate, which
resolves a cluster of near duplicates in linear time. The second verifies all candidates of the
unresolved lines. A long line can have many candidates, so they are prefiltered using bitmaps that
scale with the line, at about 2% of the byte size of its words.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    collect_list,
    collect_set,
    size,
    struct,
)

from blotter.llm import arrays
from blotter.llm.exchange import (
    Batches,
    SaveFn,
    broadcast_if_small,
    save_result,
    sum_over_tasks,
    workspace,
)
from blotter.llm.prefix_filter import (
    EARLIER_LINE_KEYS,
    LINE_KEYS,
    PrefixIndex,
    build_set_summaries,
    clamp_table_size,
)
from blotter.llm.rewriting import rewrite_texts
from blotter.llm.thresholds import threshold_to_fraction
from blotter.llm.words import Words, rebatch_by_size, count_text_bytes, select_texts

# A token is a word hash with its log-scale frequency bucket (two per doubling) in the top bits.
FREQUENCY_BITS = 6
TEXT_BYTES_PER_COUNTER = 1024

WORD_SET_SCHEMA = (
    "doc_id long, line int, size long, bitmap array<long>, words array<long>"
)


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove every line that is a near duplicate of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. Words are split on
    ASCII whitespace, ASCII-lowercased, and compared by hash. A line is removed if its word set has
    a Jaccard similarity of at least ``threshold`` with any earlier input line, even one that is in
    the same document or is itself removed. Blank lines are kept.

    ``text`` is replaced with the retained lines. ``n_lines`` and ``n_removed``, which count
    non-blank lines, are added or replaced. Other columns pass through. Null texts stay null, and
    texts and lines are never truncated. Rows with a null id are dropped. Rows sharing an id are
    treated as one document: all are returned, and each keeps the lines at the same positions.
    """
    min_similarity = threshold_to_fraction(threshold)
    texts = select_texts(docs)
    with workspace(docs.sparkSession) as save:
        distinct_lines = save(
            _deduplicate_lines(texts, _estimate_word_frequencies(texts), min_similarity)
        )
        index = PrefixIndex(distinct_lines, min_similarity)

        best_candidates = save(index.likeliest_candidates())
        pairs = best_candidates.dropna()
        matched = save(
            _verify_pairs(
                pairs, _build_candidate_sets(pairs, texts, save), min_similarity
            )
        )
        unresolved = save(
            best_candidates.select(*LINE_KEYS).join(matched, LINE_KEYS, "left_anti")
        )
        if not unresolved.isEmpty():
            pairs = save(index.all_candidates(unresolved))
            word_sets = _build_candidate_sets(pairs, texts, save)
            matched = matched.union(
                _verify_pairs(
                    _filter_by_bitmap(pairs, word_sets, min_similarity),
                    word_sets,
                    min_similarity,
                )
            )

        unmatched = distinct_lines.select(*LINE_KEYS).join(
            matched, LINE_KEYS, "left_anti"
        )
        retained_lines = save_result(
            unmatched.groupBy("doc_id").agg(collect_list("line").alias("lines"))
        )
    return rewrite_texts(
        docs,
        retained_lines,
        _drop_listed_lines,
        "text string, n_lines long, n_removed long",
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of lines and per-text offsets into it."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    return line_lists.flatten(), arrays.lengths_to_offsets(
        line_lists.value_lengths().to_numpy()
    )


def _locate_listed_lines(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and line number of each in-range entry of the ``lines`` column."""
    line_numbers, list_offsets = arrays.from_lists(batch["lines"])
    rows = arrays.offsets_to_row_indices(list_offsets)
    in_bounds = line_numbers < np.diff(offsets)[rows]
    return rows[in_bounds], line_numbers[in_bounds]


def _words(texts: pa.Array) -> Words:
    return Words.between_spaces(pc.ascii_lower(texts))


def _estimate_word_frequencies(texts: DataFrame) -> np.ndarray:
    """Estimate the frequency bucket of every corpus word using a bounded-size hash table.

    Hash collisions inflate frequencies. This costs time but never loses a match, because the
    filters are valid for any token ordering that is consistent across lines.
    """
    table_size = clamp_table_size(count_text_bytes(texts) // TEXT_BYTES_PER_COUNTER)

    def accumulate_counts(batches: Batches, counts: np.ndarray) -> None:
        for batch in rebatch_by_size(batches):
            np.add.at(
                counts,
                arrays.hash_to_slot(_words(batch["text"]).hashes(), table_size),
                1,
            )

    counts = sum_over_tasks(texts.select("text"), accumulate_counts, table_size)
    return np.minimum(2 * np.log2(counts + 1), (1 << FREQUENCY_BITS) - 1).astype(
        np.uint8
    )


def _deduplicate_lines(
    texts: DataFrame, frequencies: np.ndarray, threshold: Fraction
) -> DataFrame:
    """Return the first line for each distinct word set, with its ``size`` and ``summary``."""
    broadcast = texts.sparkSession.sparkContext.broadcast(frequencies)

    def build_line_summaries(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            lines, line_offsets = _split_lines(batch["text"])
            words = _words(lines)
            hashes = words.hashes()
            frequency_buckets = broadcast.value[
                arrays.hash_to_slot(hashes, len(broadcast.value))
            ].astype(np.uint64)
            raw_tokens = (
                frequency_buckets << 64 - FREQUENCY_BITS | hashes >> FREQUENCY_BITS
            )
            tokens, offsets = arrays.sort_unique_per_row(raw_tokens, words.offsets)
            columns = {
                "doc_id": batch["doc_id"].take(
                    arrays.offsets_to_row_indices(line_offsets)
                ),
                "line": arrays.concat_ranges(0, np.diff(line_offsets)).astype(np.int32),
                "size": np.diff(offsets).astype(np.int32),
                "digest": arrays.reduce_rows(arrays.mix_hash(tokens), offsets).view(
                    np.int64
                ),
                "summary": build_set_summaries(tokens, offsets, threshold),
            }
            yield pa.record_batch(columns).filter(columns["size"] > 0)

    schema = "doc_id long, line int, size int, digest long, summary binary"
    by_word_set = texts.mapInArrow(build_line_summaries, schema).groupBy(
        "digest", "size", "summary"
    )
    first_occurrences = by_word_set.agg(F.min(struct(*LINE_KEYS)).alias("first"))
    return first_occurrences.select("first.*", "size", "summary")


def _build_candidate_sets(
    pairs: DataFrame, texts: DataFrame, save: SaveFn
) -> DataFrame:
    """Build a ``WORD_SET_SCHEMA`` row for every line in a candidate pair."""
    candidate_lines = pairs.select(*LINE_KEYS).union(pairs.select(*EARLIER_LINE_KEYS))
    lines_by_doc = save(
        candidate_lines.groupBy("doc_id").agg(collect_set("line").alias("lines"))
    )
    return save(
        texts.join(broadcast_if_small(lines_by_doc), "doc_id").mapInArrow(
            _build_word_sets, WORD_SET_SCHEMA
        )
    )


def _join_pair_sets(pairs: DataFrame, word_sets: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` of both lines to each pair, prefixing the earlier's with ``earlier_``."""
    later = word_sets.select(*LINE_KEYS, *columns)
    earlier = later.toDF(*(f"earlier_{name}" for name in later.columns))
    return pairs.join(earlier, EARLIER_LINE_KEYS).join(later, LINE_KEYS)


def _filter_by_bitmap(
    pairs: DataFrame, word_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Prune pairs whose bitmap Hamming distance or size difference rules out a match.

    The wider bitmap of each pair is XOR-folded to the width of the narrower one.
    """
    width = "least(size(bitmap), size(earlier_bitmap))"
    xor_expr = " ^ ".join(
        f"aggregate(sequence(i, size({name}) - 1, {width}), 0L, (bits, j) -> bits ^ {name}[j])"
        for name in ("bitmap", "earlier_bitmap")
    )
    hamming_distance = (
        f"aggregate(sequence(0, {width} - 1), 0L, (n, i) -> n + bit_count({xor_expr}))"
    )
    min_distance = f"greatest({hamming_distance}, abs(size - earlier_size))"
    max_ratio = (1 - threshold) / (1 + threshold)
    may_match = f"{min_distance} * {max_ratio.denominator} <= (size + earlier_size) * {max_ratio.numerator}"
    return (
        _join_pair_sets(pairs, word_sets, "size", "bitmap")
        .filter(may_match)
        .select(*pairs.columns)
    )


def _verify_pairs(
    pairs: DataFrame, word_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the later line of each candidate pair that meets the Jaccard threshold."""
    overlap = size(array_intersect("words", "earlier_words")).cast("long")
    total_size = size("words").cast("long") + size("earlier_words")
    min_ratio = threshold / (1 + threshold)
    is_similar = overlap * min_ratio.denominator >= total_size * min_ratio.numerator
    return (
        _join_pair_sets(pairs, word_sets, "words").filter(is_similar).select(*LINE_KEYS)
    )


def _build_word_sets(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches):
        lines, line_offsets = _split_lines(batch["text"])
        rows, line_numbers = _locate_listed_lines(batch, line_offsets)
        words = _words(lines.take(line_offsets[rows] + line_numbers))
        hashes, offsets = arrays.sort_unique_per_row(
            words.hashes().view(np.int64), words.offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "line": line_numbers,
                "size": np.diff(offsets),
                "bitmap": _build_parity_bitmaps(hashes, offsets),
                "words": arrays.to_lists(hashes, offsets),
            }
        )


def _build_parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a bitmap of 2**n longs per set, sized at 1-2 bits per word. Each word flips one bit."""
    sizes = np.diff(offsets)
    widths = np.int64(1) << np.frexp(sizes // 64)[1]
    bitmap_offsets = arrays.lengths_to_offsets(widths)
    slots = bitmap_offsets[:-1].repeat(sizes) + (hashes >> 6) % widths.repeat(sizes)
    bitmaps = np.zeros(bitmap_offsets[-1], np.int64)
    np.bitwise_xor.at(bitmaps, slots, 1 << (hashes & 63))
    return arrays.to_lists(bitmaps, bitmap_offsets)


def _drop_listed_lines(batch: pa.RecordBatch) -> dict:
    lines, offsets = _split_lines(batch["text"])
    has_words = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    is_removed = has_words.copy()
    rows, line_numbers = _locate_listed_lines(batch, offsets)
    is_removed[offsets[rows] + line_numbers] = False

    retained_indices = np.flatnonzero(~is_removed)
    texts = pc.binary_join(
        arrays.to_lists(
            lines.take(retained_indices), np.searchsorted(retained_indices, offsets)
        ),
        "\n",
    )
    return {
        "text": pc.if_else(batch["text"].is_valid(), texts, None),
        "n_lines": arrays.reduce_rows(has_words.astype(np.int64), offsets),
        "n_removed": arrays.reduce_rows(is_removed.astype(np.int64), offsets),
    }
