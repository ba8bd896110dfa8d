"""Candidate pairs of similar lines (Xiao, Wang, Lin and Yu, "Efficient similarity joins", 2008).

With each line's tokens sorted by ascending frequency, four filters prune without false negatives:

- *Prefix*: similar lines share at least one prefix token.
- *Length*: their sizes differ by no more than the threshold allows.
- *Position*: enough tokens remain after the first shared token to reach the threshold.
- *Bitmap*: the Hamming distance between token parity bitmaps is at most the number of differing
  tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from blotter.llm import arrays
from blotter.llm.exchange import (
    PACKED_RECORDS_SCHEMA,
    Batches,
    Buckets,
    broadcast_if_small,
    sum_over_tasks,
)
from blotter.llm.words import rebatch_by_size

LINE_KEYS = ["doc_id", "line"]
EARLIER_LINE_KEYS = ["earlier_doc_id", "earlier_line"]
PAIR_SCHEMA = (
    "doc_id long, line int, earlier_doc_id long, earlier_line int, distance int"
)

BITMAP_WORDS = 2
# A token with more postings than this is split across multiple posting lists.
LIST_LENGTH = 2048
PAIRS_AT_A_TIME = 1 << 17
SUMMARY_BATCH_BYTES = 1 << 22
POSTINGS_PER_COUNTER = 64
TABLE_SIZE_BOUNDS = (1 << 16, 1 << 25)

# ``partial``: the token spans multiple lists. ``asks``: the posting queries for an earlier match.
POSTING_DTYPE = np.dtype(
    [
        ("token", "<u4"),
        ("bitmap", "<u8", BITMAP_WORDS),
        ("doc", "<i8"),
        ("line", "<i4"),
        ("size", "<i4"),
        ("position", "<i4"),
        ("partial", "?"),
        ("asks", "?"),
    ]
)


def clamp_table_size(requested_size: int) -> int:
    """Clamp the size of a hashed counter table to a range that is safe to collect and broadcast."""
    return int(np.clip(requested_size, *TABLE_SIZE_BOUNDS))


def build_set_summaries(
    tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> pa.Array:
    """Encode each sorted token set as the summary the filters need: its bitmap, then its prefix."""
    sizes = np.diff(offsets)
    prefix_lengths = np.minimum(sizes - _min_match_size(sizes, threshold) + 1, sizes)
    summary_offsets = arrays.lengths_to_offsets(BITMAP_WORDS + prefix_lengths)
    packed = np.empty(summary_offsets[-1], np.uint64)
    bits = tokens & 64 * BITMAP_WORDS - 1
    for word in range(BITMAP_WORDS):
        bit_masks = (bits >> 6 == word).astype(np.uint64) << (bits & 63)
        packed[summary_offsets[:-1] + word] = arrays.reduce_rows(
            bit_masks, offsets, np.bitwise_xor
        )
    prefixes = tokens[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
    packed[
        arrays.concat_ranges(summary_offsets[:-1] + BITMAP_WORDS, prefix_lengths)
    ] = prefixes
    return arrays.to_binary(packed, summary_offsets)


class PrefixIndex:
    """Inverted index of prefix tokens.

    Expects a materialized DataFrame with ``doc_id``, ``line``, ``size`` and ``summary``.
    """

    def __init__(self, lines_df: DataFrame, threshold: Fraction):
        self._lines, self._threshold = lines_df, threshold
        self._broadcast = lines_df.sparkSession.sparkContext.broadcast
        prefix_length = col("size") * float(1 - threshold) + 1
        expected_postings = int(lines_df.agg(F.sum(prefix_length)).first()[0] or 0)
        # A posting is three times as large as the records that buckets are sized for.
        self._buckets = Buckets.holding(3 * expected_postings, lines_df.sparkSession)
        self._counters = clamp_table_size(expected_postings // POSTINGS_PER_COUNTER)
        # Many tokens hash to each counter, so subtract the median to remove collision noise.
        counts = self._count_postings(lines_df)
        excess = np.maximum(counts - int(np.median(counts)), 0)
        self._lists = self._broadcast((excess // LIST_LENGTH + 1).astype(np.int32))

    def likeliest_candidates(self) -> DataFrame:
        """Return each line's nearest earlier candidate by bitmap distance in its own posting lists.

        A line with no candidate gets nulls if another list may contain one, and is otherwise omitted.
        """
        list_counts = self._lists
        buckets = self._buckets
        threshold = self._threshold

        def emit_prefix_postings(batches: Batches) -> Batches:
            for batch in rebatch_by_size(batches, SUMMARY_BATCH_BYTES, "summary"):
                yield _route_to_single_list(
                    *_build_postings(batch), list_counts.value, buckets
                )

        def find_closest_candidates(postings: np.ndarray) -> Batches:
            # Pack distance (high 32 bits) and posting index (low 32) so the minimum is the closest.
            no_match = np.iinfo(np.int64).max
            closest = np.full(len(postings), no_match)
            for later, earlier, distances in _generate_candidate_pairs(
                postings, True, True, threshold
            ):
                np.minimum.at(closest, later, distances << 32 | earlier)
            later = np.flatnonzero((closest < no_match) | postings["partial"])
            earlier = np.where(
                closest[later] < no_match, closest[later] & 0xFFFFFFFF, -1
            )
            yield _build_pair_batch(postings, later, earlier, closest[later] >> 32)

        postings_df = self._lines.mapInArrow(
            emit_prefix_postings, PACKED_RECORDS_SCHEMA
        )
        pairs_df = buckets.deliver(
            postings_df, POSTING_DTYPE, find_closest_candidates, PAIR_SCHEMA
        )
        best_df = pairs_df.groupBy(*LINE_KEYS).agg(
            F.min(struct("distance", *EARLIER_LINE_KEYS)).alias("best")
        )
        return best_df.select(*LINE_KEYS, "best.*").drop("distance")

    def all_candidates(self, query_keys_df: DataFrame) -> DataFrame:
        """Return all earlier candidates for the lines in the materialized ``query_keys_df``."""
        list_counts = self._lists
        buckets = self._buckets
        threshold = self._threshold
        queries_df = self._lines.join(broadcast_if_small(query_keys_df), LINE_KEYS)
        token_filter = self._broadcast(self._count_postings(queries_df) > 0)

        def emit_queries(batches: Batches) -> Batches:
            for batch in rebatch_by_size(batches, SUMMARY_BATCH_BYTES, "summary"):
                yield from _replicate_to_all_lists(
                    *_build_postings(batch), list_counts.value, buckets
                )

        def emit_postings(batches: Batches) -> Batches:
            for batch in rebatch_by_size(batches, SUMMARY_BATCH_BYTES, "summary"):
                yield _route_to_single_list(
                    *_build_postings(batch, token_filter.value),
                    list_counts.value,
                    buckets,
                )

        def find_all_candidates(postings: np.ndarray) -> Batches:
            is_query = postings["asks"]
            for masks in ((is_query, ~is_query), (~is_query, is_query)):
                for later, earlier, distances in _generate_candidate_pairs(
                    postings, *masks, threshold
                ):
                    yield _build_pair_batch(postings, later, earlier, distances).filter(
                        is_query[later]
                    )

        postings_df = queries_df.mapInArrow(emit_queries, PACKED_RECORDS_SCHEMA).union(
            self._lines.mapInArrow(emit_postings, PACKED_RECORDS_SCHEMA)
        )
        return (
            buckets.deliver(
                postings_df, POSTING_DTYPE, find_all_candidates, PAIR_SCHEMA
            )
            .drop("distance")
            .distinct()
        )

    def _count_postings(self, lines_df: DataFrame) -> np.ndarray:
        def accumulate_counts(batches: Batches, counts: np.ndarray) -> None:
            for batch in batches:
                np.add.at(
                    counts,
                    arrays.hash_to_slot(_extract_prefix_tokens(batch)[0], len(counts)),
                    1,
                )

        return sum_over_tasks(
            lines_df.select("summary"), accumulate_counts, self._counters
        )


def _min_match_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _extract_prefix_tokens(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, row index and position of each prefix token."""
    packed, offsets = arrays.from_binary(batch["summary"], np.uint64)
    lengths = np.diff(offsets) - BITMAP_WORDS
    rows = np.repeat(np.arange(len(batch)), lengths)
    positions = arrays.concat_ranges(0, lengths)
    return (
        arrays.mix_hash(packed[offsets[rows] + BITMAP_WORDS + positions]),
        rows,
        positions,
    )


def _build_postings(
    batch: pa.RecordBatch, token_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return postings and hashes for prefix tokens, optionally only those set in ``token_filter``."""
    hashes, rows, positions = _extract_prefix_tokens(batch)
    if token_filter is not None:
        mask = token_filter[arrays.hash_to_slot(hashes, len(token_filter))]
        hashes = hashes[mask]
        rows = rows[mask]
        positions = positions[mask]
    packed, offsets = arrays.from_binary(batch["summary"], np.uint64)
    lines = np.zeros(len(batch), POSTING_DTYPE)
    lines["doc"], lines["line"], lines["size"] = (
        batch["doc_id"],
        batch["line"],
        batch["size"],
    )
    lines["bitmap"] = packed[offsets[:-1, None] + np.arange(BITMAP_WORDS)]
    postings = lines.take(rows)
    postings["position"] = positions
    return postings, hashes


def _route_to_single_list(
    postings: np.ndarray, hashes: np.ndarray, list_counts: np.ndarray, buckets: Buckets
) -> pa.RecordBatch:
    """Route each posting to one of its token's posting lists, salted by document and line."""
    counts = list_counts[arrays.hash_to_slot(hashes, len(list_counts))]
    postings["partial"] = counts > 1
    salts = arrays.hash_to_slot(
        arrays.mix_hash((postings["doc"] << 20) + postings["line"]), counts
    )
    return _route_to_lists(postings, hashes, salts, buckets)


def _replicate_to_all_lists(
    postings: np.ndarray, hashes: np.ndarray, list_counts: np.ndarray, buckets: Buckets
) -> Batches:
    """Mark each posting as a query and replicate it to all of its token's posting lists."""
    postings["asks"] = True
    counts = list_counts[arrays.hash_to_slot(hashes, len(list_counts))]
    for chunk in arrays.portions(counts, PAIRS_AT_A_TIME):
        replicas = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        salts = arrays.concat_ranges(0, counts[chunk])
        yield _route_to_lists(postings.take(replicas), hashes[replicas], salts, buckets)


def _route_to_lists(
    postings: np.ndarray, hashes: np.ndarray, salts: np.ndarray, buckets: Buckets
) -> pa.RecordBatch:
    keys = arrays.mix_hash(hashes + salts.view(np.uint64))
    postings["token"] = keys
    return buckets.parcel_up(postings, keys)


def _generate_candidate_pairs(
    postings: np.ndarray,
    larger_mask: np.ndarray | bool,
    smaller_mask: np.ndarray | bool,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (later index, earlier index, bitmap distance) arrays for pairs that pass the filters.

    The masks select which postings are eligible as the larger and the smaller line of a pair.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    sizes = postings["size"].astype(np.int64)
    bitmaps = np.ascontiguousarray(postings["bitmap"].T)
    # Largest match size for which the tokens from this position onward can still meet the threshold.
    max_match_size = (sizes - postings["position"]) * (
        numerator + denominator
    ) // numerator - sizes
    list_keys = postings["token"].astype(np.int64) << 31

    order = np.argsort(list_keys | sizes)
    probes = order[np.broadcast_to(larger_mask, len(order))[order]]
    indexed = order[(smaller_mask & (max_match_size >= sizes))[order]]
    index_keys = (list_keys | sizes)[indexed]
    starts = np.searchsorted(
        index_keys, (list_keys | _min_match_size(sizes, threshold))[probes]
    )
    ends = np.searchsorted(
        index_keys, (list_keys | np.clip(max_match_size, 0, sizes))[probes], "right"
    )
    counts = np.maximum(ends - starts, 0)

    for chunk in arrays.portions(counts, PAIRS_AT_A_TIME):
        x = np.repeat(probes[chunk], counts[chunk])
        y = indexed[arrays.concat_ranges(starts[chunk], counts[chunk])]
        is_eligible = (x != y) & (max_match_size[y] >= sizes[x])
        x, y = x[is_eligible], y[is_eligible]
        distances = sum(
            np.bitwise_count(word[x] ^ word[y]).astype(np.int64) for word in bitmaps
        )
        is_close = distances * (numerator + denominator) <= (sizes[x] + sizes[y]) * (
            denominator - numerator
        )
        x, y, distances = x[is_close], y[is_close], distances[is_close]

        x_is_later = _is_later_line(postings, x, y)
        y_is_later = _is_later_line(postings, y, x)
        is_distinct = x_is_later | y_is_later
        yield np.where(x_is_later, x, y)[is_distinct], np.where(x_is_later, y, x)[
            is_distinct
        ], distances[is_distinct]


def _is_later_line(postings: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    doc_ids, lines = postings["doc"], postings["line"]
    return (doc_ids[x] > doc_ids[y]) | (doc_ids[x] == doc_ids[y]) & (
        lines[x] > lines[y]
    )


def _build_pair_batch(
    postings: np.ndarray, later: np.ndarray, earlier: np.ndarray, distances: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch with ``PAIR_SCHEMA``. A negative ``earlier`` index produces nulls."""
    return pa.record_batch(
        {
            "doc_id": postings["doc"][later],
            "line": postings["line"][later],
            "earlier_doc_id": pa.array(postings["doc"][earlier], mask=earlier < 0),
            "earlier_line": pa.array(postings["line"][earlier], mask=earlier < 0),
            "distance": distances.astype(np.int32),
        }
    )
