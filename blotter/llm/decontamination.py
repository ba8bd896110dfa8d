"""Find documents that quote or paraphrase benchmark items using latent semantic retrieval.

Every corpus passage is compared with every benchmark passage by cosine similarity in a latent
space. The word window around each candidate is then verified against the whole item using the
longest common subsequence (LCS), the longest contiguous match, and coverage of the item's answer.
Most candidates are pruned in bulk before verification because they lack too many of the item's words.

A leak repeated across many documents lowers the IDF of its own words, so they contribute little or
nothing to the cosine similarity. Exact filters therefore add the candidates that the cosine search
misses, and answer words are weighted by an IDF that excludes the windows overlapping an item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.errors import SettingsError
from blotter.llm import arrays
from blotter.llm.anchors import NgramFilter, WeightedOverlapFilter
from blotter.llm.exchange import (
    Batches,
    broadcast_if_small,
    save_result,
    sum_over_tasks,
)
from blotter.llm.latent import (
    HASHED_TERMS,
    PASSAGE_BATCH_BYTES,
    PASSAGE_WORDS,
    SEGMENT_WORDS,
    LatentSpace,
    Passages,
    fit_latent_spaces,
    compute_idf,
    count_segment_frequencies,
    hash_to_term,
)
from blotter.llm.overlap import Item, WordPositionIndex, OverlapBounds
from blotter.llm.sparse import SparseRows
from blotter.llm.words import Words, rebatch_by_size, count_text_bytes, select_texts

COSINE_BATCH_SIZE = 1 << 20
LOOKUP_BATCH_SIZE = 1 << 17
# Weight of a kana or Thai character relative to a word. Eight in a row are just a common phrase.
PHONETIC_CHAR_WEIGHT = 0.5

LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_share": pa.float64(),
        "longest_run": pa.int32(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for selecting candidate passages and classifying their windows as leaks.

    A candidate has at least ``closeness`` times the cosine similarity of a verbatim copy. It is a
    leak if it contains ``copied_share`` of the item's words in order; or ``paraphrased_share`` of
    them and ``answer_share`` of the answer; or ``quoted_words`` of them consecutively. Fewer than
    ``least_words`` in order are treated as coincidence, unless they are the whole item verbatim and
    the item either has at least ``least_characters`` in its words or is the entire document.
    """

    closeness: float = 0.12
    copied_share: float = 0.8
    paraphrased_share: float = 0.4
    answer_share: float = 0.55
    quoted_words: int = 8
    least_words: int = 5
    least_characters: int = 16

    def convicts(
        self,
        length: ArrayLike,
        lcs_share: ArrayLike,
        answer_share: ArrayLike,
        longest_run: ArrayLike,
    ) -> ArrayLike:
        """Return whether an overlap with an item of ``length`` words is a leak.

        The check is monotonic: if an overlap is a leak, so is any larger one.
        """
        is_paraphrase = (lcs_share >= self.paraphrased_share) & (
            answer_share >= self.answer_share
        )
        is_match = (
            is_paraphrase
            | (lcs_share >= self.copied_share)
            | (longest_run >= self.quoted_words)
        )
        return is_match & (lcs_share * length > self.least_words - 0.5)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    rank: int = 120,
    shard_bytes: int = 80 << 10,
    shards_per_pass: int = 16,
) -> DataFrame:
    """Return one row of overlap metrics for each leaking (``doc_id``, ``item_id``) pair.

    The metrics come from a leaking window with the highest ``lcs_share`` in the document.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Answer words match in any
    order and are weighted by IDF; a missing answer defaults to the item's text. Case and punctuation
    are ignored, and scripts without spaces are compared by character. No text is shuffled.

    The benchmark is split into shards of about ``shard_bytes``, each with its own latent space of
    ``rank`` dimensions. A space separates about four passages per dimension, and false positives
    grow quickly beyond that, so increase both settings together. Each pass broadcasts at most
    ``shards_per_pass`` shards, roughly 10 MB each in memory, and scans the corpus three times.

    Null, empty and wordless texts never match on either side, and long texts are not truncated.
    Rows with a null id are dropped, duplicate rows count once, and other columns are ignored.
    An empty corpus or benchmark produces no rows.
    """
    if min(rank, shard_bytes, shards_per_pass) < 1:
        raise SettingsError(
            "the rank, the size of a shard and the shards per pass are at least 1"
        )
    texts = select_texts(docs)
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).dropna(subset=["item_id", "text"])
    total_bytes = count_text_bytes(
        items.select(concat_ws(" ", "text", "answer").alias("text"))
    )
    num_shards = total_bytes // shard_bytes + 1
    items = items.withColumn("shard", pmod(xxhash64("item_id"), lit(num_shards)))

    frequencies = count_segment_frequencies(texts)
    results = []
    for first_shard in range(0, num_shards, shards_per_pass):
        shard_ids = range(first_shard, min(first_shard + shards_per_pass, num_shards))
        pass_items = items.where(col("shard").isin(*shard_ids)).distinct().toArrow()
        pass_items = pass_items.sort_by(
            [(name, "ascending") for name in pass_items.column_names]
        )
        shards = [
            pass_items.filter(pc.equal(pass_items["shard"], shard_id))
            for shard_id in shard_ids
        ]
        grouped_leaks = _search(texts, shards, frequencies, rule, rank).groupBy(
            "doc_id", "item_id"
        )
        best_metrics = F.max(
            struct("lcs_share", "answer_share", "longest_run", "cosine")
        )
        best_matches = grouped_leaks.agg(best_metrics.alias("best")).select(
            "doc_id", "item_id", "best.*"
        )
        results.append(save_result(best_matches.select(*LEAK_SCHEMA.names)))
    return reduce(DataFrame.union, results)


def drop_leaking(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the remaining rows unchanged."""
    leaking_ids = save_result(
        find_leaks(docs, benchmark, rule).select("doc_id").distinct()
    )
    return docs.join(
        broadcast_if_small(leaking_ids),
        docs["doc_id"] == leaking_ids["doc_id"],
        "left_anti",
    )


def _search(
    texts: DataFrame,
    shards: list[pa.Table],
    frequencies: np.ndarray,
    rule: LeakRule,
    rank: int,
) -> DataFrame:
    """Return a ``LEAK_SCHEMA`` row for the best leaking window of each document and item pair."""
    passages = [Passages.of(items["text"].combine_chunks()) for items in shards]
    spaces = fit_latent_spaces(texts, frequencies, passages, rank)
    answer_idf = compute_idf(
        frequencies - _count_overlap_frequencies(texts, shards, frequencies, rule)
    )
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (answer_idf, [*zip(shards, map(vars, spaces))])
    )

    def search_passages(batches: Batches) -> Batches:
        answer_idf, shards = broadcast.value
        searchers = [
            _ShardSearcher(items, LatentSpace(**fields), answer_idf, rule)
            for items, fields in shards
        ]

        def search_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            features = _BatchFeatures(batch)
            vectors = features.passages.unit_vectors(searchers[0].space.idf)
            return chain.from_iterable(
                searcher.leaks(features, vectors) for searcher in searchers
            )

        leaks = chain.from_iterable(
            map(search_batch, rebatch_by_size(batches, PASSAGE_BATCH_BYTES))
        )
        return arrays.to_arrow_batches(leaks, LEAK_SCHEMA)

    return texts.mapInArrow(search_passages, from_arrow_schema(LEAK_SCHEMA))


def _count_overlap_frequencies(
    texts: DataFrame, shards: list[pa.Table], frequencies: np.ndarray, rule: LeakRule
) -> np.ndarray:
    """Count the part of ``frequencies`` contributed by windows that overlap an item in ``shards``.

    A window counts if it has enough of an item's words, in any order, to leak it under uniform weights.
    """
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (compute_idf(frequencies), shards)
    )

    def accumulate_counts(batches: Batches, counts: np.ndarray) -> None:
        idf, shards = broadcast.value
        shard_filters = [
            _CandidateFilter(items, idf, rule, evenly=True) for items in shards
        ]
        for features in map(
            _BatchFeatures, rebatch_by_size(batches, PASSAGE_BATCH_BYTES)
        ):
            coverage_deltas = np.zeros(len(features.passages.hashes) + 1, np.int64)
            for shard_filter in shard_filters:
                rows, items = shard_filter.candidates(features)
                for chunk in shard_filter.portions(items):
                    upper_bounds, starts, ends = shard_filter.stretches(
                        features, rows[chunk], items[chunk]
                    )
                    np.add.at(coverage_deltas, starts[upper_bounds > 0], 1)
                    np.add.at(coverage_deltas, ends[upper_bounds > 0], -1)
            features.passages.count_segments(
                counts, np.cumsum(coverage_deltas[:-1]) > 0
            )

    return sum_over_tasks(texts, accumulate_counts, HASHED_TERMS + 1)


class _BatchFeatures:
    """Features of a document batch, computed once and shared by all shards."""

    def __init__(self, batch: pa.RecordBatch):
        self.doc_ids = batch["doc_id"].to_pylist()
        self.passages = Passages.of(batch["text"])
        self.text_of, self.place_of = self.passages.places()
        self.occurrences = WordPositionIndex(self.passages.hashes)


class _CandidateFilter:
    """Candidate filters and overlap bounds for a shard's items, with no false negatives.

    A passage's window extends past each of its ends by the item's length in words. With ``evenly``
    set, each item's text is used as its answer, and all words have equal weight.
    """

    def __init__(
        self, items: pa.Table, idf: np.ndarray, rule: LeakRule, evenly: bool = False
    ):
        texts, answers = (
            Passages.of(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self._rule, self.items, criteria = rule, [], []
        for item_idx in range(len(items)):
            words, answer = texts.words_of(item_idx), answers.words_of(item_idx)
            answer = words if evenly or not len(answer) else answer
            weights = np.ones(len(answer)) if evenly else idf[hash_to_term(answer)]
            item = Item(words.tolist(), dict(zip(answer.tolist(), weights.tolist())))
            text_terms = [(word, 1 / len(words)) for word in item.words]
            answer_terms = [
                (word, weight / item.answer_total)
                for word, weight in item.answer_weights.items()
            ]
            if item.words and rule.answer_share > 0:
                criteria += [
                    (item_idx, text_terms, rule.copied_share),
                    (item_idx, answer_terms, rule.answer_share),
                ]
            elif item.words:
                criteria.append(
                    (
                        item_idx,
                        text_terms,
                        min(rule.copied_share, rule.paraphrased_share),
                    )
                )
            self.items.append(item)
        self._bounds = OverlapBounds(self.items)
        tokens = Words.in_any_script(items["text"].combine_chunks())
        self._distinctive = tokens.characters() >= rule.least_characters
        self._worths = 1 - (1 - PHONETIC_CHAR_WEIGHT) * tokens.sounds() / np.maximum(
            tokens.counts, 1
        )
        ngram_sizes = np.minimum(self._bounds.lengths, rule.quoted_words)
        self._filters = (
            NgramFilter([item.words for item in self.items], ngram_sizes),
            WeightedOverlapFilter(
                criteria, PASSAGE_WORDS + 2 * self._bounds.lengths, idf
            ),
        )

    def candidates(self, features: _BatchFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and item indices whose windows contain an anchor, sorted by passage."""
        word_offsets = features.passages.word_offsets
        passage_offsets = features.passages.passage_offsets
        pairs = [np.zeros(0, np.int64)]
        for items, positions in chain(
            *(filter_.anchors(features.passages.hashes) for filter_ in self._filters)
        ):
            anchors = np.sort(items << 32 | positions)
            items = anchors >> 32
            positions = anchors & 0xFFFFFFFF
            doc_indices = np.searchsorted(word_offsets, positions, "right") - 1
            positions -= word_offsets[doc_indices]
            first_rows = passage_offsets[doc_indices]
            lengths = self._bounds.lengths[items]
            starts = first_rows + np.maximum(
                (positions - lengths - PASSAGE_WORDS) // SEGMENT_WORDS + 1, 0
            )
            ends = np.minimum(
                first_rows + (positions + lengths) // SEGMENT_WORDS + 1,
                passage_offsets[doc_indices + 1],
            )
            # Consecutive anchors share most of their passages, so trim the overlapping ranges.
            starts[1:] = np.maximum(starts[1:], ends[:-1] * (items[1:] == items[:-1]))
            pairs.append(
                arrays.concat_ranges(starts, ends - starts) << 32
                | items.repeat(ends - starts)
            )
        pairs = np.unique(np.concatenate(pairs))
        return pairs >> 32, pairs & 0xFFFFFFFF

    def portions(self, items: np.ndarray) -> Iterable[slice]:
        """Split the candidates into slices small enough to pass to ``stretches``."""
        return arrays.portions(self._bounds.lookups[items], LOOKUP_BATCH_SIZE)

    def stretches(
        self, features: _BatchFeatures, rows: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each window's ``lcs_share`` upper bound (0 if it cannot leak), start and end."""
        doc_indices = features.text_of[rows]
        lengths = self._bounds.lengths[items]
        doc_starts, doc_ends = features.passages.word_offsets.take(
            [doc_indices, doc_indices + 1]
        )
        starts = np.maximum(doc_starts + features.place_of[rows] - lengths, doc_starts)
        ends = np.minimum(
            doc_starts + features.place_of[rows] + PASSAGE_WORDS + lengths, doc_ends
        )
        upper_bounds = self._bounds.at_most(features.occurrences, items, starts, ends)
        return (
            upper_bounds[0] * self.convicts(items, ends - starts, upper_bounds),
            starts,
            ends,
        )

    def convicts(
        self, items: ArrayLike, window_sizes: ArrayLike, overlap: tuple
    ) -> ArrayLike:
        """Return whether each window leaks its item, given overlap metrics or their upper bounds."""
        (*shares, longest_run), lengths, word_weights = (
            overlap,
            self._bounds.lengths[items],
            self._worths[items],
        )
        is_verbatim = (longest_run >= lengths) & (
            self._distinctive[items] | (window_sizes == lengths)
        )
        return is_verbatim | self._rule.convicts(
            lengths * word_weights, *shares, longest_run * word_weights
        )


class _ShardSearcher:
    """Task-local searcher for leaks of the items in one benchmark shard."""

    def __init__(
        self,
        items: pa.Table,
        space: LatentSpace,
        answer_idf: np.ndarray,
        rule: LeakRule,
    ):
        self.space = space
        self._ids = items["item_id"].to_pylist()
        self._screen = _CandidateFilter(items, answer_idf, rule)
        passages = Passages.of(items["text"].combine_chunks())
        self._item_of, starts = passages.places()
        embeddings = space.project(passages.unit_vectors(space.idf))
        norms = np.maximum(np.linalg.norm(embeddings, axis=1), 1e-6)
        self._directions = np.ascontiguousarray(embeddings.T / norms)
        # Lower the threshold for short items, since a verbatim copy fills only part of a passage.
        word_counts = np.minimum(
            np.diff(passages.word_offsets)[self._item_of] - starts, PASSAGE_WORDS
        )
        self._least = (
            rule.closeness * norms * np.sqrt(word_counts / PASSAGE_WORDS)
        ).astype(np.float32)

    def leaks(self, features: _BatchFeatures, vectors: SparseRows) -> Iterator[dict]:
        best_shares = np.zeros((len(features.doc_ids), len(self._ids)))
        best_matches = {}
        for doc_idx, item_idx, start, end, cosine, upper_bound in self._suspects(
            features, vectors, best_shares
        ):
            if upper_bound <= best_shares[doc_idx, item_idx]:
                continue
            overlap = self._screen.items[item_idx].overlap(
                features.passages.hashes[start:end].tolist()
            )
            is_better = overlap[0] > best_shares[doc_idx, item_idx]
            if is_better and self._screen.convicts(item_idx, end - start, overlap):
                best_shares[doc_idx, item_idx] = overlap[0]
                best_matches[doc_idx, item_idx] = (
                    features.doc_ids[doc_idx],
                    self._ids[item_idx],
                    cosine,
                    *overlap,
                )
        return (dict(zip(LEAK_SCHEMA.names, leak)) for leak in best_matches.values())

    def _suspects(
        self, features: _BatchFeatures, vectors: SparseRows, best_shares: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (document, item, start, end, cosine, bound) for candidates that may improve a match.

        A copy of a long item produces a candidate at every passage, so pairs that already have a
        full match are skipped, and each chunk is yielded in descending order of upper bound.
        """
        for rows, items, cosines in self._candidates(
            features, self.space.project(vectors)
        ):
            can_improve = best_shares[features.text_of[rows], items] < 1
            rows = rows[can_improve]
            items = items[can_improve]
            cosines = cosines[can_improve]
            upper_bounds, starts, ends = self._screen.stretches(features, rows, items)
            remaining = np.flatnonzero(upper_bounds)
            remaining = remaining[
                np.lexsort((-cosines[remaining], -upper_bounds[remaining]))
            ]
            columns = (
                features.text_of[rows],
                items,
                starts,
                ends,
                cosines,
                upper_bounds,
            )
            yield from zip(*(column[remaining].tolist() for column in columns))

    def _candidates(
        self, features: _BatchFeatures, embeddings: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (passages, items, cosines) chunks for pairs found by cosine similarity or an anchor."""
        anchored_rows, anchored_items = self._screen.candidates(features)
        block_size = COSINE_BATCH_SIZE // (len(self._least) + 1) + 1
        for start in range(0, len(embeddings), block_size):
            cosines = embeddings[start : start + block_size] @ self._directions
            anchor_slice = slice(
                *np.searchsorted(anchored_rows, [start, start + block_size])
            )
            is_anchored = np.zeros((len(cosines), len(self._ids)), bool)
            is_anchored[
                anchored_rows[anchor_slice] - start, anchored_items[anchor_slice]
            ] = True
            is_candidate = (cosines >= self._least) | is_anchored.take(
                self._item_of, axis=1
            )
            rows, columns = np.unravel_index(
                np.flatnonzero(is_candidate), cosines.shape
            )
            if not len(rows):
                continue
            pair_starts = arrays.run_offsets(rows, self._item_of[columns])[:-1]
            max_cosines = np.maximum.reduceat(cosines[rows, columns], pair_starts)
            rows = start + rows[pair_starts]
            items = self._item_of[columns[pair_starts]]
            for chunk in self._screen.portions(items):
                yield rows[chunk], items[chunk], max_cosines[chunk]
