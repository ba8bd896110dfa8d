"""Prefilters for positions where a text may quote an item or contain a fraction of its words.

They return anchors: pairs of an item index and a word position in a batch of texts. There are no
false negatives: every span that meets a filter's condition contains an anchor, regardless of how
frequent its words are.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np

from blotter.llm import arrays
from blotter.llm.latent import HASHED_TERMS, hash_to_term
from blotter.llm.words import sequence_hashes

HIT_BATCH_SIZE = 1 << 18


class NgramFilter:
    """Finds every occurrence of an item's word n-grams, using a per-item n-gram length."""

    def __init__(self, items: Sequence[list[int]], ngram_lengths: np.ndarray):
        words = np.fromiter(chain.from_iterable(items), np.uint64)
        item_lengths = np.array([len(item) for item in items], np.int64)
        self._runs = []
        for length in np.unique(ngram_lengths[ngram_lengths > 0]).tolist():
            counts = np.maximum(item_lengths - length + 1, 0) * (
                ngram_lengths == length
            )
            starts = arrays.concat_ranges(
                arrays.lengths_to_offsets(item_lengths)[:-1], counts
            )
            ngrams = sequence_hashes(words, starts, length)
            self._runs.append(
                (
                    length,
                    ngrams,
                    _HashIndex(ngrams),
                    np.arange(len(items)).repeat(counts),
                )
            )

    def anchors(self, hashes: np.ndarray) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of item indices and start positions for the matching n-grams."""
        for length, item_ngrams, index, item_ids in self._runs:
            text_ngrams = sequence_hashes(
                hashes, np.arange(len(hashes) - length + 1), length
            )
            positions, starts, counts = index.find(text_ngrams)
            entries = index.entries(starts, counts)
            positions = positions.repeat(counts)
            is_match = item_ngrams[entries] == text_ngrams[positions]
            yield item_ids[entries[is_match]], positions[is_match]


class WeightedOverlapFilter:
    """Finds candidate spans where the total weight of matching words may reach a threshold.

    A query consists of an item index, word weights and a threshold. Its most frequent words are
    assumed to always match, up to half of the threshold, so only the rarer words need a lookup.
    """

    def __init__(
        self,
        queries: Sequence[tuple[int, list[tuple[int, float]], float]],
        window_sizes: np.ndarray,
        idf: np.ndarray,
    ):
        entries, self._needs = [], np.zeros(len(queries))
        for query_id, (_, word_weights, threshold) in enumerate(queries):
            word_idf = idf[
                hash_to_term(np.array([word for word, _ in word_weights], np.uint64))
            ]
            word_weights = [
                word_weights[i] for i in np.argsort(word_idf, kind="stable")
            ]
            n_frequent = np.searchsorted(
                np.cumsum([weight for _, weight in word_weights]), threshold / 2
            )
            # The tolerance covers floating-point error in long cumulative sums.
            self._needs[query_id] = (
                threshold
                - sum(weight for _, weight in word_weights[:n_frequent])
                - 1e-6
            )
            entries += [
                (word, weight, query_id)
                for word, weight in dict(word_weights[n_frequent:]).items()
            ]
        table = np.array(
            entries, [("word", np.uint64), ("share", float), ("demand", np.int64)]
        )
        self._index = _HashIndex(table["word"])
        self._shares = table["share"].copy()
        self._demands = table["demand"].copy()
        self._items = np.array([item_id for item_id, *_ in queries], np.int64)
        self._widths = window_sizes[self._items]

    def anchors(self, hashes: np.ndarray) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of item indices and start positions of windows that may reach a threshold."""
        hit_positions, starts, counts = self._index.find(hashes)
        max_window = self._widths.max(initial=0)
        for batch in arrays.portions(counts, HIT_BATCH_SIZE):
            batch = slice(
                batch.start,
                np.searchsorted(
                    hit_positions, hit_positions[batch.stop - 1] + max_window
                ),
            )
            entries = self._index.entries(starts[batch], counts[batch])
            order = arrays.stable_order(self._demands[entries])
            entries = entries[order]
            positions = hit_positions[batch].repeat(counts[batch])[order]
            query_ids = self._demands[entries]
            prefix_sums = np.append(0, np.cumsum(self._shares[entries]))
            keys = query_ids << 32 | positions
            window_ends = np.searchsorted(keys, keys + self._widths[query_ids])
            meets_threshold = (
                prefix_sums[window_ends] - prefix_sums[:-1] >= self._needs[query_ids]
            )
            yield self._items[query_ids[meets_threshold]], positions[meets_threshold]


class _HashIndex:
    """An index of hashes, bucketed by hashed term for vectorised lookups."""

    def __init__(self, hashes: np.ndarray):
        terms = hash_to_term(hashes)
        self._order = arrays.stable_order(terms)
        self._offsets = arrays.run_offsets(terms[self._order])
        self._numbers = np.full(
            HASHED_TERMS, -1, np.min_scalar_type(-len(self._offsets))
        )
        self._numbers[np.unique(terms)] = np.arange(len(self._offsets) - 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return positions of hashes that hit a non-empty bucket, with the bucket starts and sizes."""
        bucket_ids = self._numbers.take(hash_to_term(hashes))
        positions = np.flatnonzero(bucket_ids >= 0)
        starts = self._offsets.take(bucket_ids[positions])
        return positions, starts, self._offsets[1:].take(bucket_ids[positions]) - starts

    def entries(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expand the bucket ranges from ``find`` to indices into the original hash array."""
        return self._order[arrays.concat_ranges(starts, counts)]
