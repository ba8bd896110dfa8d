"""Overlap between benchmark items and text spans: exact metrics and vectorized upper bounds."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain

import numpy as np

from blotter.llm import arrays

# Each index entry packs the upper 32 bits of a word's hash with its position in the lower 32 bits.
WORD_HASH_MASK = np.uint64(0xFFFFFFFF00000000)


class Item:
    """A tokenized benchmark item, preprocessed for comparison against many text spans."""

    def __init__(self, words: list[int], answer_weights: dict[int, float]):
        self.words = words
        self.answer_weights = answer_weights
        self.answer_total = sum(answer_weights.values()) or 1
        self._places = defaultdict(int)
        for position, word in enumerate(words):
            self._places[word] |= 1 << position

    def overlap(self, words: list[int]) -> tuple[float, float, int]:
        """Return the LCS ratio, weighted answer coverage and longest matching run for ``words``.

        The LCS ratio is the longest common subsequence length divided by the item length, computed
        with a bit-parallel algorithm (Hyyro, 2004). The run counts consecutive matching words.
        """
        match_masks = [self._places.get(word, 0) for word in words]
        unmatched = full_mask = (1 << len(self.words)) - 1
        for mask in filter(None, match_masks):
            matched = unmatched & mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        lcs_ratio = (len(self.words) - unmatched.bit_count()) / len(self.words)

        matched_weight = sum(
            map(self.answer_weights.get, self.answer_weights.keys() & words)
        )
        return lcs_ratio, matched_weight / self.answer_total, _longest_run(match_masks)


class WordPositionIndex:
    """Positional index of the words in a batch of texts."""

    def __init__(self, hashes: np.ndarray):
        entries = hashes & WORD_HASH_MASK | np.arange(len(hashes), dtype=np.uint64)
        self._sorted = np.sort(np.append(entries, ~np.uint64(0)))

    def between(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Test whether each word occurs in ``[start, end)``.

        False positives are possible, but false negatives are not.
        """
        hash_prefixes = words & WORD_HASH_MASK
        next_indexes = np.searchsorted(
            self._sorted, hash_prefixes | starts.astype(np.uint64)
        )
        return self._sorted.take(next_indexes) < hash_prefixes | ends.astype(np.uint64)


class OverlapBounds:
    """Upper bounds on ``Item.overlap``, based only on which item words are present in a span."""

    def __init__(self, items: Sequence[Item]):
        answers = [item.answer_weights for item in items]
        self._texts = _WordLists([item.words for item in items])
        self._answers = _WordLists(answers)
        self._weights = np.fromiter(
            chain.from_iterable(map(dict.values, answers)), float
        )
        self._totals = np.array([item.answer_total for item in items], float)
        self.lengths = self._texts.lengths
        self.lookups = self._texts.lengths + self._answers.lengths

    def at_most(
        self,
        word_index: WordPositionIndex,
        item_indexes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the three upper bounds for each (span, item) pair. Items must be non-empty."""
        found, _, offsets = self._texts.look_up(word_index, item_indexes, starts, ends)
        word_coverage = (
            arrays.reduce_rows(found.astype(np.int64), offsets)
            / self.lengths[item_indexes]
        )
        positions = np.arange(len(found))
        before_item = np.repeat(offsets[:-1] - 1, np.diff(offsets))
        run_lengths = positions - np.maximum.accumulate(
            np.where(found, before_item, positions)
        )
        longest_run = np.maximum.reduceat(run_lengths, offsets[:-1])

        found, flat_indexes, offsets = self._answers.look_up(
            word_index, item_indexes, starts, ends
        )
        matched_weight = np.add.reduceat(
            self._weights[flat_indexes] * found, offsets[:-1]
        )
        # The epsilon covers floating-point error from summing in a different order.
        return (
            word_coverage,
            matched_weight / self._totals[item_indexes] + 1e-9,
            longest_run,
        )


class _WordLists:
    """Per-item word lists, stored as a flat array with offsets."""

    def __init__(self, word_lists: Sequence[Sequence[int]]):
        self.lengths = np.array([len(words) for words in word_lists], np.int64)
        self._offsets = arrays.lengths_to_offsets(self.lengths)
        self._words = np.fromiter(chain.from_iterable(word_lists), np.uint64)

    def look_up(
        self,
        word_index: WordPositionIndex,
        item_indexes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up each item's words in the corresponding span.

        Returns a mask of possible matches, the words' flat indexes and the per-span offsets.
        """
        counts = self.lengths[item_indexes]
        flat_indexes = arrays.concat_ranges(self._offsets[item_indexes], counts)
        found = word_index.between(
            self._words[flat_indexes], starts.repeat(counts), ends.repeat(counts)
        )
        return found, flat_indexes, arrays.lengths_to_offsets(counts)


def _longest_run(match_masks: list[int]) -> int:
    """Return the length of the longest diagonal of set bits, skipping starts that cannot beat it."""
    longest = 0
    padded = match_masks + [0] * len(match_masks)
    for start, mask in enumerate(match_masks):
        if mask << longest & padded[start + longest]:
            length = 1
            while mask := mask << 1 & padded[start + length]:
                length += 1
            longest = max(longest, length)
    return longest
