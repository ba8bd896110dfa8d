"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Two sets with Jaccard similarity at least t have a Hamming distance of at most (1 - t) / t times the
size of the smaller set. Set sizes are bucketed into bands, and a pair is compared in the smaller
set's band. For each band, the element domain is partitioned into groups, and each group into
``parts`` parts. A signature hashes the contents of a subset of a group's parts that omits ``spare``
of them. Each band has enough groups that, for similar sets, some group differs in at most ``spare``
parts. The subset that omits those parts yields a signature shared by both sets.

Each band uses slightly more groups than required, which guarantees a minimum number of shared
signatures. A set can then prune its most frequent ones, such as those of empty parts or boilerplate.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np

from blotter.llm.arrays import mix_hash, lengths_to_offsets, concat_ranges, hash_to_slot

# Maximum set size in each band.
BAND_UPPER_BOUNDS = np.ceil(4 * 1.6 ** np.arange(45)).astype(np.int64)
# Headroom over the minimum group count: a multiplier for large sets and a constant for small ones.
GROUP_SURPLUS = 1.15
EXTRA_GROUPS = 8


class Signatures(NamedTuple):
    """Parallel arrays with the row index, band and hash of each signature, sorted by row.

    ``least_shared`` is the minimum number of signatures the set shares with any match in the band.
    """

    row: np.ndarray
    band: np.ndarray
    key: np.ndarray
    least_shared: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for one similarity threshold."""

    threshold: Fraction
    parts: int = 3
    spare: int = 1

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (rows, bands), with an entry for every band in which a non-empty set may match."""
        min_sizes = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        min_band = np.searchsorted(BAND_UPPER_BOUNDS, min_sizes)
        max_band = np.searchsorted(BAND_UPPER_BOUNDS, sizes)
        counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        return np.repeat(np.arange(len(sizes)), counts), concat_ranges(min_band, counts)

    def signatures(self, elements: np.ndarray, offsets: np.ndarray) -> Signatures:
        """Generate all signatures for sets of 64-bit hashes."""
        rows, bands = self.bands(np.diff(offsets))
        sizes = np.diff(offsets)[rows]
        num_groups = self._groups(bands)
        part_offsets = lengths_to_offsets(num_groups * self.parts)
        members = elements[concat_ranges(offsets[rows], sizes)]
        part_indexes = hash_to_slot(members, np.repeat(num_groups * self.parts, sizes))
        part_sums = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(
            part_sums, np.repeat(part_offsets[:-1], sizes) + part_indexes, members
        )

        by_group = part_sums.reshape(-1, self.parts)
        subsets = list(combinations(range(self.parts), self.parts - self.spare))
        subset_sums = np.column_stack(
            [sum(by_group[:, part] for part in subset) for subset in subsets]
        )
        counts = num_groups * len(subsets)
        keys = mix_hash(
            subset_sums.reshape(-1) + concat_ranges(bands << 40, counts).view(np.uint64)
        )
        min_shared = self._least_shared(sizes, bands).repeat(counts)
        return Signatures(rows.repeat(counts), bands.repeat(counts), keys, min_shared)

    def _least_shared(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return a lower bound on the number of signatures shared with a match.

        The worst case occurs when the differences are spread evenly across the groups.
        """
        num_groups = self._groups(bands)
        per_group, remainder = np.divmod(
            self._distance(np.minimum(sizes, BAND_UPPER_BOUNDS[bands])), num_groups
        )
        subset_size = self.parts - self.spare
        shared_counts = np.array(
            [
                comb(self.parts - num_diffs, subset_size)
                for num_diffs in range(self.spare + 2)
            ]
        )
        return (
            remainder * shared_counts[per_group + 1]
            + (num_groups - remainder) * shared_counts[per_group]
        )

    def _distance(self, smaller_sizes: np.ndarray) -> np.ndarray:
        ratio = (1 - self.threshold) / self.threshold
        return smaller_sizes * ratio.numerator // ratio.denominator

    def _groups(self, bands: np.ndarray) -> np.ndarray:
        min_groups = (self._distance(BAND_UPPER_BOUNDS[bands]) + 1) / (self.spare + 1)
        return np.ceil(GROUP_SURPLUS * min_groups).astype(np.int64) + EXTRA_GROUPS
