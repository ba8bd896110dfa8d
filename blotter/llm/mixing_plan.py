"""Planning for source mixing: per-source targets, per-shard sampling and block permutation."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from blotter.llm.arrays import mix_hash

FEISTEL_ROUNDS = 6


def allocate_capped_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    total_share: float,
    max_epochs: float,
) -> list[Fraction]:
    """Allocate a budget of ``total_share * sum(sizes)`` across sources by weight, subject to caps.

    Each source is capped at ``max_epochs`` times its size. Any excess is redistributed to the rest.
    """
    caps = [Fraction(max_epochs) * size for size in sizes]
    exact_weights = [Fraction(weight) for weight in weights]
    budget = Fraction(total_share) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [Fraction(0)] * len(sizes)
    active_sources = (source for source, weight in enumerate(exact_weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / exact_weights[source]
    ):
        targets[source] = min(
            caps[source], budget * exact_weights[source] / remaining_weight
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def draw_counts(
    quotas: np.ndarray, num_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample block counts per shard and source, returned as a (shards, sources) matrix.

    Each shard's counts are drawn from a multinomial weighted by the remaining quotas, and any
    excess over a quota is resampled. Each shard is a random mix, but the totals match the quotas
    exactly.
    """
    remaining = quotas.copy()
    counts = np.zeros((num_shards, len(quotas)), np.int64)
    for shard, shard_counts in enumerate(counts):
        num_slots = remaining.sum() // (num_shards - shard)
        while unfilled := num_slots - shard_counts.sum():
            sample = np.minimum(
                rng.multinomial(unfilled, remaining / remaining.sum()), remaining
            )
            shard_counts += sample
            remaining -= sample
    return counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in
    range. No lookup table is needed, so a task can map any index of a permutation of any size.
    """
    half_bits = ((np.frexp(np.maximum(sizes - 1, 1))[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << half_bits[pending]) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = (
                right,
                left ^ mix_hash(mix_hash(keys[pending] + round_index) ^ right) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending].view(np.int64) >= sizes[pending]]
    return values.view(np.int64)
