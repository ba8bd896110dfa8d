"""TF-IDF passage vectors and latent semantic analysis using distributed randomised SVD.

The rows of a matrix A are passages that cover the corpus and a benchmark. Each task computes a
partial product over its own rows, and these sum to A'A times a thin random matrix. The Nystrom
method recovers the leading right singular vectors of A from this sketch (Halko, Martinsson and
Tropp, "Finding structure with randomness", 2011). Only matrices with one row per term are collected
to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm import arrays
from blotter.llm.exchange import Batches, sum_over_tasks
from blotter.llm.sparse import SparseRows
from blotter.llm.words import Words, rebatch_by_size

# A passage is two consecutive segments, so passages overlap by half.
SEGMENT_WORDS = 16
PASSAGE_WORDS = 2 * SEGMENT_WORDS
# Keeps the passage count per batch low enough to sort matrix cell indices as 32-bit integers.
PASSAGE_BATCH_BYTES = 1 << 18
HASHED_TERMS = 1 << 20
# A term is a stop word if its segment frequency exceeds both this fraction and this count.
STOP_WORD_FRACTION = 0.01
STOP_WORD_COUNT = 100
# The vocabulary is the benchmark's terms plus this many of the most frequent corpus terms.
CORPUS_TERMS = 2048
# Total weight of the benchmark passages in the SVD, relative to that of the corpus passages.
BENCHMARK_WEIGHT = 8.0
OVERSAMPLING = 8


@dataclass(frozen=True)
class Passages:
    """Word hashes for a batch of texts, split into segments and passages."""

    hashes: np.ndarray
    word_offsets: np.ndarray
    passage_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        """Split texts into passages. One or two segments yield one passage; no words yield none."""
        words = Words.in_any_script(texts)
        n_segments = -(-words.counts // SEGMENT_WORDS)
        return cls(
            words.hashes(),
            words.offsets,
            arrays.lengths_to_offsets(n_segments - (n_segments > 1)),
        )

    def without_overlap(self) -> Passages:
        """Split the same words into non-overlapping passages, each treated as a separate text."""
        counts = -(-np.diff(self.word_offsets) // PASSAGE_WORDS)
        starts = np.repeat(self.word_offsets[:-1], counts)
        starts += PASSAGE_WORDS * arrays.concat_ranges(0, counts)
        offsets = np.append(starts, len(self.hashes))
        return Passages(self.hashes, offsets, np.arange(len(offsets)))

    def words_of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[
            self.word_offsets[text_index] : self.word_offsets[text_index + 1]
        ]

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's text index and its starting word offset within that text."""
        positions = arrays.concat_ranges(0, np.diff(self.passage_offsets))
        return (
            arrays.offsets_to_row_indices(self.passage_offsets),
            positions * SEGMENT_WORDS,
        )

    def count_segments(
        self, counts: np.ndarray, word_mask: np.ndarray | None = None
    ) -> None:
        """Add each hashed term's segment frequency to ``counts``, with the segment total last.

        If ``word_mask`` is given, only segments containing a selected word are counted.
        """
        is_start = (
            arrays.concat_ranges(0, np.diff(self.word_offsets)) % SEGMENT_WORDS == 0
        )
        segment_ids = np.cumsum(is_start) - 1
        terms = hash_to_term(self.hashes)
        shape = (int(is_start.sum()), HASHED_TERMS)
        if word_mask is not None:
            selected = np.isin(segment_ids, segment_ids[word_mask])
            is_start = is_start[selected]
            segment_ids = segment_ids[selected]
            terms = terms[selected]
        np.add.at(counts, SparseRows.count(segment_ids, terms, shape).columns, 1)
        counts[-1] += is_start.sum()

    def unit_vectors(self, idf: np.ndarray) -> SparseRows:
        """Return each passage's L2-normalised TF-IDF vector over the hashed terms."""
        terms = hash_to_term(self.hashes)
        word_indices = np.flatnonzero(idf.take(terms))
        words_per_text = np.diff(np.searchsorted(word_indices, self.word_offsets))
        text_starts, text_ends = (
            np.repeat(bound, words_per_text) for bound in _bounds(self.passage_offsets)
        )
        passage_ids = (
            text_starts
            + (word_indices - np.repeat(self.word_offsets[:-1], words_per_text))
            // SEGMENT_WORDS
        )
        # A segment starts one passage and ends the previous one, if those exist in its text.
        terms = terms[word_indices]
        in_first_half = passage_ids < text_ends
        in_second_half = passage_ids > text_starts
        counts = SparseRows.count(
            np.append(passage_ids[in_first_half], passage_ids[in_second_half] - 1),
            np.append(terms[in_first_half], terms[in_second_half]),
            (int(self.passage_offsets[-1]), HASHED_TERMS),
        )
        weights = counts.values.astype(np.float32) * idf.take(counts.columns)
        norms = np.sqrt(arrays.reduce_rows(weights**2, counts.offsets))
        return counts.with_values(weights / counts.per_cell(norms))


@dataclass(frozen=True)
class LatentSpace:
    """An SVD basis, with each hashed term's IDF (0 for stop words) and basis row (-1 if absent)."""

    idf: np.ndarray
    rows: np.ndarray
    basis: np.ndarray

    def project(self, vectors: SparseRows) -> np.ndarray:
        """Project unit vectors onto the basis. They must have been built with this ``idf``."""
        return vectors.renumbered(self.rows).times(self.basis)


def hash_to_term(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term index."""
    return arrays.hash_to_slot(hashes, HASHED_TERMS)


def count_segment_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the corpus segments containing each hashed term, with the segment total last."""

    def accumulate_counts(batches: Batches, counts: np.ndarray) -> None:
        for batch in rebatch_by_size(batches, PASSAGE_BATCH_BYTES):
            Passages.of(batch["text"]).count_segments(counts)

    return sum_over_tasks(texts.select("text"), accumulate_counts, HASHED_TERMS + 1)


def compute_idf(frequencies: np.ndarray) -> np.ndarray:
    """Compute each hashed term's smoothed IDF, which is positive even for the most frequent."""
    return np.log1p((frequencies[-1] + 1) / (frequencies[:-1] + 1)).astype(np.float32)


def fit_latent_spaces(
    texts: DataFrame,
    frequencies: np.ndarray,
    shards: Sequence[Passages],
    rank: int,
    passes: int = 1,
) -> list[LatentSpace]:
    """Fit a ``rank``-dimensional latent space to each benchmark shard plus the full corpus.

    All spaces share the same ``idf``. Each of the ``passes`` over the corpus runs one power
    iteration step for every space.
    """
    idf = _compute_term_weights(frequencies, shards)
    term_counts = np.where(idf > 0, frequencies[:-1], 0)
    top_terms = np.argsort(-term_counts, kind="stable")[
        : min(CORPUS_TERMS, np.count_nonzero(term_counts))
    ]
    sketches = [_Sketch(shard.unit_vectors(idf), top_terms, rank) for shard in shards]
    for _ in range(passes):
        products = _compute_gram_products(
            texts, idf, [sketch.next_probe() for sketch in sketches]
        )
        for sketch, product in zip(sketches, products):
            sketch.update(product / np.float32(max(frequencies[-1] / 2, 1)))
    return [LatentSpace(idf, sketch.rows, sketch.basis()) for sketch in sketches]


class _Sketch:
    """A'A times a thin probe matrix, over one shard's terms and the most frequent corpus terms."""

    def __init__(self, shard_vectors: SparseRows, top_terms: np.ndarray, rank: int):
        terms = np.union1d(shard_vectors.columns, top_terms)
        self.rows = np.full(HASHED_TERMS, -1, np.int32)
        self.rows[terms] = np.arange(len(terms))
        self._items = shard_vectors.renumbered(self.rows)
        self._rank = rank
        # Initialise with random combinations of shard passages to start near A's dominant subspace.
        rng = np.random.default_rng(0)
        width = rank + OVERSAMPLING
        self._probe = self._product = 0.01 * rng.standard_normal(
            (len(terms), width), np.float32
        )
        coefficients = rng.standard_normal((len(shard_vectors), width), np.float32)
        self._items.add_transposed_times(coefficients, self._product)

    def next_probe(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute the next orthonormal probe and return (term-to-row mapping, probe)."""
        self._probe = np.ascontiguousarray(np.linalg.qr(self._product).Q, np.float32)
        return self.rows, self._probe

    def update(self, corpus_product: np.ndarray) -> None:
        """Set the sketch to ``corpus_product`` plus the shard's weighted product with the probe."""
        weight = np.float32(BENCHMARK_WEIGHT / max(len(self._items), 1))
        self._product = corpus_product
        self._items.add_transposed_times(
            self._items.times(self._probe) * weight, self._product
        )

    def basis(self) -> np.ndarray:
        """Return the leading right singular vectors of A."""
        product = self._product.astype(float)
        eigenvalues, eigenvectors = np.linalg.eigh(self._probe.T @ product)
        is_significant = eigenvalues > 1e-5 * eigenvalues.max(initial=0)
        factor = product @ (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        )
        singular_vectors = np.linalg.svd(factor, full_matrices=False).U[:, : self._rank]
        return np.ascontiguousarray(singular_vectors, np.float32)


def _bounds(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return offsets[:-1], offsets[1:]


def _compute_term_weights(
    frequencies: np.ndarray, shards: Sequence[Passages]
) -> np.ndarray:
    """Return the IDF of each term, or 0 for stop words.

    Frequent terms keep their weight if they dominate a benchmark passage, which happens when much
    of the corpus quotes that passage.
    """
    segment_frequencies = frequencies[:-1]
    n_segments = frequencies[-1]
    idf = compute_idf(frequencies)
    is_frequent = segment_frequencies > max(
        STOP_WORD_FRACTION * n_segments, STOP_WORD_COUNT
    )
    weights = np.where(is_frequent, np.float32(0), idf)
    for shard in shards:
        vectors = shard.unit_vectors(idf)
        frequent_fraction = vectors.with_values(vectors.values**2).times(is_frequent)
        retained_terms = vectors.columns[vectors.per_cell(frequent_fraction > 0.5)]
        weights[retained_terms] = idf[retained_terms]
    return weights


def _compute_gram_products(
    texts: DataFrame, idf: np.ndarray, probes: list[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    """Compute A'A times each probe in a single pass, using only the corpus rows of A."""
    broadcast = texts.sparkSession.sparkContext.broadcast((idf, probes))
    shapes = [probe.shape for _, probe in probes]
    ends = np.cumsum([p.size for _, p in probes])

    def unflatten(values: np.ndarray) -> list[np.ndarray]:
        return [
            chunk.reshape(shape) for chunk, shape in zip(np.split(values, ends), shapes)
        ]

    def accumulate_products(batches: Batches, sums: np.ndarray) -> None:
        idf, probes = broadcast.value
        for batch in rebatch_by_size(batches, PASSAGE_BATCH_BYTES):
            vectors = Passages.of(batch["text"]).without_overlap().unit_vectors(idf)
            for (term_to_row, probe), product in zip(probes, unflatten(sums)):
                reindexed = vectors.renumbered(term_to_row)
                reindexed.add_transposed_times(reindexed.times(probe), product)

    return unflatten(
        sum_over_tasks(
            texts.select("text"), accumulate_products, int(ends[-1]), np.float32
        )
    )
