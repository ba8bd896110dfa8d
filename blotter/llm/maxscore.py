"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

The collection is partitioned into shards and the queries into blocks. Each (block, shard) pair is
searched in a task of bounded size, which scans the shard's postings in windows of ascending ids.
For each query, the terms with the lowest score bounds that together cannot exceed its current k-th
score are *non-essential*. Only the postings of essential terms are traversed. Each resulting
candidate is then probed term by term until it is fully scored or can no longer reach the top k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.errors import SettingsError
from blotter.llm import arrays
from blotter.operators.partitioning import get_shuffle_partitions

WINDOW_ROWS = 1024
QUERIES_AT_A_TIME = 128
# Minimum postings counted per vector when sizing shards and blocks, which also caps their rows.
MIN_POSTINGS = 32

TASK_KEYS = ["shard", "block"]
HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
INT64_LIMITS = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantise each ``embedding`` component x to floor(scale * x).

    Returns ``vec_id``, ``terms`` and ``weights``. Terms are component indices, so shorter vectors
    are implicitly zero-padded. Rows with a null id or vector, or with a null or non-finite
    component, are dropped.
    """
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return embeddings.where(col("vec_id").isNotNull() & is_finite).select(
        "vec_id",
        transform("embedding", lambda _, position: position).alias("terms"),
        transform("embedding", lambda x: floor(scale * x.cast("double"))).alias(
            "weights"
        ),
    )


def find_top_matches(
    queries: DataFrame,
    collection: DataFrame,
    k: int,
    shard_postings: int = 1 << 20,
    block_postings: int = 1 << 16,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs hold sparse vectors: ``vec_id``, distinct integer ``terms``, and the corresponding
    signed integer ``weights``. The score is the inner product, clamped to the int64 range, and is 0
    if no terms are shared. Ties go to the smaller id. A query never matches its own id, and returns
    fewer than ``k`` rows if there are too few candidates.

    Rows with a null id, array or element, or with mismatched array lengths, are dropped. Duplicate
    ids are resolved by keeping the vector that sorts last. Other columns are ignored.
    """
    if k < 1:
        raise SettingsError("k is at least 1")
    queries = _clean_vectors(queries)
    collection = _clean_vectors(collection)
    n_blocks = _pieces(queries, block_postings)
    n_shards = _pieces(collection, shard_postings)

    def search(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(shard_table):
            return HIT_SCHEMA.empty_table()
        return _search_shard(
            _SparseVectors.of(query_table),
            _SparseVectors.of(shard_table.sort_by("vec_id")),
            k,
        )

    # The search is expensive for its input size, so Spark must not coalesce these partitions.
    def group_by_task(rows: DataFrame, shard: Column, block: Column):
        tasks = rows.select("*", shard.alias("shard"), block.alias("block"))
        return tasks.repartition(get_shuffle_partitions(rows), *TASK_KEYS).groupBy(
            *TASK_KEYS
        )

    query_groups = group_by_task(
        queries, _explode_partition_ids(n_shards), _hash_partition_id(n_blocks)
    )
    shard_groups = group_by_task(
        collection, _hash_partition_id(n_shards), _explode_partition_ids(n_blocks)
    )
    hits = query_groups.cogroup(shard_groups).applyInArrow(
        search, from_arrow_schema(HIT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.where(
        "vec_id IS NOT NULL AND terms IS NOT NULL AND size(terms) = size(weights)"
        " AND NOT exists(terms, x -> x IS NULL) AND NOT exists(weights, x -> x IS NULL)"
    )
    array_cols = [
        col(name).cast("array<long>").alias(name) for name in ("terms", "weights")
    ]
    by_id = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max(struct(*array_cols)).alias("vector")).select(
        "vec_id", "vector.*"
    )


def _pieces(vectors: DataFrame, postings_per_partition: int) -> int:
    n_postings = vectors.agg(F.sum(greatest(size("terms"), lit(MIN_POSTINGS)))).first()[
        0
    ]
    return -(-(n_postings or 1) // postings_per_partition)


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


@dataclass(frozen=True)
class _SparseVectors:
    """A batch of sparse vectors in compressed sparse row (CSR) layout."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _SparseVectors:
        terms, offsets = arrays.from_lists(table["terms"].combine_chunks())
        weights, _ = arrays.from_lists(table["weights"].combine_chunks())
        return cls(table["vec_id"].to_numpy(), offsets, terms, weights)

    def cut(self, rows: int) -> list[_SparseVectors]:
        chunks = []
        for start in range(0, len(self.ids), rows):
            offsets = self.offsets[start : start + rows + 1]
            entries = slice(offsets[0], offsets[-1])
            ids = self.ids[start : start + rows]
            chunks.append(
                _SparseVectors(
                    ids,
                    offsets - offsets[0],
                    self.terms[entries],
                    self.weights[entries],
                )
            )
        return chunks


class _PostingLists:
    """An inverted index over a small batch of vectors."""

    def __init__(self, vectors: _SparseVectors):
        order = np.argsort(vectors.terms)
        self.ids = vectors.ids
        self._terms = vectors.terms[order]
        self._weights = vectors.weights[order]
        self._rows = arrays.offsets_to_row_indices(vectors.offsets)[order]

    def unpack(self, terms: np.ndarray, dtype: type) -> np.ndarray:
        """Return the posting lists of ``terms`` as dense matrix rows, zero-filling the gaps."""
        starts = np.searchsorted(self._terms, terms)
        lengths = np.searchsorted(self._terms, terms, "right") - starts
        postings = arrays.concat_ranges(starts, lengths)
        term_indices = np.repeat(np.arange(len(terms)), lengths)
        posting_matrix = np.zeros((len(terms), len(self.ids)), dtype)
        posting_matrix[term_indices, self._rows[postings]] = self._weights[
            postings
        ].astype(dtype)
        return posting_matrix


def _search_shard(queries: _SparseVectors, shard: _SparseVectors, k: int) -> pa.Table:
    # Integer sums are exact in float64 below 2**53. Fall back to Python integers for larger scores.
    max_l1_norm = arrays.reduce_rows(
        np.abs(queries.weights.astype(float)), queries.offsets
    ).max()
    fits_float64 = (
        max_l1_norm * np.abs(shard.weights.astype(float)).max(initial=0) < 2**52
    )
    dtype = np.float64 if fits_float64 else object

    windows = [_PostingLists(window) for window in shard.cut(WINDOW_ROWS)]
    results = []
    for query_batch in queries.cut(QUERIES_AT_A_TIME):
        terms = np.unique(query_batch.terms)
        weights = _PostingLists(query_batch).unpack(terms, dtype).T
        top_k = _TopKAccumulator(len(query_batch.ids), k, dtype)
        for window in windows:
            query_idx, row_idx, scores = find_top_k_candidates(
                weights, window.unpack(terms, dtype), top_k.to_beat, k
            )
            not_self = query_batch.ids[query_idx] != window.ids[row_idx]
            top_k.add(
                query_idx[not_self], window.ids[row_idx][not_self], scores[not_self]
            )
        hits = [query_batch.ids[top_k.query], top_k.ids, top_k.scores.astype(np.int64)]
        results.append(pa.table(hits, schema=HIT_SCHEMA))
    return pa.concat_tables(results)


def find_top_k_candidates(
    weights: np.ndarray, posting_matrix: np.ndarray, to_beat: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run MaxScore on one window and return (query index, row index, score) of top-k candidates.

    ``weights`` has shape (queries, terms) and ``posting_matrix`` has shape (terms, rows). Earlier
    windows have smaller ids and win ties, so a score must strictly exceed the ``to_beat``
    threshold, which is negative infinity until a query has ``k`` matches.
    """
    upper_bounds = np.maximum(
        weights * posting_matrix.max(1, initial=0),
        weights * posting_matrix.min(1, initial=0),
    )
    terms_by_bound = np.argsort(upper_bounds, axis=1)
    cumulative_bounds = np.zeros((len(weights), len(posting_matrix) + 1), weights.dtype)
    cumulative_bounds[:, 1:] = np.cumsum(
        np.take_along_axis(upper_bounds, terms_by_bound, axis=1), axis=1
    )
    n_nonessential = (cumulative_bounds[:, 1:] <= to_beat[:, None]).sum(axis=1)
    is_essential = np.argsort(terms_by_bound, axis=1) >= n_nonessential[:, None]

    partial_scores = (weights * is_essential) @ posting_matrix
    thresholds = to_beat - cumulative_bounds[np.arange(len(weights)), n_nonessential]
    if posting_matrix.shape[1] > k:
        # Scores are final when all terms are essential. Keep k + 1 to allow for a self-match.
        final_scores = np.clip(
            partial_scores[n_nonessential == 0], INT64_LIMITS.min, INT64_LIMITS.max
        )
        cutoff = np.partition(final_scores, -k - 1, axis=1)[:, -k - 1]
        exclusive_cutoff = np.where(cutoff > INT64_LIMITS.min, cutoff - 1, -np.inf)
        thresholds[n_nonessential == 0] = np.maximum(
            thresholds[n_nonessential == 0], exclusive_cutoff
        )
    query_idx, row_idx = np.nonzero(partial_scores > thresholds[:, None])
    scores = partial_scores[query_idx, row_idx]
    n_remaining = n_nonessential[query_idx]

    results = []
    while True:
        done = n_remaining == 0
        results.append((query_idx[done], row_idx[done], scores[done]))
        if done.all():
            return tuple(np.concatenate(column) for column in zip(*results))
        n_remaining -= 1
        term_idx = terms_by_bound[query_idx, n_remaining]
        scores = (
            scores + weights[query_idx, term_idx] * posting_matrix[term_idx, row_idx]
        )
        active = np.flatnonzero(
            ~done
            & (scores + cumulative_bounds[query_idx, n_remaining] > to_beat[query_idx])
        )
        query_idx = query_idx[active]
        row_idx = row_idx[active]
        scores = scores[active]
        n_remaining = n_remaining[active]


class _TopKAccumulator:
    """Tracks each query's top k matches and the score threshold that later rows must exceed."""

    def __init__(self, n_queries: int, k: int, dtype: type):
        self._k = k
        self.query, self.ids = np.zeros((2, 0), np.int64)
        self.scores = np.zeros(0, dtype)
        self.to_beat = np.full(n_queries, -np.inf, dtype)

    def add(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query_idx = np.append(self.query, query_idx)
        ids = np.append(self.ids, ids)
        scores = np.append(
            self.scores, np.clip(scores, INT64_LIMITS.min, INT64_LIMITS.max)
        )
        order = np.lexsort((ids, ~scores.astype(np.int64), query_idx))
        ranks = arrays.concat_ranges(1, np.diff(arrays.run_offsets(query_idx[order])))
        top_k_idx = order[ranks <= self._k]
        kth_idx = order[ranks == self._k]
        self.query, self.ids, self.scores = (
            query_idx[top_k_idx],
            ids[top_k_idx],
            scores[top_k_idx],
        )
        self.to_beat[query_idx[kth_idx]] = scores[kth_idx]
