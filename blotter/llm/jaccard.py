"""Exact Jaccard similarity self-join of documents on word shingles, using PartEnum signatures.

1. Documents with identical shingle sets are deduplicated, regardless of how many there are.
2. Each distinct set emits a posting per signature. Sets that share fewer signatures than a match
   would guarantee are pruned; the rest are *candidates*.
3. Each signature maps to a blocking key (``hub``), the lowest candidate id that has it. A candidate
   keeps the keys of its rarest signatures, enough for any two similar sets to have one in common.
4. Candidates with the same most frequent key form a block (``family``), which is partitioned into
   cells of bounded size. Cells that share a key are paired, with the larger as the *host* and the
   smaller as the *probe*. A *tile* verifies a host against about one cell's worth of probes with a
   single matrix product, and returns one row per document rather than per pair.
5. The resulting links are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    first,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.errors import SettingsError
from blotter.llm import arrays
from blotter.llm.exchange import (
    Batches,
    SaveFn,
    broadcast_if_small,
    save_result,
    workspace,
)
from blotter.llm.partenum import BAND_UPPER_BOUNDS, PartEnum
from blotter.llm.postings import LEADER, Postings, match_postings
from blotter.llm.thresholds import threshold_to_fraction
from blotter.llm.words import Words, sequence_hashes, rebatch_by_size, select_texts
from blotter.operators.components import label_components
from blotter.operators.partitioning import repartition_by_hash

# Target number of shingles and maximum number of documents per cell.
CELL_SHINGLES = 1 << 19
CELL_DOCUMENTS = 1024
# Maximum number of incidence matrix entries that a tile holds in memory at once.
MATRIX_CELLS = 1 << 22
# Approximate number of signatures per set, in addition to one per shingle.
BASE_SIGNATURES = 40

CELL_KEYS = ["family", "cell"]
HOST_KEYS = ["host_family", "host_cell"]
# ``in_crowd``: the set's connected component within the tile would fill at least a quarter of a cell.
LINK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "linked_to": pa.int64(),
        "n_links": pa.int64(),
        "in_crowd": pa.bool_(),
    }
)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per document.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, or its whole text
    if that is shorter. Text is split on ASCII whitespace with A to Z lowercased, and shingles are
    compared by 64-bit hash. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the lowest id in the document's connected component.

    Cells of near-duplicates that are known to be connected are not compared with each other, so the
    cost of a large cluster is linear in its size. ``count_links`` adds ``n_links``, the number of
    documents directly linked to each one, which requires running those skipped comparisons.

    Null or blank texts have an empty set and no links, and long texts are not truncated. Rows with
    a null id are dropped, duplicate rows count once, and other columns are ignored. An id that
    appears with different texts gets one row, with the shingle count of one of them.
    """
    if shingle_words < 1:
        raise SettingsError("a shingle has at least one word")
    shingler = _Shingler(shingle_words, PartEnum(threshold_to_fraction(threshold)))
    texts = select_texts(docs)
    with workspace(docs.sparkSession) as save:
        doc_groups = _group_exact_duplicates(texts, shingler, save)
        candidates = save(_suspects(texts, doc_groups, shingler, save))
        blocking_keys = save(_select_blocking_keys(candidates, shingler, save))
        links = _find_verified_links(
            candidates, blocking_keys, shingler.scheme.threshold, count_links, save
        )
        joined = doc_groups.join(
            _find_connected_components(links, save), "first_copy", "left"
        )
        clusters = joined.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, first_copy) AS component_id",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
        )
        return save_result(clusters if count_links else clusters.drop("n_links"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one unchanged row for the lowest ``doc_id`` in each ``cluster_near_duplicates`` cluster.

    Documents with null or blank text are all kept, and rows with a null id are dropped.
    """
    clusters = cluster_near_duplicates(docs, threshold)
    row_counts = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
    canonical_ids = save_result(
        row_counts.join(clusters.where("doc_id = component_id"), "doc_id", "left_semi")
    )

    def select_canonical(condition: str) -> DataFrame:
        ids = canonical_ids.where(condition).select("doc_id")
        return docs.join(
            broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], "left_semi"
        )

    # Deduplicate only the ids with multiple rows to avoid shuffling the other texts.
    if canonical_ids.where("rows > 1").isEmpty():
        return select_canonical("rows = 1")
    return select_canonical("rows = 1").union(
        select_canonical("rows > 1").dropDuplicates(["doc_id"])
    )


@dataclass(frozen=True)
class _Shingler:
    """Executor-side transforms from texts to shingle sets and signatures."""

    words: int
    scheme: PartEnum

    def sets(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words.between_spaces(pc.ascii_lower(batch["text"]))
        widths = np.clip(words.counts, 1, self.words)
        counts = words.counts - widths + 1
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        shingles = sequence_hashes(words.hashes(), starts, np.repeat(widths, counts))
        return arrays.sort_unique_per_row(shingles, arrays.lengths_to_offsets(counts))

    def digests(self, batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            shingles, offsets = self.sets(batch)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "low": arrays.reduce_rows(shingles, offsets).view(np.int64),
                    "high": arrays.reduce_rows(arrays.mix_hash(shingles), offsets).view(
                        np.int64
                    ),
                }
            )

    def postings(self, batch: pa.RecordBatch) -> Postings:
        """Build postings whose place encodes the band and the signature overlap a match needs in it."""
        rows, bands, keys, min_shared = self.scheme.signatures(*self.sets(batch))
        encoded_bands = min_shared * len(BAND_UPPER_BOUNDS) + bands
        return Postings(keys, keys, batch["doc_id"].to_numpy()[rows], encoded_bands)

    def packed_sets(self, batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            packed = arrays.to_binary(*self.sets(batch))
            yield batch.drop_columns("text").append_column("shingles", packed)

    def signature_rows(self, batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, column="shingles"):
            shingles, offsets = arrays.from_binary(batch["shingles"], np.uint64)
            rows, bands, keys, min_shared = self.scheme.signatures(shingles, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "weight": _weights(np.diff(offsets))[rows],
                    "band": bands,
                    "least_shared": min_shared,
                    "signature": keys.view(np.int64),
                }
            )


def _weights(sizes: np.ndarray) -> np.ndarray:
    """Return the cell capacity used by sets of the given sizes."""
    return np.maximum(sizes, CELL_SHINGLES // CELL_DOCUMENTS)


def _group_exact_duplicates(
    texts: DataFrame, shingler: _Shingler, save: SaveFn
) -> DataFrame:
    """Label each document with the lowest id (``first_copy``) and count (``copies``) of its set."""
    digest_cols = ["n_shingles", "low", "high"]
    row_digests = texts.mapInArrow(
        shingler.digests, "doc_id long, n_shingles long, low long, high long"
    )
    deduplicated = row_digests.groupBy("doc_id").agg(
        F.max(struct(*digest_cols)).alias("digest")
    )
    digests = save(deduplicated.select("doc_id", "digest.*"))
    by_digest = digests.where("n_shingles > 0").groupBy(*digest_cols)
    duplicates = by_digest.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    ).where("n > 1")
    doc_groups = digests.join(save(duplicates), digest_cols, "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first, doc_id) AS first_copy",
        "coalesce(n, 1) AS copies",
    )
    return save(doc_groups)


def _suspects(
    texts: DataFrame, doc_groups: DataFrame, shingler: _Shingler, save: SaveFn
) -> DataFrame:
    """Return the distinct sets, with their ``shingles``, that share enough signatures to be candidates."""
    duplicate_ids = doc_groups.where("doc_id <> first_copy").select("doc_id")
    num_signatures = (
        doc_groups.agg(F.sum(col("n_shingles") + BASE_SIGNATURES)).first()[0] or 0
    )
    candidate_ids = match_postings(
        texts.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti"),
        num_signatures,
        post=shingler.postings,
        choose=_is_shared_posting,
        summarize=_select_candidate_docs,
        schema="doc_id long",
    )
    copy_counts = save(
        doc_groups.join(broadcast_if_small(save(candidate_ids)), "doc_id").select(
            "doc_id", "copies"
        )
    )
    shingle_sets = texts.join(broadcast_if_small(copy_counts), "doc_id").mapInArrow(
        shingler.packed_sets, "doc_id long, copies long, shingles binary"
    )
    return shingle_sets.dropDuplicates(["doc_id"])


def _is_shared_posting(records: np.ndarray, runs: np.ndarray) -> np.ndarray:
    lengths = np.diff(runs)
    return np.repeat(lengths > 1, lengths) | (records["role"] == LEADER)


def _select_candidate_docs(docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    band_offsets = arrays.run_offsets(docs, places)
    is_candidate = np.diff(band_offsets) >= places[band_offsets[:-1]] // len(
        BAND_UPPER_BOUNDS
    )
    return pa.record_batch({"doc_id": np.unique(docs[band_offsets[:-1][is_candidate]])})


def _select_blocking_keys(
    candidates: DataFrame, shingler: _Shingler, save: SaveFn
) -> DataFrame:
    """Select each set's blocking keys (``hub``) by prefix filtering its shared signatures.

    The ``least_shared - 1`` most frequent signatures in each band are dropped. All sets use the same
    ordering, so two similar sets both keep the rarest signature they share.
    ``name`` is the most frequent key that a set keeps, and ``main`` flags that key's row.
    """
    signatures = candidates.select("doc_id", "shingles").mapInArrow(
        shingler.signature_rows,
        "doc_id long, weight long, band long, least_shared long, signature long",
    )
    signature_counts = signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("hub")
    )
    frequency_order = [desc("holders"), "hub"]
    band_window = Window.partitionBy("doc_id", "band").orderBy(*frequency_order)
    doc_window = Window.partitionBy("doc_id").orderBy(*frequency_order)
    return (
        signatures.join(save(signature_counts.where("holders > 1")), "signature")
        .repartition("doc_id")
        .groupBy("doc_id", "weight", "band", "least_shared", "holders", "hub")
        .count()
        .withColumn("reached", F.sum("count").over(band_window))
        .where("reached >= least_shared")
        .withColumn("name", first("hub").over(doc_window))
        .selectExpr("doc_id", "weight", "hub", "name", "hub = name AS main")
        .distinct()
    )


def _find_verified_links(
    candidates: DataFrame,
    blocking_keys: DataFrame,
    threshold: Fraction,
    count_links: bool,
    save: SaveFn,
) -> DataFrame:
    """Return ``LINK_SCHEMA`` rows with the same connectivity as the candidates' similarity graph."""
    cells, key_index = _partition_into_cells(
        blocking_keys.withColumn("connected", lit(False)), save
    )
    if count_links or key_index.where("cell > 0").isEmpty():
        return _verify_cell_pairs(
            _build_all_cell_pairs(key_index), cells, candidates, threshold, save
        )

    initial_links = _verify_cell_pairs(
        _build_initial_cell_pairs(key_index), cells, candidates, threshold, save
    )
    large_clusters = (
        initial_links.where("in_crowd")
        .groupBy("doc_id")
        .agg(F.min("linked_to").alias("crowd"))
    )
    regrouped = blocking_keys.join(
        broadcast_if_small(save(large_clusters)), "doc_id", "left"
    ).withColumns(
        {"name": coalesce("crowd", "name"), "connected": col("crowd").isNotNull()}
    )
    cells, key_index = _partition_into_cells(regrouped, save)
    return initial_links.union(
        _verify_cell_pairs(
            _build_all_cell_pairs(key_index), cells, candidates, threshold, save
        )
    )


def _partition_into_cells(
    blocking_keys: DataFrame, save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Return each set's cell assignment and an index from blocking keys to cells.

    Blocks are identified by ``name`` and ``connected``, and sort by total weight. A connected block
    is known to lie within a single component.
    """
    totals = (
        blocking_keys.where("main")
        .groupBy("name", "connected")
        .agg(F.sum("weight").alias("total"))
    )
    block = expr(
        f"struct(total, name, connected, ceil(total / {CELL_SHINGLES}) AS cells)"
    )
    assigned = (
        blocking_keys.join(broadcast_if_small(save(totals)), ["name", "connected"])
        .withColumn("family", block)
        .withColumn("cell", pmod(xxhash64("doc_id"), "family.cells"))
    )
    return assigned.where("main").select("doc_id", *CELL_KEYS), save(
        assigned[["hub", *CELL_KEYS]].distinct()
    )


def _build_initial_cell_pairs(key_index: DataFrame) -> DataFrame:
    """Pair each cell of a multi-cell block with the first cell of the largest block sharing a key.

    One comparison per cell connects most of a near-duplicate cluster, regardless of its size.
    """
    large_blocks = key_index.where("family.cells > 1")
    with_host = large_blocks.withColumn(
        "host", F.max("family").over(Window.partitionBy("hub"))
    )
    hosts = with_host.groupBy(*CELL_KEYS).agg(F.max("host").alias("host_family"))
    return hosts.selectExpr("*", "0L AS host_cell")


def _build_all_cell_pairs(key_index: DataFrame) -> DataFrame:
    """Return each cell pair sharing a blocking key once, except pairs within one connected block."""
    hosts = key_index.toDF("hub", *HOST_KEYS)
    cell_block_pairs = key_index.join(hosts.drop("host_cell").distinct(), "hub").where(
        "family < host_family OR (family = host_family AND NOT family.connected)"
    )
    pairs = cell_block_pairs.join(hosts, ["hub", "host_family"])
    return (
        pairs.where("family < host_family OR cell >= host_cell")
        .select(*CELL_KEYS, *HOST_KEYS)
        .distinct()
    )


def _verify_cell_pairs(
    cell_pairs: DataFrame,
    cells: DataFrame,
    candidates: DataFrame,
    threshold: Fraction,
    save: SaveFn,
) -> DataFrame:
    """Compare each host cell with batches of its probe cells, or with itself for a self-pair."""
    is_self_pair = expr("family = host_family AND cell = host_cell")
    weight = when(~is_self_pair, col("family.total") / col("family.cells"))
    preceding_weight = (
        F.sum(weight).over(Window.partitionBy(*HOST_KEYS).orderBy(*CELL_KEYS)) - weight
    )
    batched_pairs = cell_pairs.withColumn(
        "party", floor(preceding_weight / CELL_SHINGLES)
    )
    pair_expr = (
        "array(struct(host_family AS family, host_cell AS cell), struct(family, cell))"
    )
    tile_cells = batched_pairs.selectExpr(
        "concat_ws(' ', host_family.name, host_family.connected, host_cell, party) AS tile",
        f"posexplode(array_distinct({pair_expr})) AS (side, place)",
    )
    tile_docs = (
        tile_cells.select("tile", "side", "place.*").distinct().join(cells, CELL_KEYS)
    )
    tile_sets = tile_docs.select("tile", "side", "doc_id").join(candidates, "doc_id")

    def verify_tiles(batches: Batches) -> Batches:
        by_tile = groupby(arrays.iter_row_dicts(batches), itemgetter("tile"))
        links = (
            link for _, sets in by_tile for link in _tile_links(list(sets), threshold)
        )
        return arrays.to_arrow_batches(links, LINK_SCHEMA)

    sorted_sets = repartition_by_hash(tile_sets, "tile").sortWithinPartitions(
        "tile", "side", "doc_id"
    )
    return save(sorted_sets.mapInArrow(verify_tiles, from_arrow_schema(LINK_SCHEMA)))


def _tile_links(sets: list[dict], threshold: Fraction) -> Iterator[dict]:
    """Yield each linked set's link count and component root within the tile."""
    sizes, copies = np.array(
        [(len(row["shingles"]) // 8, row["copies"]) for row in sets]
    ).T
    split = sum(row["side"] == 0 for row in sets)
    left = slice(0, split)
    right = slice(split if split < len(sets) else 0, len(sets))
    shingles = np.frombuffer(b"".join(row["shingles"] for row in sets), np.uint64)

    intersections = _intersection_sizes(shingles, sizes, left, right)
    unions = sizes[left, None] + sizes[right] - intersections
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[left, right] = (
        intersections * threshold.denominator >= unions * threshold.numerator
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    src, dst = np.nonzero(adjacency)
    link_counts = np.bincount(src, copies[dst], len(sets))
    roots = np.arange(len(sets))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    component_weights = np.bincount(roots, _weights(sizes)).tolist()
    for row, root, count in zip(sets, roots, link_counts):
        if count:
            link = (
                sets[root]["doc_id"],
                int(count),
                component_weights[root] >= CELL_SHINGLES / 4,
            )
            yield dict(zip(LINK_SCHEMA.names, (row["doc_id"], *link)))


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the shared shingles."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(arrays.run_offsets(shingles[order]))
    rows = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    offsets = arrays.lengths_to_offsets(doc_freqs[doc_freqs > 1])

    intersections = np.zeros((len(sizes[left]), len(sizes[right])), np.int64)
    width = MATRIX_CELLS // len(sizes)
    for start in range(0, len(offsets) - 1, width):
        bounds = offsets[start : start + width + 1]
        incidence = np.zeros((len(sizes), len(bounds) - 1), np.float32)
        incidence[
            rows[bounds[0] : bounds[-1]], arrays.offsets_to_row_indices(bounds)
        ] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersections


def _find_connected_components(links: DataFrame, save: SaveFn) -> DataFrame:
    """Return ``first_copy``, ``n_links`` and ``component_id`` for each linked set."""
    vertices = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    labelled = save(
        label_components(vertices, "doc_id", links.select("doc_id", "linked_to"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    components = labelled.join(save(component_ids), "component")
    return components.selectExpr("doc_id AS first_copy", "n_links", "component_id")
