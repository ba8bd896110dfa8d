"""Mix corpus sources to target weights and produce shards of fixed-length blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each shard
samples the number of slots to assign to each source. A source's slots are numbered across all
shards, and a permutation per source and epoch maps each slot to a block, so blocks are sampled
without replacement within an epoch. Slots are then joined to blocks on source and block index.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    expr,
    isnull,
    sort_array,
    struct,
    xxhash64,
)

from blotter.errors import SettingsError
from blotter.llm import arrays
from blotter.llm.exchange import Batches, broadcast_if_small, save_result, workspace
from blotter.llm.mixing_plan import allocate_capped_targets, draw_counts, permute
from blotter.llm.words import Words, rebatch_by_size
from blotter.operators.ordering import scan_in_order
from blotter.sources.local import create_local_df

MAX_SOURCES = 100_000
# Number of shards sampled per task. Each task gets a proportional share of every source's quota.
SHARDS_PER_DRAW = 64

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


class Mix(NamedTuple):
    """Output DataFrames of ``mix_sources``.

    ``blocks`` has one row per slot: ``shard``, ``position``, ``source``, ``epoch``, ``block``,
    ``n_words``, ``text`` and ``spans`` (the ``doc_id``, ``start`` and ``n_words`` of each document
    segment). ``documents`` has ``doc_id``, ``source`` and ``size``. ``sources`` has ``source``,
    ``source_size`` and ``target``.
    """

    blocks: DataFrame
    documents: DataFrame
    sources: DataFrame


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Sample ``total_share`` times the corpus word count, split across sources by ``weights``.

    ``weights`` is either a mapping from ``source`` to weight (default 0) or a function that takes
    the sources, in code point order with null last, and returns their weights. Each word is sampled
    at most ``max_epochs`` times; a capped source's shortfall is redistributed to the others. Each
    source contributes exactly its target, rounded to the nearest word. Blocks contain
    ``block_words`` words delimited by ASCII whitespace, except for a source's last block in each
    epoch. Documents within a block are separated by a blank line. The output is deterministic for
    the same rows and ``seed``, regardless of partitioning.

    A null source is treated as its own source. Null or blank text has size 0, and long text spans
    multiple blocks. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by
    ``doc_id``, and extra columns are ignored. Empty input produces empty DataFrames.
    """
    if min(block_words, shard_blocks) < 1 or min(total_share, max_epochs) < 0:
        raise SettingsError(
            "sizes must be positive, and shares and epochs not negative"
        )
    spark = docs_df.sparkSession
    valid_df = docs_df.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS long) AS doc_id", "CAST(source AS string) AS source", "text"
    )
    offsets_df = _assign_document_offsets(valid_df, seed)

    source_totals = (
        offsets_df.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    )
    if len(source_totals) > MAX_SOURCES:
        raise SettingsError(f"a mix has at most {MAX_SOURCES} sources")
    source_totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [name for name, _ in source_totals]
    sizes = [size for _, size in source_totals]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if not all(0 <= weight < math.inf for weight in source_weights):
        raise SettingsError("weights must be finite and not negative")
    targets = allocate_capped_targets(sizes, source_weights, total_share, max_epochs)

    target_words = np.array(
        [math.floor(2 * target + 1) // 2 for target in targets], np.int64
    )
    schedule = _BlockSchedule(
        names, np.array(sizes, np.int64), target_words, block_words, shard_blocks, seed
    )
    slots_df = schedule.slots(spark).withColumn("source_key", array("source"))
    blocks_df = slots_df.join(
        _pack_blocks(valid_df, offsets_df, block_words), ["source_key", "block"]
    )
    source_rows = zip(names, sizes, map(float, targets))
    return Mix(
        _truncate_blocks(blocks_df),
        offsets_df.select("doc_id", "source", "size"),
        create_local_df(
            spark, list(source_rows), "source string, source_size long, target double"
        ),
    )


def _assign_document_offsets(docs_df: DataFrame, seed: int) -> DataFrame:
    """Deduplicate documents and compute each one's ``size`` and word ``offset`` in its source."""

    def count_words(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            sizes = pa.array(Words.between_spaces(batch["text"]).counts)
            yield batch.drop_columns("text").append_column("size", sizes)

    sizes_df = _with_version(docs_df).mapInArrow(
        count_words, "doc_id long, source string, version long, size long"
    )
    deduped_df = sizes_df.groupBy("doc_id").agg(
        F.max(struct("size", "version", "source")).alias("one")
    )
    with workspace(docs_df.sparkSession) as save:
        # Wrap the source in an array to make the key null-safe.
        keyed_df = save(
            deduped_df.selectExpr("doc_id", "one.*", "array(one.source) AS source_key")
        )
        sort_keys = [f"xxhash64(doc_id, {seed:d}L)", "doc_id"]
        running_totals_df = scan_in_order(
            keyed_df, ["source_key"], sort_keys, {"size": "size"}
        )
        offset_expr = "running_size - size AS offset"
        return save_result(
            running_totals_df.selectExpr(
                "doc_id", "version", "source", "size", offset_expr
            )
        )


def _with_version(docs_df: DataFrame) -> DataFrame:
    """Add a ``version`` content hash to distinguish different rows with the same ``doc_id``."""
    return docs_df.withColumn("version", xxhash64(isnull("source"), "source", "text"))


def _pack_blocks(
    docs_df: DataFrame, offsets_df: DataFrame, block_words: int
) -> DataFrame:
    """Return one row per ``source_key`` and ``block``, with its ordered segments in ``pieces``."""

    def split_documents(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            words = Words.between_spaces(batch["text"])
            offsets = batch["offset"].to_numpy()
            first_blocks = offsets // block_words
            counts = (offsets + words.counts - 1) // block_words - first_blocks + 1
            rows = np.repeat(np.arange(len(batch)), counts)
            blocks = arrays.concat_ranges(first_blocks, counts)
            starts = np.maximum(blocks * block_words - offsets[rows], 0)
            ends = np.minimum(
                (blocks + 1) * block_words - offsets[rows], words.counts[rows]
            )
            first_word = words.offsets[rows]
            yield pa.record_batch(
                {
                    "source": batch["source"].take(rows),
                    "block": blocks,
                    "place": (offsets[rows] + starts) % block_words,
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "n_words": ends - starts,
                    "text": words.passages(first_word + starts, first_word + ends - 1),
                }
            )

    lookup_df = broadcast_if_small(
        offsets_df.filter("size > 0").select("doc_id", "version", "offset")
    )
    segments_df = (
        _with_version(docs_df)
        .join(lookup_df, ["doc_id", "version"])
        .mapInArrow(
            split_documents,
            "source string, block long, place long, doc_id long, start long, n_words long, text string",
        )
    )
    segment = struct("place", "doc_id", "start", "n_words", "text")
    # A block's segments are rarely in the same partition, so map-side aggregation would be wasted.
    partitioned_df = segments_df.withColumn("source_key", array("source")).repartition(
        "source_key", "block"
    )
    sorted_segments = sort_array(collect_set(segment)).alias("pieces")
    return partitioned_df.groupBy("source_key", "block").agg(sorted_segments)


def _truncate_blocks(blocks_df: DataFrame) -> DataFrame:
    """Truncate each slot's block to ``n_words`` words and build its ``text`` and ``spans``."""
    remaining_words = "n_words - piece.place"
    word_end_regex = r"(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])"
    prefix_expr = f"array_join(slice(split(piece.text, '{word_end_regex}'), 1, CAST({remaining_words} AS int)), '')"
    text_expr = f"if(piece.n_words <= {remaining_words}, piece.text, {prefix_expr})"
    span_expr = f"struct(piece.doc_id, piece.start, least(piece.n_words, {remaining_words}) AS n_words)"
    trimmed_df = blocks_df.withColumn(
        "pieces", expr("filter(pieces, piece -> piece.place < n_words)")
    )
    return trimmed_df.selectExpr(
        *("shard", "position", "source", "epoch", "block", "n_words"),
        f"transform(pieces, piece -> {span_expr}) AS spans",
        f"array_join(transform(pieces, piece -> {text_expr}), '\\n\\n') AS text",
    )


@dataclass(frozen=True)
class _BlockSchedule:
    """Assignment of blocks to slots, based on each source's available and target word counts."""

    names: list[str | None]
    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def slots(self, spark: SparkSession) -> DataFrame:
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        quotas = epochs * self._blocks() + -(-remainder // self.block_words)
        num_shards = -(-int(quotas.sum()) // self.shard_blocks)

        def fill_shards(batches: Batches) -> Batches:
            for row in arrays.iter_row_dicts(batches):
                start, end = row["id"], min(row["id"] + SHARDS_PER_DRAW, num_shards)
                exact_quotas = quotas.astype(object)
                slot_starts, slot_ends = (
                    np.int64(exact_quotas * shard // num_shards)
                    for shard in (start, end)
                )
                rng = np.random.default_rng([self.seed % 2**64, start])
                for shard, counts in enumerate(
                    draw_counts(slot_ends - slot_starts, end - start, rng)
                ):
                    yield self._fill(start + shard, slot_starts, counts, rng)
                    slot_starts = slot_starts + counts

        shard_starts_df = spark.range(
            0, num_shards, SHARDS_PER_DRAW, num_shards // SHARDS_PER_DRAW + 1
        )
        return shard_starts_df.mapInArrow(
            fill_shards,
            "shard long, position long, source string, epoch long, block long, n_words long",
        )

    def _blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    def _fill(
        self,
        shard: int,
        slot_starts: np.ndarray,
        counts: np.ndarray,
        rng: np.random.Generator,
    ) -> pa.RecordBatch:
        source_ids = np.repeat(np.arange(len(counts)), counts)
        sizes = self.sizes[source_ids]
        num_full_blocks = self.sizes[source_ids] // self.block_words
        epochs, epoch_slots = np.divmod(
            arrays.concat_ranges(slot_starts, counts), self._blocks()[source_ids]
        )
        # A source's trailing partial block is not permuted, so every slot's word offset is known.
        blocks = epoch_slots.copy()
        is_full = epoch_slots < num_full_blocks
        keys = arrays.mix_hash(
            arrays.mix_hash(source_ids) ^ np.uint64(self.seed % 2**64)
        )
        keys = arrays.mix_hash(keys + epochs.view(np.uint64))
        blocks[is_full] = permute(
            epoch_slots[is_full], num_full_blocks[is_full], keys[is_full]
        )
        remaining_words = (
            np.minimum(self.wanted[source_ids] - epochs * sizes, sizes)
            - epoch_slots * self.block_words
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source_ids), shard),
                "position": rng.permutation(len(source_ids)),
                "source": pa.array(self.names, pa.string()).take(source_ids),
                "epoch": epochs,
                "block": blocks,
                "n_words": np.minimum(remaining_words, self.block_words),
            }
        )
