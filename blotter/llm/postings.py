"""Find positions in a corpus whose key also occurs in other documents.

A *posting* records that a key, such as an n-gram hash, occurs at a given position in a document.
Postings are shuffled by key, filtered by a selection rule within each key, and then regrouped by
document.

Keys can be arbitrarily skewed. Within a batch, only the first document containing a key, the
*leader*, therefore sends it to that key's bucket. The others, its *followers*, are already known
duplicates of an earlier document and are hash-partitioned by document ID instead. A bucket that
still grows too large deduplicates its leaders in the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.arrays import (
    broadcast_row_reduction,
    mix_hash,
    run_offsets,
    stable_order,
)
from blotter.llm.exchange import PACKED_RECORDS_SCHEMA, Batches, Buckets
from blotter.llm.words import rebatch_by_size

ALONE, LEADER, FOLLOWER = range(3)
POSTING_BATCH_BYTES = 1 << 21
POSITION_DTYPE = np.dtype([("doc", "<i8"), ("place", "<i4")])


class Postings(NamedTuple):
    """The postings of one batch, in document order.

    ``key`` determines the bucket but is not shuffled. ``check`` distinguishes keys within a bucket
    and must be independent of the key's upper half. Buckets have a fixed size, so the collision
    probability does not grow with the corpus.
    """

    key: np.ndarray
    check: np.ndarray
    doc: np.ndarray
    place: np.ndarray


def match_postings(
    texts_df: DataFrame,
    expected_postings: int,
    post: Callable[[pa.RecordBatch], Postings],
    choose: Callable[[np.ndarray, np.ndarray], np.ndarray],
    summarize: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
    check_type: type = np.uint32,
) -> DataFrame:
    """Summarize followers and the postings selected by ``choose`` as a DataFrame with ``schema``.

    ``choose`` takes records with ``doc``, ``place`` and ``role``, plus the offsets of each key's
    group, and returns a mask. ``summarize`` takes the sorted document IDs and positions of all
    selected postings for a subset of documents. A 32-bit ``check_type`` gives about one false
    positive per 10,000 postings, so use it only when matches are verified downstream.
    """
    buckets = Buckets.holding(expected_postings, texts_df.sparkSession)
    record_dtype = np.dtype(
        [("check", check_type), ("place", "<i4"), ("role", "u1"), ("doc", "<i8")]
    )

    def emit_postings(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, POSTING_BATCH_BYTES):
            postings = post(batch)
            records = np.empty(len(postings.key), record_dtype)
            for field in ("check", "doc", "place"):
                records[field] = getattr(postings, field)
            records["role"] = roles = _roles(postings)
            partition_keys = postings.key.copy()
            followers = np.flatnonzero(roles == FOLLOWER)
            partition_keys[followers] = mix_hash(postings.doc[followers])
            yield buckets.parcel_up(records, partition_keys)

    def group_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        argsort = stable_order if check_type is np.uint32 else np.argsort
        records = records.take(argsort(records["check"]))
        return records, run_offsets(records["check"])

    def partition_by_document(records: np.ndarray) -> pa.RecordBatch:
        positions = records[["doc", "place"]].astype(POSITION_DTYPE)
        return buckets.parcel_up(positions, mix_hash(positions["doc"]))

    def split_off_followers(records: np.ndarray) -> tuple[np.ndarray, pa.RecordBatch]:
        records, key_offsets = group_by_key(records)
        doc_ids, roles = records["doc"], records["role"]
        leader_ids = np.where(roles == FOLLOWER, np.iinfo(np.int64).max, doc_ids)
        is_follower = (
            doc_ids > broadcast_row_reduction(np.minimum, leader_ids, key_offsets)
        ) | (roles == FOLLOWER)
        roles[broadcast_row_reduction(np.logical_or, is_follower, key_offsets)] = LEADER
        return records.compress(~is_follower), partition_by_document(
            records.compress(is_follower)
        )

    def select_postings(records: np.ndarray) -> Batches:
        records, key_offsets = group_by_key(records)
        yield partition_by_document(
            records.compress(
                choose(records, key_offsets) | (records["role"] == FOLLOWER)
            )
        )

    def summarize_positions(positions: np.ndarray) -> Batches:
        order = np.lexsort((positions["place"], positions["doc"]))
        yield summarize(positions["doc"][order], positions["place"][order])

    # Sort so that a retried task builds the same batches and therefore picks the same leaders.
    postings_df = texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_postings, PACKED_RECORDS_SCHEMA
    )
    selected_df = buckets.deliver(
        postings_df,
        record_dtype,
        select_postings,
        PACKED_RECORDS_SCHEMA,
        split_off_followers,
    )
    return buckets.deliver(selected_df, POSITION_DTYPE, summarize_positions, schema)


def _roles(postings: Postings) -> np.ndarray:
    roles = np.full(len(postings.key), ALONE, np.uint8)
    order = stable_order(postings.key)
    key_counts = np.diff(run_offsets(postings.key[order]))
    duplicates = order[np.repeat(key_counts > 1, key_counts)]

    offsets = run_offsets(postings.key[duplicates], postings.check[duplicates])
    doc_ids = postings.doc[duplicates]
    first_doc, last_doc = (
        np.repeat(doc_ids[idx], np.diff(offsets))
        for idx in (offsets[:-1], offsets[1:] - 1)
    )
    roles[duplicates] = np.select(
        [doc_ids > first_doc, doc_ids < last_doc], [FOLLOWER, LEADER], ALONE
    )
    return roles
