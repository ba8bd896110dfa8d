"""Shuffles, sums and joins for steps that make a record out of every word of a corpus.

A Spark row costs several times as much to shuffle as a hash and a position are worth. So records
travel in *parcels*: one row holds all the records that a batch has for one bucket of keys.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    floor,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
)

from blotter.llm.arrays import (
    from_binary,
    run_offsets,
    hash_to_slot,
    stable_order,
    to_binary,
)
from blotter.sources.files import SUCCESS_MARKER_OPTIONS, read_parquet
from blotter.sources.storage import (
    Folder,
    join_path,
    resolve_output_dir,
    get_checkpoint_dir,
)

PACKED_RECORDS_SCHEMA = "bucket int, records binary"
RECORDS_PER_BUCKET = 1 << 19
MAX_DIRECT_BUCKETS = 1 << 16

# Sums over the corpus travel in slices, and are added up per bundle of tasks first.
SLICE_VALUES = 1 << 15
TASKS_PER_BUNDLE = 1024

BROADCAST_BYTES = 32 << 20
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]
SaveFn = Callable[[DataFrame], DataFrame]
BucketFn = Callable[[np.ndarray], Iterable[pa.RecordBatch]]
CombineFn = Callable[[np.ndarray], tuple[np.ndarray, pa.RecordBatch]]


@dataclass(frozen=True)
class Buckets:
    """So many buckets that each fits in a task's memory.

    When a batch would have hardly a record for each of them, parcels are ``relayed``: they go to a
    range of buckets first, and are repacked there with those of other tasks.
    """

    count: int
    relayed: bool

    @classmethod
    def holding(cls, records: int, spark: SparkSession) -> Buckets:
        """The buckets for about so many records. Every core gets at least one."""
        count = max(
            spark.sparkContext.defaultParallelism, -(-records // RECORDS_PER_BUCKET)
        )
        return cls(count, count > MAX_DIRECT_BUCKETS)

    def parcel_up(self, records: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """The records as rows of ``PARCELS``. Those with equal hashes will meet."""
        numbers = hash_to_slot(hashes, self.count)
        if not self.relayed:
            return _pack(records, numbers)
        addressed = np.empty(len(records), _bucketed_dtype(records.dtype))
        addressed["record"], addressed["bucket"] = records, numbers
        width = math.isqrt(self.count)
        return _pack(
            addressed,
            numbers // width * width + TaskContext.get().partitionId() % width,
        )

    def deliver(
        self,
        parcels: DataFrame,
        dtype: np.dtype,
        work: BucketFn,
        schema: str,
        shrink: CombineFn | None = None,
    ) -> DataFrame:
        """Shuffle the parcels, and call ``work`` with all records of one bucket at a time.

        Whenever a bucket has outgrown its size, ``shrink`` gets the records that have come so far,
        and returns those that are still needed and the result for the others.
        """

        def repack(addressed: np.ndarray) -> Batches:
            yield _pack(addressed["record"], addressed["bucket"])

        if self.relayed:
            parcels = _apply_per_bucket(
                parcels,
                _bucketed_dtype(dtype),
                repack,
                PACKED_RECORDS_SCHEMA,
                lambda some: (some[:0], *repack(some)),
            )
        return _apply_per_bucket(parcels, dtype, work, schema, shrink)


def _bucketed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([("bucket", "<i4"), ("record", dtype)])


def _pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    order = stable_order(buckets)
    buckets = buckets[order]
    runs = run_offsets(buckets)
    numbers = buckets[runs[:-1]].astype(np.int32)
    return pa.record_batch(
        {"bucket": numbers, "records": to_binary(records.take(order), runs)}
    )


def _apply_per_bucket(
    parcels: DataFrame,
    dtype: np.dtype,
    work: BucketFn,
    schema: str,
    shrink: CombineFn | None,
) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        limit = 2 * RECORDS_PER_BUCKET * dtype.itemsize
        for batch in batches:
            parts.append(from_binary(batch["records"], np.uint8)[0])
            if shrink and sum(map(len, parts)) > limit:
                needed, settled = shrink(np.concatenate(parts).view(dtype))
                parts = [needed.view(np.uint8)]
                limit = max(limit, 2 * needed.nbytes)
                yield settled
        yield from work(np.concatenate(parts).view(dtype))

    unpack.__name__ = work.__name__
    return parcels.groupBy("bucket").applyInArrow(unpack, schema)


def sum_over_tasks(
    df: DataFrame,
    add: Callable[[Batches, np.ndarray], None],
    shape: int | tuple[int, ...],
    dtype: type = np.int64,
) -> np.ndarray:
    """The sum of the arrays that ``add`` fills in each task. Only that one array is collected."""
    slices = "slice int, sums binary"

    def task_sums(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        add(batches, total)
        for start in range(0, total.size, SLICE_VALUES):
            values = total.reshape(-1)[start : start + SLICE_VALUES]
            if values.any():
                yield pa.record_batch(
                    {"slice": np.int32([start]), "sums": [values.tobytes()]}
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                from_binary(batch["sums"], dtype)[0]
                .reshape(len(batch), -1)
                .sum(0, dtype)
            )
        yield pa.record_batch({"slice": batch["slice"][:1], "sums": [total.tobytes()]})

    bundle = floor(spark_partition_id() / TASKS_PER_BUNDLE)
    tasks = df.mapInArrow(task_sums, slices).withColumn("bundle", bundle)
    bundles = tasks.groupBy("slice", "bundle").applyInArrow(merge, slices)
    total = np.zeros(shape, dtype)
    for start, sums in bundles.groupBy("slice").applyInArrow(merge, slices).collect():
        total.reshape(-1)[start : start + SLICE_VALUES] = np.frombuffer(sums, dtype)
    return total


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """A saved table, hinted for broadcast if it measures at most ``BROADCAST_BYTES``.

    That spares the texts on the other side of a join their shuffle. A larger table gets no hint,
    and the same join then shuffles both sides.
    """
    size = lit(8 + 8 * len(table.columns)).cast("long")
    for name, kind in table.dtypes:
        if kind.startswith("array"):
            size += 16 + 4 * (1 + (kind != "array<int>")) * greatest(
                F.size(name), lit(0)
            )
        elif kind in ("string", "binary"):
            size += coalesce(octet_length(name), lit(0))
    measured = table.agg(F.sum(size)).first()[0] or 0
    return broadcast(table) if measured <= BROADCAST_BYTES else table


def save_result(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder and read it back, freeing the shuffles that led to it.

    Without a ``path``, the folder lies in the shared one.
    """
    spark = df.sparkSession
    path = resolve_output_dir(spark, path)
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="errorifexists")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
    return read_parquet(spark, path, df.schema)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[SaveFn]:
    """A function like ``save_result`` whose tables are removed again when the block ends."""
    shared = Folder(spark, get_checkpoint_dir(spark))
    own = f"blotter-{uuid.uuid4().hex}"
    try:
        yield lambda df: save_result(df, join_path(shared.path, own, uuid.uuid4().hex))
    finally:
        shared.remove(own)
