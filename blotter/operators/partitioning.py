"""Skew handling for the few steps where Spark's default partitioning gives unbalanced tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

# Use several salts per partition so that hash collisions have little effect on the balance.
SALTS_PER_PARTITION = 16

# A shuffle partition is skewed if its row count exceeds this multiple of the average.
SKEW_FACTOR = 1.5


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_hash(df: DataFrame, *columns: str) -> DataFrame:
    """Distribute rows across all shuffle partitions by a hash of ``columns``.

    Spark sizes tasks by their input, so use this around steps with a high row fan-out.
    """
    return df.repartition(get_shuffle_partitions(df), xxhash64(*columns))


def split_skewed_partitions(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return non-skewed rows, repartitioned by ``keys``, and rows of skewed partitions, unshuffled.

    When most groups have one row, map-side aggregation only makes the rows wider. Aggregating the
    first DataFrame skips it, while aggregating the second still applies it to the hot keys. No key
    appears in both. This call scans the keys once to collect a row count per partition.
    """
    num_partitions = get_shuffle_partitions(df)
    partition_id = pmod(F.hash(*keys), num_partitions)
    sizes = dict(df.groupBy(partition_id).count().collect())
    threshold = SKEW_FACTOR * sum(sizes.values()) / num_partitions
    is_skewed = partition_id.isin(
        [index for index, size in sizes.items() if size > threshold]
    )
    return df.filter(~is_skewed).repartition(*keys), df.filter(is_skewed)


def salted_join(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a ``summary`` with one row per key to ``df``, whose keys may be arbitrarily skewed.

    Adaptive query execution does not split a hot key if the other side is an aggregate on that key.
    Instead, ``df`` is salted and each summary row is replicated only to the salts its key uses.
    ``df`` is read twice and must yield the same rows both times, so materialize it first.
    """
    salt = pmod(xxhash64(*df.columns), SALTS_PER_PARTITION * get_shuffle_partitions(df))
    salted = df.withColumn("_salt", salt)
    replicated = salted.select(*keys, "_salt").distinct().join(summary, list(keys))
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")
