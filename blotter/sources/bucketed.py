"""A versioned table whose updates read and rewrite only the affected buckets."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from blotter.sources import versioned
from blotter.sources.versioned import PART_PREFIX, VersionedTable

# Most changes affect a few recent years. Years share buckets only if equal modulo this value.
YEAR_CYCLE = 16
BUCKET_BYTES = 64 * 2**20
MIN_BUCKETS = 2


class BucketedTable(VersionedTable):
    """A table bucketed by ``year`` (if it is a key) and a hash of the other ``keys``.

    Rows are written to one directory per bucket and sorted by ``keys``. The first write fixes the
    bucket count, targeting about ``BUCKET_BYTES`` per bucket for a table of ``expected_bytes``.
    Any ``VersionedTable`` can read the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        expected_bytes: int,
    ):
        super().__init__(spark, path, schema)
        self._keys = keys
        year_slots = YEAR_CYCLE if "year" in keys else 1
        default_buckets_per_year = max(
            expected_bytes // (year_slots * BUCKET_BYTES), MIN_BUCKETS
        )
        self._hashes = self.version.notes.get(
            "buckets_per_year", default_buckets_per_year
        )

    def replace(self, df: DataFrame, notes: dict | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._publish_beside([], df, notes or {})

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table, compacting buckets that have too many parts."""
        part_counts = Counter(map(_parse_bucket_id, self.version.parts))
        parts_to_compact = [
            p
            for p in self.version.parts
            if part_counts[_parse_bucket_id(p)] >= versioned.MAX_PARTS
        ]
        self._rewrite(parts_to_compact, self._read(parts_to_compact).unionByName(df))

    def update(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> None:
        """Rewrite the affected buckets with the result of ``merge(existing_rows, changes)``."""
        affected_parts = self._parts_around(changes)
        self._rewrite(affected_parts, merge(self._read(affected_parts), changes), notes)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in ``df`` map to."""
        return self._read(self._parts_around(df))

    def last_written(self) -> DataFrame:
        """Read only the buckets written by the current version."""
        version_prefix = f"{PART_PREFIX}{self.version.number:010d}"
        return self._read(
            [part for part in self.version.parts if part.startswith(version_prefix)]
        )

    def _bucket(self) -> Column:
        hash_keys = [key for key in self._keys if key != "year"]
        year_slot = pmod("year", lit(YEAR_CYCLE)) if "year" in self._keys else lit(0)
        return year_slot * self._hashes + pmod(xxhash64(*hash_keys), lit(self._hashes))

    def _parts_around(self, df: DataFrame) -> list[str]:
        if not self.version.parts:
            return []
        bucket_ids = {
            bucket_id for (bucket_id,) in df.select(self._bucket()).distinct().collect()
        }
        return [
            part for part in self.version.parts if _parse_bucket_id(part) in bucket_ids
        ]

    def _rewrite(
        self, parts: list[str], df: DataFrame, notes: dict | None = None
    ) -> None:
        retained_parts = sorted({*self.version.parts} - {*parts})
        self._publish_beside(retained_parts, df, notes or self.version.notes)

    def _publish_beside(
        self, retained_parts: list[str], df: DataFrame, notes: dict
    ) -> None:
        # Rebalance so that each bucket is written by one task, or by several if it is oversized.
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        part_dir = self._write(
            bucketed_df.sortWithinPartitions("bucket", *self._keys), "bucket"
        )
        bucket_dirs = (
            name for name in self._folder.names(part_dir) if name.startswith("bucket=")
        )
        parts = [*retained_parts, *(f"{part_dir}/{name}" for name in bucket_dirs)]
        self._publish(parts, {**notes, "buckets_per_year": self._hashes})


def _parse_bucket_id(part: str) -> int:
    return int(part.rpartition("=")[2])
