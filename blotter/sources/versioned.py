"""A versioned Parquet table with atomic commits.

An in-place overwrite leaves a partial table if the job fails, and cannot read the rows it is
replacing. Instead, each commit writes a new subdirectory (a *part*) and then publishes a manifest
listing the parts of the new version. Readers see the previous version until that manifest exists.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from blotter.errors import StorageError
from blotter.sources.local import create_local_df
from blotter.sources.storage import Folder, join_path

VERSIONS_FOLDER = "_versions"
PART_PREFIX = "rows-"

# An append compacts the table once it has this many parts.
MAX_PARTS = 32

# Replaced parts are retained for this many more versions so that in-flight reads can finish.
GRACE_VERSIONS = 20


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. Version -1 is the empty table before the first write."""

    number: int = -1
    parts: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    @property
    def folders(self) -> set[str]:
        """The top-level directories this version references, directly or through a subdirectory."""
        return {part.partition("/")[0] for part in self.parts}


class VersionedTable:
    """A single-writer versioned table.

    With a ``schema``, a table that has no commits reads as empty. Readers may omit the schema.
    ``compact`` reduces the appended rows to those still needed, such as the latest row per key. An
    instance deletes only the expired parts it wrote itself, never those of an earlier run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._compact = compact
        self._last_use_of_own_parts: dict[str, int] = {}
        manifests = self._folder.names(VERSIONS_FOLDER)
        self.version = self._load(manifests[-1]) if manifests else TableVersion()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version.number >= 0

    def awaits(self, batch_id: int) -> bool:
        """Return whether a micro-batch is pending, for a stream that commits batch n as version n."""
        if batch_id - self.version.number not in (0, 1):
            raise StorageError(
                f"{self._folder.path} is at version {self.version.number}, but its stream is at"
                f" batch {batch_id}: the table and the checkpoint do not belong together"
            )
        return batch_id > self.version.number

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._read(self.version.parts)

    def last_written(self) -> DataFrame:
        """Read only the rows written by the current version."""
        return self._read(self.version.parts[-1:])

    def replace(self, df: DataFrame, notes: dict | None = None) -> None:
        """Overwrite the table with ``df``, recording ``notes`` as commit metadata."""
        self._publish([self._write(df)], notes or {})

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table. Existing rows are rewritten only during compaction."""
        parts = self.version.parts
        if len(parts) >= MAX_PARTS:
            parts = [self._write(self._compact(self.read()))]
        self._publish([*parts, self._write(df)], self.version.notes)

    def expired_parts(self, kept_versions: int = GRACE_VERSIONS) -> list[str]:
        """List part paths, from any run, not referenced by the latest ``kept_versions`` versions.

        They are safe to delete, even while a writer is active. This method does not delete them.
        """
        retained_manifests = self._folder.names(VERSIONS_FOLDER)[
            -max(kept_versions, 1) :
        ]
        referenced_dirs = {
            part_dir
            for name in retained_manifests
            for part_dir in self._load(name).folders
        }
        next_version_prefix = f"{PART_PREFIX}{self.version.number + 1:010d}"
        candidate_dirs = (
            name
            for name in self._folder.names()
            if PART_PREFIX < name < next_version_prefix
        )
        return [
            join_path(self._folder.path, name)
            for name in candidate_dirs
            if name not in referenced_dirs
        ]

    def _read(self, parts: list[str]) -> DataFrame:
        if parts:
            reader = (
                self._spark.read.schema(self._schema)
                if self._schema
                else self._spark.read
            )
            return reader.parquet(
                *(join_path(self._folder.path, part) for part in parts)
            )
        if not self._schema:
            raise StorageError(f"no table is published in {self._folder.path}")
        return create_local_df(self._spark, [], self._schema)

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        next_version = self.version.number + 1
        part = f"{PART_PREFIX}{next_version:010d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(
            join_path(self._folder.path, part), "errorifexists", partition_by
        )
        self._last_use_of_own_parts[part] = next_version
        return part

    def _publish(self, parts: list[str], notes: dict) -> None:
        version = TableVersion(self.version.number + 1, parts, notes)
        manifest_path = join_path(VERSIONS_FOLDER, f"{version.number:010d}.json")
        self._folder.publish_text(manifest_path, json.dumps(asdict(version)))
        self.version = version
        self._remove_own_expired_parts()

    def _remove_own_expired_parts(self) -> None:
        referenced_dirs = self.version.folders
        for part, last_used_version in list(self._last_use_of_own_parts.items()):
            if part in referenced_dirs:
                self._last_use_of_own_parts[part] = self.version.number
            elif self.version.number - last_used_version > GRACE_VERSIONS:
                self._folder.remove(part)
                del self._last_use_of_own_parts[part]

    def _load(self, manifest_name: str) -> TableVersion:
        return TableVersion(
            **json.loads(
                self._folder.read_text(join_path(VERSIONS_FOLDER, manifest_name))
            )
        )
