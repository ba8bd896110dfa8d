"""Shared storage helpers for intermediate results and table metadata files.

Paths may be on any Hadoop-compatible file system. Nothing is persisted on executors, so losing one
affects only the tasks it was running.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from blotter.errors import StorageError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def join_path(base_path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return posixpath.join(base_path, *segments)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that would lose data,
    so there it is an error.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise StorageError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="blotter-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the checkpoint directory."""
    return output_dir or join_path(
        get_checkpoint_dir(spark), f"blotter-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Folder:
    """Hadoop FileSystem wrapper for directory operations that DataFrame writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._entry().getFileSystem(self._configuration)

    def uri(self) -> str:
        """Return the fully qualified URI, for clients that do not share Hadoop's defaults."""
        return self._files.makeQualified(self._entry()).toUri().toASCIIString()

    def exists(self, *segments: str) -> bool:
        """Return whether the directory, or the given path under it, exists."""
        return self._files.exists(self._entry(*segments))

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._entry())

    def names(self, *segments: str) -> list[str]:
        """List the sorted entry names in the directory or a subdirectory; empty if it is missing."""
        if not self.exists(*segments):
            return []
        statuses = self._files.listStatus(self._entry(*segments))
        return sorted(status.getPath().getName() for status in statuses)

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._entry())
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._files.create(self._entry(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a staged file or directory to its final name, which must not already exist."""
        if self.exists(name) or not self._files.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise StorageError(
                f"{join_path(self.path, name)} was written by another job"
            )

    def copy_file(self, name: str, target_path: str) -> None:
        """Copy a file from this directory to ``target_path``, overwriting any existing file."""
        destination = self._hadoop_path(target_path)
        getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
            self._files.open(self._entry(name)),
            destination.getFileSystem(self._configuration).create(destination, True),
            self._configuration,
        )

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries the caller created in this run."""
        self._files.delete(self._entry(name), True)

    def _entry(self, *segments: str):
        return self._hadoop_path(join_path(self.path, *segments))
