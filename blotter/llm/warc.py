"""Read and write web pages as deterministic, sharded WARC archives.

Pages are sorted by id and range-partitioned into *shards* of roughly equal payload size. Shard
boundaries come from exact running totals rather than sampling, so the output is byte-identical
regardless of input partitioning or cluster size. Each shard is written by one task, which rolls over
to a new file whenever the next record would exceed the compressed file size limit.

A file is moved to its final name only when complete, and the archive exists only once its *manifest*
is committed. Task retries are idempotent, and readers ignore files not listed in the manifest. Tasks
access the folder through ``pyarrow.fs``: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.errors import StorageError
from blotter.llm import warc_records
from blotter.llm.arrays import to_arrow_batches, iter_row_dicts
from blotter.llm.exchange import Batches, SaveFn, save_result, workspace
from blotter.operators.ordering import scan_in_order
from blotter.sources.files import is_write_complete, read_parquet
from blotter.sources.storage import Folder, join_path

MANIFEST_FOLDER = "manifest"
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
# Estimated per-record overhead, added to the payload size when sizing shards.
HEADER_BYTES = 600

MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
        "pages": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file_name": pa.string(),
        "offset": pa.int64(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    date: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = 0,
    shard_bytes: int = 32 << 20,
    file_bytes: int = 16 << 20,
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to a WARC archive and return its manifest.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest id gets a response record and the rest get revisit records. A file
    exceeds ``file_bytes`` only if it holds a single page. Raises ``StorageError`` if the folder
    already contains a committed archive.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``urn:page:<id>``. Invalid URI
    characters are percent-encoded. Rows are deduplicated by id, rows with a null id are dropped, and
    other columns are ignored. Empty input produces a committed archive with no files.
    """
    spark = pages.sparkSession
    archive = Folder(spark, folder)
    if archive.exists(MANIFEST_FOLDER):
        raise StorageError(f"{folder} already holds an archive")
    rows = (
        pages.where("page_id IS NOT NULL")
        .selectExpr(
            "CAST(page_id AS long) AS page_id",
            "make_valid_utf8(url) AS url",
            "CAST(coalesce(html, '') AS binary) AS payload",
        )
        .withColumn("version", xxhash64("url", "payload"))
    )
    uri, date = archive.uri(), date.astimezone(UTC)

    def write_shards(batches: Batches) -> Batches:
        shards = groupby(iter_row_dicts(batches, step=32), itemgetter("shard"))
        entries = (
            entry
            for shard in shards
            for entry in _write_shard(*shard, uri, date, file_bytes)
        )
        return to_arrow_batches(entries, MANIFEST_SCHEMA)

    with workspace(spark) as save:
        layout = _plan_layout(rows, min_revisit_bytes, shard_bytes, save)
        manifest = _partition_by_shard(rows, layout).mapInArrow(
            write_shards, from_arrow_schema(MANIFEST_SCHEMA)
        )
        staging_dir = f"{MANIFEST_FOLDER}.{uuid.uuid4().hex}.open"
        save_result(manifest, join_path(folder, staging_dir))
    archive.publish(staging_dir, MANIFEST_FOLDER)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest, which lists each file's page range, size and digest."""
    manifest_path = join_path(folder, MANIFEST_FOLDER)
    if not is_write_complete(spark, manifest_path):
        raise StorageError(f"{folder} holds no finished archive")
    return read_parquet(spark, manifest_path, from_arrow_schema(MANIFEST_SCHEMA))


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read an archive as one row per page, with the ``file_name`` and ``offset`` of its record.

    Files are verified against the manifest, and records against their digests. A revisit has a null
    ``payload`` but the original's size and digest, and ``refers_to`` holds the original's page id.
    """
    manifest = read_manifest(spark, folder)
    uri = Folder(spark, folder).uri()
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_files(batches: Batches) -> Batches:
        records = (
            record
            for entry in iter_row_dicts(batches)
            for record in _read_file(entry, uri)
        )
        return to_arrow_batches(records, schema)

    return manifest.repartition(manifest.count() or 1).mapInArrow(
        read_files, from_arrow_schema(schema)
    )


def _plan_layout(
    rows: DataFrame, min_revisit_bytes: int, shard_bytes: int, save: SaveFn
) -> DataFrame:
    """Determine each page's ``version`` to write, its ``shard`` and, for revisits, its original."""
    metadata = struct(
        "version",
        unhex(sha2("payload", 256)).alias("digest"),
        octet_length("payload").cast("long").alias("size"),
        "url",
    )
    pages = save(
        rows.groupBy("page_id")
        .agg(F.min(metadata).alias("one"))
        .select("page_id", "one.*")
    )
    by_digest = pages.where(col("size") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min(struct("page_id", "url")).alias("first"), F.count("*").alias("n")
    )
    record_size_expr = f"size + {HEADER_BYTES}"
    with_originals = pages.join(save(originals.where("n > 1")), "digest", "left").drop(
        "digest", "url", "n"
    )
    running_totals = scan_in_order(
        with_originals, [], ["page_id"], {"weight": record_size_expr}
    )
    return save(
        running_totals.selectExpr(
            "page_id",
            "version",
            f"int((running_weight - ({record_size_expr})) DIV {shard_bytes:d}) AS shard",
            "nullif(first.page_id, page_id) AS original_id",
            "first.url AS original_url",
        )
    )


def _partition_by_shard(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Create one partition per shard, sorted so each page's layout row precedes its data rows.

    Only the first id of each shard is collected. These boundaries assign payloads to shards without
    a join, so payloads are shuffled only once.
    """
    first_ids = np.sort(
        layout.groupBy("shard").agg(F.min("page_id")).toArrow()[1].to_numpy()
    )
    bounds = rows.sparkSession.sparkContext.broadcast(first_ids)

    @arrow_udf("int")
    def assign_shard(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds.value, page_ids.to_numpy(), "right") - 1, pa.int32()
        )

    combined = layout.unionByName(rows, allowMissingColumns=True)
    partitioned = combined.withColumn("shard", assign_shard("page_id")).repartitionById(
        len(first_ids) or 1, "shard"
    )
    return partitioned.sortWithinPartitions("shard", "page_id", isnotnull("payload"))


def _write_shard(
    shard: int, rows: Iterable[dict], uri: str, date: datetime, file_bytes: int
) -> Iterator[dict]:
    """Write the files of one shard and yield a manifest row for each."""
    file_names = (
        f"pages-{shard:08d}-{file_index:04d}.warc.gz" for file_index in count()
    )
    file = _ArchiveFile(uri, next(file_names), date)
    for page_id, page_rows in groupby(rows, itemgetter("page_id")):
        layout_row = next(page_rows)
        row = next(row for row in page_rows if row["version"] == layout_row["version"])
        is_revisit = layout_row["original_id"] is not None
        original = (
            (layout_row["original_id"], layout_row["original_url"])
            if is_revisit
            else None
        )
        record = warc_records.build_page_record(
            page_id, row["url"], row["payload"], date, original
        )
        if file.pages and file.size + len(record) > file_bytes:
            yield file.commit()
            file = _ArchiveFile(uri, next(file_names), date)
        file.add_page(page_id, record)
    yield file.commit()


class _ArchiveFile:
    """A WARC file that is written to a unique temporary path and renamed on commit."""

    def __init__(self, uri: str, name: str, date: datetime):
        self._files, folder = pyarrow.fs.FileSystem.from_uri(uri)
        self._files.create_dir(folder)
        self._path = posixpath.join(folder, name)
        self._draft = posixpath.join(folder, f"_{name}.{uuid.uuid4().hex}.open")
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self._first = None
        self._last = None
        self.size = self.pages = 0
        self._write(warc_records.build_warcinfo_record(name, date))

    def add_page(self, page_id: int, record: bytes) -> None:
        self._write(record)
        self._first, self._last = self._first if self.pages else page_id, page_id
        self.pages += 1

    def commit(self) -> dict:
        self._stream.close()
        self._files.move(self._draft, self._path)
        name = posixpath.basename(self._path)
        digest = self._digest.hexdigest()
        values = (name, self._first, self._last, self.pages, self.size, digest)
        return dict(zip(MANIFEST_SCHEMA.names, values))

    def _write(self, record: bytes) -> None:
        self._stream.write(record)
        self._digest.update(record)
        self.size += len(record)


class _DigestingReader:
    """A stream wrapper that computes the SHA-256 digest of the bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.digest.update(data)
        return data


def _read_file(entry: dict, uri: str) -> Iterator[dict]:
    filesystem, folder = pyarrow.fs.FileSystem.from_uri(uri)
    name = entry["file_name"]
    with filesystem.open_input_stream(
        posixpath.join(folder, name), None, 1 << 20
    ) as stream:
        reader = _DigestingReader(stream)
        for offset, record in warc_records.iter_gzip_members(reader):
            if page := warc_records.parse_page(record):
                yield page | {"file_name": name, "offset": offset}
    if reader.digest.hexdigest() != entry["sha256"]:
        raise warc_records.DamagedArchiveError(
            f"{name} is not the file that the manifest lists"
        )
