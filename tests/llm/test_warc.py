"""Test that WARC archives round-trip synthetic pages and are byte-identical across runs."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.errors import PythonException

from blotter.errors import StorageError
from blotter.llm import warc_records
from blotter.llm.jobs import archived_pages
from blotter.llm.tables import SCHEMAS, read_table
from blotter.llm.warc import UNKNOWN_DATE, read_archive, write_archive
from blotter.sources.local import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, add_conflicting_columns
from tests.support import assert_same_rows, collect_rows, settings

SIZE_LIMITS = {"shard_bytes": 60_000, "file_bytes": 9_000}
RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_records(pages, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, html in sorted(
        {(row[0], row[2]) for row in pages if row[0] is not None}
    ):
        payload = (html or "").encode()
        is_revisit_eligible = len(payload) >= min_revisit_bytes
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if is_revisit_eligible
            else page_id
        )
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_reference


def read_archive_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def pages():
    generator = TextGenerator(10)
    forged_header = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
    )
    bodies = [
        *EDGE_CASE_TEXTS * 2,
        forged_header,
        generator.text(30_000),
        *["<p>not found</p>"] * 60,
    ]
    bodies += [generator.text(200) for _ in range(90)]
    urls = [
        None,
        "",
        "https://example.org/ä b\r\nWARC-Type: x",
        "https://example.org/?q=1#top",
    ]
    ids = generator.sample(range(-300, 300), len(bodies))
    rows = [
        (page_id, generator.choice(urls), body) for page_id, body in zip(ids, bodies)
    ]
    return [*rows, *rows[:20], (None, None, "lost")]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    df = add_conflicting_columns(create_local_df(spark, pages, SCHEMAS["pages"]))
    return (
        archive_dir,
        write_archive(df, str(archive_dir), **SIZE_LIMITS)
        .orderBy("file_name")
        .collect(),
    )


def test_pages_round_trip(spark, pages, archive):
    records = read_archive(spark, str(archive[0]))
    assert_same_rows(records[RECORD_COLUMNS], expected_records(pages))
    bodies = {row[0]: (row[2] or "").encode() for row in pages}
    files = read_archive_files(archive[0])
    for row in records.filter("record_type = 'response'").collect():
        member = zlib.decompressobj(31).decompress(files[row.file_name][row.offset :])
        assert row.payload == bodies[row.page_id] and member.endswith(
            row.payload + b"\r\n\r\n"
        )


def test_files_are_sorted_size_limited_and_listed_in_manifest(archive):
    archive_dir, manifest = archive
    files = read_archive_files(archive_dir)
    assert [entry.file_name for entry in manifest] == list(files)
    assert not list(archive_dir.glob("*.open"))
    assert len(files) > len({name.split("-")[1] for name in files}) > 2
    assert all(a.last_page_id < b.first_page_id for a, b in zip(manifest, manifest[1:]))
    for entry in manifest:
        content = files[entry.file_name]
        assert (entry.bytes, entry.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        assert entry.bytes <= SIZE_LIMITS["file_bytes"] or entry.pages == 1
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )


def test_rerun_with_different_partitioning_is_byte_identical(
    spark, pages, archive, tmp_path, monkeypatch
):
    monkeypatch.setattr("blotter.llm.exchange.BROADCAST_BYTES", 0)
    (tmp_path / archive[1][0].file_name).write_bytes(b"left by a run that was stopped")
    with pytest.raises(StorageError):
        read_archive(spark, str(tmp_path))
    df = create_local_df(spark, pages[::-1], SCHEMAS["pages"]).repartition(11)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_archive(df, tmp_path.as_uri(), **SIZE_LIMITS)
    assert read_archive_files(tmp_path) == read_archive_files(archive[0])
    with pytest.raises(StorageError):
        write_archive(df, str(tmp_path))


def test_skips_revisit_records_for_small_payloads_and_detects_modified_file(
    spark, pages, tmp_path
):
    write_archive(
        create_local_df(spark, pages, SCHEMAS["pages"]),
        str(tmp_path),
        min_revisit_bytes=16,
    )
    assert_same_rows(
        read_archive(spark, str(tmp_path))[RECORD_COLUMNS], expected_records(pages, 16)
    )
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(
        path.read_bytes() + warc_records.build_page_record(999, None, b"", UNKNOWN_DATE)
    )
    with pytest.raises(PythonException, match="not the file that the manifest lists"):
        read_archive(spark, str(tmp_path)).collect()


def test_rejects_corrupt_records():
    member = warc_records.build_page_record(1, None, b"payload", UNKNOWN_DATE)
    with pytest.raises(warc_records.DamagedArchiveError):
        list(warc_records.iter_gzip_members(io.BytesIO(member[:-5])))
    with pytest.raises(warc_records.DamagedArchiveError):
        warc_records.parse_page(gzip.decompress(member).replace(b"payload", b"paylOad"))


@pytest.mark.parametrize("rows", [[], [(1, "a", "one"), (1, "b", "another")]])
def test_empty_input_and_duplicate_ids(spark, tmp_path, rows):
    write_archive(create_local_df(spark, rows, SCHEMAS["pages"]), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == len(rows[:1])


def test_job_archives_full_table(spark, medium_dir):
    pages = collect_rows(read_table(spark, medium_dir, "pages"))
    assert_same_rows(
        archived_pages(spark, medium_dir)[RECORD_COLUMNS], expected_records(pages)
    )
