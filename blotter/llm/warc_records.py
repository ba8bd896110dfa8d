"""Build and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1"
NEWLINE = b"\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension fields that store the source table's page ids in the archive.
PAGE_ID = "WARC-Page-ID"
ORIGINAL_PAGE_ID = "WARC-Refers-To-Page-ID"
# Characters exempt from percent-encoding, in addition to letters, digits and "_.-~".
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

GZIP_WBITS = 31
COMPRESSION_LEVEL = 3
READ_BYTES = 1 << 14


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or its content does not match its digests."""


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(file_name: str, date: datetime) -> bytes:
    """Build the compressed ``warcinfo`` record that starts each file."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = _encode_headers({"software": "blotter", "format": "WARC File Format 1.1"})
    return _record(
        "warcinfo", _record_id(file_name, date.isoformat()), date, fields, block
    )


def build_page_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    date: datetime,
    original: tuple[int, str | None] | None = None,
) -> bytes:
    """Build a compressed response record, or a revisit record if ``original`` (id, URL) is given.

    Record ids are derived from the content, so the same page always produces the same bytes.
    """
    digest = sha1_base32(payload)
    uri = _target_uri(page_id, url)
    fields = {
        "WARC-Target-URI": uri,
        PAGE_ID: page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    head = b"HTTP/1.1 200 OK" + NEWLINE + _encode_headers(http_headers) + NEWLINE
    record_id = _record_id(page_id, uri, digest)
    if original is None:
        return _record("response", record_id, date, fields, head + payload)
    fields |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original[0], _target_uri(*original), digest),
        "WARC-Refers-To-Target-URI": _target_uri(*original),
        "WARC-Refers-To-Date": _format_date(date),
        ORIGINAL_PAGE_ID: original[0],
    }
    return _record("revisit", record_id, date, fields, head)


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the byte offset and decompressed content of each gzip member in a stream."""
    position, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        start = position
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            chunk = buffer or stream.read(READ_BYTES)
            if not chunk:
                raise DamagedArchiveError(f"the record at byte {start} is cut short")
            parts.append(decompressor.decompress(chunk))
            buffer = decompressor.unused_data
            position += len(chunk) - len(buffer)
        yield start, b"".join(parts)


def parse_page(record: bytes) -> dict | None:
    """Parse a response or revisit record and verify its digests. Return None for other types."""
    version, fields, body = _split_head(record)
    block = body[: int(fields["content-length"])]
    if version != VERSION or body[len(block) :] != 2 * NEWLINE:
        raise DamagedArchiveError("a record does not have the length that it states")
    if fields["warc-block-digest"] != f"sha1:{sha1_base32(block)}":
        raise DamagedArchiveError(
            f"{fields['warc-record-id']} does not match its block digest"
        )
    if fields["warc-type"] not in ("response", "revisit"):
        return None

    _, http_headers, payload = _split_head(block)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_revisit = fields["warc-type"] == "revisit"
    if not is_revisit and digest != sha1_base32(payload):
        raise DamagedArchiveError(
            f"{fields['warc-record-id']} does not match its payload digest"
        )
    return {
        "page_id": int(fields[PAGE_ID.lower()]),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": int(fields[ORIGINAL_PAGE_ID.lower()]) if is_revisit else None,
        "payload_bytes": (
            int(http_headers["content-length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _record(
    record_type: str, record_id: str, date: datetime, fields: dict, block: bytes
) -> bytes:
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": _format_date(date),
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    record = b"".join(
        [VERSION, NEWLINE, _encode_headers(header), NEWLINE, block, NEWLINE, NEWLINE]
    )
    return zlib.compress(record, COMPRESSION_LEVEL, GZIP_WBITS)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _format_date(date: datetime) -> str:
    return date.isoformat(timespec="seconds")[:19] + "Z"


def _target_uri(page_id: int, url: str | None) -> str:
    return quote(url, URI_SAFE_CHARS) if url else f"urn:page:{page_id}"


def _encode_headers(fields: dict) -> bytes:
    return "".join([f"{name}: {value}\r\n" for name, value in fields.items()]).encode()


def _split_head(message: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Split a message into its start line, headers keyed by lowercase name, and body."""
    head, _, body = message.partition(2 * NEWLINE)
    start_line, _, header_lines = head.partition(NEWLINE)
    fields = (line.partition(":") for line in header_lines.decode().split("\r\n"))
    return start_line, {name.lower(): value.strip() for name, _, value in fields}, body
