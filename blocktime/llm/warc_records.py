"""Encode and decode WARC 1.1 records (ISO 28500). Each record is a separate gzip member to allow byte-range reads."""

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_NO_URL = "about:blank"
_SCAN_BYTES = 2**16


class Record(NamedTuple):
    """A WARC record. A revisit record has no `payload`, only the size and digest of the `refers_to` page's payload."""

    page_id: int | None
    target_uri: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def percent_encode_url(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters so that the URL is safe in a header."""
    return quote(url, safe=string.punctuation) if url else _NO_URL


def encode_record(record: Record, date: str, compression_level: int) -> bytes:
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": record.target_uri,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if record.record_type == REVISIT:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(record.refers_to, record.payload_digest),
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": record.refers_to,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    raw_record = (
        _encode_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(raw_record, compression_level, mtime=0)


def decode_record(member: bytes) -> Record:
    """Decompress and parse a record, validating its checksum, length and payload digest."""
    return _parse(gzip.decompress(member))


def scan_records(archive: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield `(offset, length, record)` for each gzip member in an archive."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(_SCAN_BYTES)):
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            parts.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, _parse(b"".join(parts))
        offset += length


def _parse(raw_record: bytes) -> Record:
    """Parse an uncompressed record. The payload is the HTTP body, or the entire content block for non-HTTP records."""
    headers, body = _parse_headers(raw_record)
    if (
        not raw_record.startswith(b"WARC/")
        or body[int(headers["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError("the bytes are not one whole WARC record")
    block = body.removesuffix(_BLANK_LINE)
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _parse_headers(block) if is_http else ({}, block)
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    uri = headers.get("warc-target-uri", _NO_URL)
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if headers["warc-type"] == REVISIT:
        return Record(
            page_id,
            uri,
            REVISIT,
            refers_to,
            int(http_headers.get("content-length", 0)),
            expected_digest,
            None,
        )
    if (
        digest := compute_payload_digest(payload)
    ) != expected_digest and algorithm == "sha1":
        raise ValueError(f"the payload of {uri} does not match its digest")
    return Record(
        page_id, uri, headers["warc-type"], None, len(payload), digest, payload
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _encode_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body
