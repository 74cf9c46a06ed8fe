import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from blocktime.llm import warc
from blocktime.llm.queries import archived_pages
from blocktime.llm.tables import CORPUS_SCHEMAS
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, generate_text, read_table_rows

PAGE_SCHEMA = CORPUS_SCHEMAS["pages"]
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
# Synthetic pages, including WARC header and record injection attempts.
EDGE_CASE_PAGES = [
    (1, "https://example.org/a", "<p>é</p>"),
    (2, "https://example.org/é b\r\nWARC-Type: revisit", "<p>é</p>"),
    (2, None, "<p>é</p>"),
    (None, "", "<p>é</p>"),
    (3, None, None),
    (4, "https://example.org/empty", ""),
    (5, "https://example.org/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (6, "https://example.org/long", generate_text(6, 200_000)),
    (None, "https://example.org/nameless", "alone"),
]


def reference_report(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    report = []
    for page_id, payload in payloads:
        max_id = max(
            (
                other_id
                for other_id, body in payloads
                if body == payload and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None)
            if max_id == page_id or len(payload) < min_revisit_bytes
            else ("revisit", max_id)
        )
        report.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return report


def test_query_reads_back_every_page(spark, corpus_dir):
    expected = reference_report(
        read_table_rows(corpus_dir, "pages", "page_id", "url", "html")
    )
    assert_same_rows(archived_pages(spark, corpus_dir), expected)


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    folder = str(tmp_path / "crawl 100%")
    index = warc.write_warc(
        make_documents(spark, EDGE_CASE_PAGES, PAGE_SCHEMA), folder, min_revisit_bytes
    )
    records = warc.read_warc(index, folder)
    assert_same_rows(
        records.select(*REPORT_COLUMNS),
        reference_report(EDGE_CASE_PAGES, min_revisit_bytes),
    )
    assert_same_rows(
        index.select("page_id", "url"), [page[:2] for page in EDGE_CASE_PAGES]
    )
    stored_payloads = {
        bytes(row.payload)
        for row in records.filter("record_type = 'response'").collect()
    }
    assert stored_payloads == {(html or "").encode() for _, _, html in EDGE_CASE_PAGES}
    assert records.filter("record_type = 'revisit' AND payload IS NOT NULL").isEmpty()


def test_reads_only_selected_byte_ranges(spark, tmp_path):
    pages = [(n, f"https://example.org/{n}", generate_text(n, 300)) for n in range(60)]
    folder = tmp_path / "crawl"
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    single_partition_df = make_documents(spark, pages, PAGE_SCHEMA).coalesce(1)
    index = warc.write_warc(
        single_partition_df, str(folder), captured_at=captured_at, file_bytes=20_000
    )
    locations = {row.page_id: row for row in index.collect()}
    archive = folder / locations[1].file
    assert len({location.file for location in locations.values()}) > 2
    assert gzip.decompress(archive.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    assert b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n" in gzip.decompress(
        archive.read_bytes()
    )

    # Corrupt one record and add an orphan file to simulate output from a lost task.
    data = bytearray(archive.read_bytes())
    data[locations[1].offset + locations[1].length - 6] ^= 1
    archive.write_bytes(data)
    (archive.parent / "stray.warc.gz").write_bytes(data)
    even_pages = warc.read_warc(
        index.filter("page_id % 2 = 0"), str(folder), request_bytes=4000
    )
    assert_same_rows(
        even_pages.select("page_id", "target_uri", "payload"),
        [(n, url, html.encode()) for n, url, html in pages[::2]],
    )
    with pytest.raises(PythonException, match="CRC"):
        warc.read_warc(index, str(folder)).collect()
    with pytest.raises(FileExistsError):
        warc.write_warc(make_documents(spark, pages, PAGE_SCHEMA), str(folder))


def test_indexes_third_party_archives(spark, tmp_path):
    def make_gzip_member(block: bytes, *headers: str) -> bytes:
        header_text = "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        )
        return gzip.compress(header_text.encode() + block + b"\r\n\r\n")

    body = generate_text(0, 60_000).encode()
    common_headers = (
        "WARC-Target-URI: http://example.org/",
        "Content-Type: application/http",
    )
    members = [
        make_gzip_member(b"software: made up", "WARC-Type: warcinfo"),
        make_gzip_member(
            b"GET / HTTP/1.1\r\n\r\n", "WARC-Type: request", *common_headers
        ),
        make_gzip_member(
            b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body,
            "WARC-Type: response",
            *common_headers,
        ),
    ]
    folder = tmp_path / "crawl"
    written_index = warc.write_warc(
        make_documents(spark, EDGE_CASE_PAGES, PAGE_SCHEMA), str(folder)
    )
    (folder / "other.warc.gz").write_bytes(b"".join(members))
    index = warc.index_archives(spark, str(folder))
    assert_same_rows(
        index.filter("file != 'other.warc.gz'").drop("url"),
        written_index.drop("url").collect(),
    )
    records = warc.read_warc(
        index.filter("file = 'other.warc.gz'"), str(folder)
    ).select("record_type", "payload")
    assert_same_rows(
        records,
        [("warcinfo", b"software: made up"), ("request", b""), ("response", body)],
    )


def test_coalesce_ranges_respects_gap_and_size_limits():
    locations = [
        warc.RecordLocation("f", *span)
        for span in [
            (0, 10),
            (10, 10),
            (25, 10),
            (41, 10),
            (51, 30),
            (81, 99),
            (180, 1),
        ]
    ]
    requests = warc.coalesce_ranges(locations, max_gap_bytes=5, request_bytes=40)
    assert [[location.offset for location in request] for request in requests] == [
        [0, 10, 25],
        [41, 51],
        [81],
        [180],
    ]
