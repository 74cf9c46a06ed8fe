"""Pure-Python reference implementation of the archive jobs, with an independent CSV parser."""

import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow.parquet as pq

from blocktime.schema import RAW_LAYOUT
from blocktime.sources.tables import table_path

_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"|([^,\n]*?))(,|\r?\n|\Z)')


def split_records(text: str) -> list[list[str]]:
    records, fields, record_start, pos = [], [], 0, 0
    while pos < len(text) or fields:
        match = _FIELD.match(text, pos)
        fields.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        pos = match.end()
        if match[3] != ",":
            if text[record_start:pos].strip(" \r\n"):
                records.append(fields)
            fields, record_start = [], pos
    return records


@dataclass
class Download:
    path: str
    modified_at: datetime
    status: str = "unreadable"
    members: list[tuple[str, int]] = field(default_factory=list)
    chosen: int | None = None
    header: list[str] = field(default_factory=list)
    records: list[list[str]] = field(default_factory=list)

    @property
    def flights(self) -> dict[int, tuple]:
        """The eleven flight fields of each record with enough columns, keyed by record number."""
        return {
            record_no: tuple(
                fields[raw_field.position] or None for raw_field in RAW_LAYOUT
            )
            for record_no, fields in enumerate(self.records, 1)
            if len(fields) >= 44
        }


def parse_download(
    file_path: str, modified_at: datetime | None, content: bytes
) -> Download:
    download = Download(file_path, modified_at)
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            (member.filename, archive.read(member)) for member in archive.infolist()
        ]
    except zipfile.BadZipFile:
        return download
    download.status, download.members = "no_member", [
        (name, len(data)) for name, data in members
    ]
    for member_no, (name, data) in enumerate(members, 1):
        if name == file_path.split("/")[-1].replace(".zip", ".csv"):
            download.status, download.chosen = "ok", member_no
            download.header, *download.records = split_records(
                data.decode("utf-8-sig", "replace")
            ) or [[]]
    return download


def read_downloads(data_dir: str) -> list[Download]:
    return [
        parse_download(**row)
        for row in pq.read_table(table_path(data_dir, "flight_archives")).to_pylist()
    ]


def to_flight_lines(downloads: list[Download]) -> list[tuple]:
    """Convert the flight records to `flight_lines` rows, quoting every field."""

    def quote_field(text: str | None) -> str:
        return '"' + (text or "").replace('"', '""') + '"'

    return [
        (d.path, line_no, ",".join(map(quote_field, fields)))
        for d in downloads
        for line_no, fields in d.flights.items()
    ]
