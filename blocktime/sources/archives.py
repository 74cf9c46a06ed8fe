"""Read the raw download archives and extract them on the executors.

An archive DataFrame has one row per file: `file_path` (relative, `/`-separated), `modified_at`, and either a `location`
to stream from or, for files stored in a table, the binary `content`. Deflate streams are not splittable, so each file
is processed by a single task. Records are emitted in bounded batches regardless of file size.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blocktime.schema import FLIGHT_COLUMNS, RAW_LAYOUT, RawField
from blocktime.sources.raw_csv import RecordBlock
from blocktime.sources.storage import Storage
from blocktime.sources.tree import list_tree
from blocktime.sources.zip_archive import (
    UNREADABLE,
    USABLE,
    Archive,
    CorruptMemberError,
)
from blocktime.tuning import repartition_without_coalescing

SHORT = "short"
RAGGED = "ragged"
UNKNOWN_LAYOUT = "unknown_layout"

# Filter predicates for the output of `unpack`.
FILE_ROW = "record_no = 0"
FLIGHT_ROW = f"record_no > 0 AND status != '{SHORT}'"
INVALID_ROW = f"status != '{USABLE}'"
DROPPED_ROW = f"status NOT IN ('{USABLE}', '{RAGGED}')"

_BATCH_BYTES = 8 * 2**20
_BATCH_ROWS = 20_000

_UNPACKED_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("record_no", pa.int64()),
        ("status", pa.string()),
        ("field_count", pa.int32()),
        ("header_fields", pa.int32()),
        ("fields", pa.list_(pa.string())),
        ("kept", pa.int64()),
        ("rejected", pa.int64()),
        ("lines_written", pa.int64()),
        *((name, pa.string()) for name in FLIGHT_COLUMNS),
    ]
)
_HEADERS_SCHEMA = pa.schema(
    [("file_path", pa.string()), ("header", pa.list_(pa.string()))]
)
_MEMBERS_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("member_no", pa.int32()),
        ("member_name", pa.string()),
        ("size_bytes", pa.int64()),
        ("chosen", pa.bool_()),
    ]
)


def read_archive_tree(
    spark: SparkSession, root_dir: str, ignore: str | None = None
) -> DataFrame:
    """List all files under `root_dir`, regardless of name or size, as an archive DataFrame without opening them.

    Files whose relative path contains a match for the `ignore` regex, such as incomplete transfers, are
    never opened. They are still reported, with status `ignored`.
    """
    listing = list_tree(spark, root_dir)
    if ignore is None:
        return listing
    return listing.withColumn(
        "location", F.when(~F.col("file_path").rlike(ignore), F.col("location"))
    )


def unpack(
    archives: DataFrame,
    layout: Sequence[RawField] = RAW_LAYOUT,
    sound_records: bool = True,
    by_header: bool = False,
) -> DataFrame:
    """Extract each file once, producing a file summary row and one row per record after the header.

    The summary row has `record_no` 0, a `status` of `ok`, `unreadable` or `no_member`, and `kept` and `rejected`
    counts. A record's status is `short` if it ends before the last position in `layout`, `ragged` if its field count
    differs from the header's, and `ok` otherwise. All but short records include the eleven flight columns as strings;
    malformed records include their raw `fields`. If `sound_records` is False, `ok` records are counted but not emitted.

    If `by_header` is True, the positions of the `layout` columns are resolved from each file's header. A file
    missing any of them yields no records and has status `unknown_layout`.

    If `archives` has a `csv_path` column, each usable file's flight records are also written to that path as they
    are parsed, and its summary row reports `lines_written`. The checksum is then verified only at the end: a file
    that fails leaves no CSV, but the caller must drop the record rows already emitted for it.
    """
    fixed_positions = [field.position for field in layout]
    storage = Storage(archives.sparkSession)
    writes_csv = "csv_path" in archives.columns

    def parse_archive(
        archive: Archive, summary: dict, csv_path: str | None
    ) -> Iterator[pa.Table | dict]:
        member = archive.open_csv()
        positions = (
            _resolve_header_positions(member.header, layout)
            if by_header and member.header
            else fixed_positions
        )
        if None in positions:
            yield summary | {"status": UNKNOWN_LAYOUT, "fields": member.header}
            return
        rejected = lines_written = 0
        with storage.created(csv_path) if csv_path else nullcontext() as csv_file:
            for block in member.blocks(positions):
                if csv_path:
                    csv_file.write(lines := block.as_csv(positions))
                    lines_written += lines.count(b"\n")
                if sound_records:
                    yield _build_valid_rows(
                        block, archive.file_path, len(member.header)
                    )
                if block.irregular:
                    yield _build_invalid_rows(
                        block, archive.file_path, len(member.header), positions
                    )
                    rejected += sum(
                        len(fields) <= max(positions)
                        for fields in block.irregular.values()
                    )
        yield summary | {
            "kept": member.records_read - rejected,
            "rejected": rejected,
            "lines_written": lines_written,
        }

    def extract_rows(archive: Archive, file: dict) -> Iterator[pa.Table | dict]:
        summary = {
            "file_path": archive.file_path,
            "record_no": 0,
            "status": archive.status,
            "kept": 0,
            "rejected": 0,
        }
        try:
            yield from (
                parse_archive(archive, summary, file.get("csv_path"))
                if archive.status == USABLE
                else [summary]
            )
        except CorruptMemberError:
            yield summary | {"status": UNREADABLE}

    unpacked = _map_archives(
        archives, extract_rows, _UNPACKED_SCHEMA, check_first=not writes_csv
    )
    unpacked = unpacked.withColumns(
        {name: F.expr(f"nullif({name}, '')") for name in FLIGHT_COLUMNS}
    )
    return unpacked if writes_csv else unpacked.drop("lines_written")


def _build_valid_rows(
    block: RecordBlock, file_path: str, header_width: int
) -> pa.Table:
    constants = {
        "file_path": file_path,
        "status": USABLE,
        "field_count": header_width,
        "header_fields": header_width,
    }
    scalars = (
        pa.scalar(value, _UNPACKED_SCHEMA.field(name).type)
        for name, value in constants.items()
    )
    columns = [
        *(pa.repeat(scalar, len(block.numbers)) for scalar in scalars),
        block.numbers,
        *block.picked.columns,
    ]
    return pa.table(columns, [*constants, "record_no", *FLIGHT_COLUMNS])


def _build_invalid_rows(
    block: RecordBlock, file_path: str, header_width: int, positions: Sequence[int]
) -> pa.Table:
    def build_row(record_no: int, fields: list[str]) -> dict:
        row = {"file_path": file_path, "record_no": record_no, "fields": fields}
        row |= {"field_count": len(fields), "header_fields": header_width}
        if len(fields) <= max(positions):
            return row | {"status": SHORT}
        return (
            row
            | {"status": RAGGED}
            | {name: fields[index] for name, index in zip(FLIGHT_COLUMNS, positions)}
        )

    return pa.Table.from_pylist(
        [build_row(*record) for record in block.irregular.items()], _UNPACKED_SCHEMA
    )


def _resolve_header_positions(
    header: list[str], layout: Sequence[RawField]
) -> list[int | None]:
    """Find each `layout` column's index, ignoring case. For duplicates, use the one nearest the expected position."""
    names = [name.lower() for name in header]

    def find_position(field: RawField) -> int | None:
        matching_indices = (
            index for index, name in enumerate(names) if name == field.header.lower()
        )
        return min(
            matching_indices,
            key=lambda index: abs(index - field.position),
            default=None,
        )

    return list(map(find_position, layout))


def read_headers(archives: DataFrame) -> DataFrame:
    """Read each usable file's `header` fields without parsing its records. An empty member has no fields."""

    def extract_header(archive: Archive, _: dict) -> Iterator[dict]:
        if archive.status == USABLE:
            yield {"file_path": archive.file_path, "header": archive.open_csv().header}

    return _map_archives(archives, extract_header, _HEADERS_SCHEMA)


def read_members(archives: DataFrame) -> DataFrame:
    """List the members of each valid ZIP archive in stored order, flagging the one selected for ingestion."""

    def list_members(archive: Archive, _: dict) -> Iterator[dict]:
        for member_no, member in enumerate(archive.members, 1):
            yield {
                "file_path": archive.file_path,
                "member_no": member_no,
                "member_name": member.filename,
                "size_bytes": member.file_size,
                "chosen": member is archive.chosen,
            }

    return _map_archives(archives, list_members, _MEMBERS_SCHEMA)


def _map_archives(
    archives: DataFrame,
    extract_rows: Callable[[Archive, dict], Iterator[pa.Table | dict]],
    schema: pa.Schema,
    check_first: bool = True,
) -> DataFrame:
    """Apply `extract_rows` to each archive on the executors, buffering its tables and rows into bounded batches."""
    storage = Storage(archives.sparkSession)
    if "location" in archives.columns:
        archives = repartition_without_coalescing(archives, "file_path")

    def open_content(file: dict) -> AbstractContextManager:
        if "content" in file:
            return io.BytesIO(file["content"])
        return storage.opened(file["location"]) if file["location"] else nullcontext()

    def build_batches(tables: list[pa.Table], rows: list[dict]) -> list[pa.RecordBatch]:
        chunks = [pa.Table.from_pylist(rows, schema), *tables]
        return (
            pa.concat_tables(chunks, promote_options="default")
            .combine_chunks()
            .to_batches()
        )

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table | dict]:
        for batch in batches:
            for file in batch.to_pylist():
                with open_content(file) as content:
                    yield from extract_rows(
                        Archive(file["file_path"], content, check_first), file
                    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables, rows, buffered_bytes = [], [], 0
        for chunk in iter_chunks(batches):
            if isinstance(chunk, dict):
                rows.append(chunk)
            else:
                tables.append(chunk)
                buffered_bytes += chunk.get_total_buffer_size()
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield from build_batches(tables, rows)
                tables, rows, buffered_bytes = [], [], 0
        yield from build_batches(tables, rows)

    return archives.drop("modified_at").mapInArrow(
        process_partition, from_arrow_schema(schema)
    )
