"""Read and write web pages in indexed WARC archives.

The writer stores the file, offset, length, URL and digest of every record in a Parquet index. To read, select index
rows with any filter or join; they are sorted by file and offset, and nearby records are fetched in one range request.

The index also acts as the commit manifest. Each task attempt writes its own files, and only files from attempts that
Spark committed are indexed, so failed or retried tasks are invisible to readers. Spark does not support range reads,
so tasks access the archives through this library's storage client.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blocktime import files
from blocktime.llm.arrays import iter_rows, to_record_batches
from blocktime.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Record,
    percent_encode_url,
    decode_record,
    compute_payload_digest,
    encode_record,
    scan_records,
)
from blocktime.operators.skew import join_lookup
from blocktime.sources.storage import Storage
from blocktime.sources.tree import list_tree
from blocktime.tuning import repartition_without_coalescing

FILE_BYTES = 2**30
MAX_GAP_BYTES = 64 * 2**10
REQUEST_BYTES = 8 * 2**20

_REQUESTS_PER_STRIPE = 4
_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    zip(
        Record._fields,
        [
            pa.int64(),
            pa.string(),
            pa.string(),
            pa.int64(),
            pa.int64(),
            pa.string(),
            pa.binary(),
        ],
    )
)


class RecordLocation(NamedTuple):
    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def write_warc(
    pages: DataFrame,
    warc_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory, and return the index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response record and the others as revisit records. Null html becomes an empty payload, a null or empty URL becomes
    about:blank, and a null id sorts before all others. Duplicate rows produce duplicate records. Payloads may be any
    size, extra columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    files.require_absent(spark, warc_dir)
    storage, warc_dir = Storage(spark), files.qualify_path(spark, warc_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _member(*page, date, compression_level) for page in iter_rows(batches)
        )
        return to_record_batches(
            _write_files(members, storage, warc_dir, file_bytes), _INDEX_SCHEMA
        )

    index = _with_revisit_references(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{warc_dir}/index")
    return read_index(spark, warc_dir)


def read_index(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Read the Parquet index, which has one row per record.

    Columns: `file` (relative to `warc_dir`), `offset`, `length`, `url`, `payload_digest`, `page_id`, `record_type`.
    """
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{warc_dir}/index"
    )


def index_archives(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Index externally written .warc.gz files under `warc_dir`. They must have one gzip member per record.

    Each file is streamed by a single task. Persist the result, and pass subsets of it to `read_warc`.
    """
    storage = Storage(spark)

    def iter_index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file_path, location in iter_rows(batches):
            with storage.opened(location) as archive:
                for *byte_range, record in scan_records(archive):
                    yield file_path, *byte_range, record.target_uri, record.payload_digest, record.page_id, record.record_type

    archives = (
        list_tree(spark, warc_dir)
        .where("endswith(file_path, '.warc.gz')")
        .select("file_path", "location")
    )
    repartitioned = repartition_without_coalescing(archives, "file_path")
    return repartitioned.mapInArrow(
        lambda batches: to_record_batches(iter_index_rows(batches), _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    )


def read_warc(
    index: DataFrame,
    warc_dir: str,
    max_gap_bytes: int = MAX_GAP_BYTES,
    request_bytes: int = REQUEST_BYTES,
) -> DataFrame:
    """Read the `Record` for each row of `index`. All returned values come from the archive.

    A corrupt record fails the job. Large files are split into stripes that are read by multiple tasks.
    """
    storage, warc_dir = Storage(index.sparkSession), files.qualify_path(
        index.sparkSession, warc_dir
    )

    def fetch_records(locations: Iterable[RecordLocation]) -> Iterator[Record]:
        filesystem, root = storage.locate(warc_dir)
        for file_path, file_locations in groupby(locations, attrgetter("file")):
            with filesystem.open_input_file(f"{root}/{file_path}") as archive:
                for request in coalesce_ranges(
                    file_locations, max_gap_bytes, request_bytes
                ):
                    start = request[0].offset
                    data = archive.read_at(request[-1].end - start, start)
                    yield from (
                        decode_record(data[loc.offset - start : loc.end - start])
                        for loc in request
                    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            fetch_records(map(RecordLocation._make, iter_rows(batches))),
            _RECORDS_SCHEMA,
        )

    stripe = F.expr(f"offset DIV {_REQUESTS_PER_STRIPE * request_bytes:d}")
    locations = repartition_without_coalescing(
        index.select(*RecordLocation._fields), "file", stripe
    ).sortWithinPartitions("file", "offset")
    return locations.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def coalesce_ranges(
    locations: Iterable[RecordLocation], max_gap_bytes: int, request_bytes: int
) -> Iterator[list[RecordLocation]]:
    """Group one file's sorted record locations into range requests, limited by `max_gap_bytes` and `request_bytes`."""
    request: list[RecordLocation] = []
    for loc in locations:
        if request:
            gap = loc.offset - request[-1].end
            size = loc.end - request[0].offset
            if gap > max_gap_bytes or size > request_bytes:
                yield request
                request = []
        request.append(loc)
    if request:
        yield request


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `refers_to`, the id of the canonical page for each duplicate payload.

    The aggregation groups by hash rather than by payload, and only duplicate hashes are joined back.
    """
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.withColumn("content", F.sha2("payload", 256))
    duplicate_hashes = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    return join_lookup(
        payloads, duplicate_hashes.drop("pages"), ["content"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id <=> original, NULL, original) AS refers_to",
    )


def _member(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
    compression_level: int,
) -> tuple[bytes, tuple]:
    """Encode a page as a gzip member, and return it with its index fields, excluding the record location."""
    record_type, stored_payload = (
        (RESPONSE, payload) if refers_to is None else (REVISIT, None)
    )
    record = Record(
        page_id,
        percent_encode_url(url),
        record_type,
        refers_to,
        len(payload),
        compute_payload_digest(payload),
        stored_payload,
    )
    return encode_record(record, date, compression_level), (
        url,
        record.payload_digest,
        page_id,
        record_type,
    )


def _write_files(
    members: Iterator[tuple], storage: Storage, warc_dir: str, file_bytes: int
) -> Iterator[tuple]:
    """Write the records, rolling over to a new file at about `file_bytes`, and yield their index rows."""
    for first in members:
        file_path = (
            f"archives/{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        )
        offset = 0
        with storage.created(f"{warc_dir}/{file_path}") as archive:
            for member, index_fields in chain([first], members):
                yield file_path, offset, len(member), *index_fields
                offset += archive.write(member)
                if offset >= file_bytes:
                    break
