"""Test the archive jobs against a pure Python reference implementation, using synthetic corrupt files."""

import io
import os
import zipfile
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from blocktime.catalog import QUERIES
from blocktime.plain_sql import load_plain_sql
from blocktime.plans.ingest.archive_audit import (
    LayoutError,
    check_headers,
    quarantine_records,
)
from blocktime.plans.ingest.archive_csv import (
    filter_archives,
    ingest_archives,
    write_manifest,
)
from blocktime.plans.ingest.resends import (
    compute_record_overlap,
    load_latest_deliveries,
)
from blocktime.plans.ingest.resumable import ResumableIngest
from blocktime.plans.rankings import end_to_end
from blocktime.plans.rankings.reports import AIRPORT_REPORT, Report, run_report
from blocktime.schema import FLIGHT_OUTCOME, RAW_LAYOUT
from blocktime.sinks.serving import CARRIERS_FROM_ORIGIN, ServingTable
from blocktime.sinks.versioned import VersionedTable
from blocktime.sources import storage
from blocktime.sources.archives import (
    FLIGHT_ROW,
    read_archive_tree,
    read_members,
    unpack,
)
from blocktime.sources.restore import restore_archives
from blocktime.sources.tree import list_tree
from blocktime.sources.zip_archive import Archive
from blocktime.streaming.downloads import ArchiveIngest
from tests.archive_model import (
    read_downloads,
    parse_download,
    to_flight_lines,
    split_records,
)
from tests.comparing import assert_same_rows, duckdb_rows, collect_sorted_rows
from tests.datasets import (
    GOLDEN_LINES,
    to_csv_text,
    make_dataframe,
    parse_utc_timestamp,
    make_edge_case_files,
    make_raw_csv,
    write_dataset,
    write_files,
    make_zip,
)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tree(tmp_path) -> str:
    return write_files(tmp_path / "down loads", make_edge_case_files())


def test_ingest(spark, data_dir):
    expected = [
        (d.path, record_no, *fields)
        for d in read_downloads(data_dir)
        for record_no, fields in d.flights.items()
    ]
    assert_same_rows(QUERIES["archive_ingest"](spark, data_dir), expected)


def test_ingest_by_header(spark, data_dir):
    expected = []
    for d in read_downloads(data_dir):
        for record_no, fields in enumerate(d.records, 1):
            record = dict(zip(map(str.lower, d.header), fields))
            if all(col.header.lower() in record for col in RAW_LAYOUT):
                expected.append(
                    (
                        d.path,
                        record_no,
                        *(record[col.header.lower()] or None for col in RAW_LAYOUT),
                    )
                )
    assert_same_rows(QUERIES["archive_ingest_by_header"](spark, data_dir), expected)


def test_ingest_by_header_accepts_any_column_order_and_rejects_missing_columns(
    spark, tmp_path
):
    header = [col.header for col in RAW_LAYOUT]
    fields = GOLDEN_LINES[0].split(",")
    members = {
        "reversed": to_csv_text([header[::-1], fields[::-1]]),
        "repeated": make_raw_csv(GOLDEN_LINES[:1]).replace('"Town 0, ST"', "DEST", 1),
        "renamed": make_raw_csv(GOLDEN_LINES).replace("ArrDelay", "Delay"),
    }
    archives = {
        f"{name}.zip": make_zip((f"{name}.csv", text)) for name, text in members.items()
    }
    input_dir = write_files(tmp_path / "in", archives)
    records = ingest_archives(
        read_archive_tree(spark, input_dir),
        str(tmp_path / "out"),
        by_header=True,
        with_records=True,
    )
    assert_same_rows(
        records, [("reversed.zip", 1, *fields), ("repeated.zip", 1, *fields)]
    )
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects"))
    assert collect_sorted_rows(rejects.select("file_path", "bad_reason")) == [
        ("renamed.zip", "unknown_layout")
    ]


def test_manifest(spark, data_dir):
    expected = []
    for index, d in enumerate(
        sorted(read_downloads(data_dir), key=lambda d: d.path.split("/"))
    ):
        name = f"On_Time_Filtered_{index:04d}.csv" if d.status == "ok" else None
        expected.append(
            (
                d.path,
                index,
                d.status,
                name,
                len(d.flights),
                len(d.records) - len(d.flights),
            )
        )
    assert_same_rows(QUERIES["archive_ingest_manifest"](spark, data_dir), expected)


def test_member_inventory(spark, data_dir):
    expected = [
        (
            d.path,
            member_no,
            name,
            size,
            member_no == d.chosen,
            name.startswith("/") or ".." in name.split("/"),
        )
        for d in read_downloads(data_dir)
        for member_no, (name, size) in enumerate(d.members, 1)
    ]
    assert_same_rows(QUERIES["archive_member_inventory"](spark, data_dir), expected)


def test_record_quarantine(spark, data_dir):
    downloads = read_downloads(data_dir)
    expected = [
        (d.path, 0, d.status, None, None) for d in downloads if d.status != "ok"
    ] + [
        (
            d.path,
            record_no,
            "short" if len(fields) < 44 else "ragged",
            len(fields),
            len(d.header),
        )
        for d in downloads
        for record_no, fields in enumerate(d.records, 1)
        if len(fields) < 44 or len(fields) != len(d.header)
    ]
    assert_same_rows(QUERIES["archive_record_quarantine"](spark, data_dir), expected)


def test_header_check(spark, data_dir):
    expected = []
    for d in read_downloads(data_dir):
        headers = dict(enumerate(d.header))
        mismatches = [
            col.position
            for col in RAW_LAYOUT
            if headers.get(col.position, "").lower() != col.header.lower()
        ]
        first_mismatch = min(mismatches, default=None)
        if d.status == "ok":
            expected.append(
                (
                    d.path,
                    len(d.header),
                    len(mismatches),
                    first_mismatch,
                    headers.get(first_mismatch) or None,
                )
            )
    assert_same_rows(QUERIES["archive_header_check"](spark, data_dir), expected)


def test_resends(spark, data_dir):
    valid_downloads = sorted(
        (d for d in read_downloads(data_dir) if d.status == "ok"),
        key=lambda d: (d.modified_at, d.path),
    )
    expected = []
    for d in valid_downloads:
        deliveries = [
            other
            for other in valid_downloads
            if other.path.split("/")[-1] == d.path.split("/")[-1]
        ]
        previous = (
            deliveries[deliveries.index(d) - 1] if d is not deliveries[0] else None
        )
        new_rows = Counter(d.flights.values())
        old_rows = Counter(previous.flights.values() if previous else ())
        counts = (
            (new_rows & old_rows).total(),
            (new_rows - old_rows).total(),
            (old_rows - new_rows).total(),
        )
        expected.append(
            (d.path, previous and previous.path, d is deliveries[-1], *counts)
        )
    assert_same_rows(QUERIES["archive_resend_replace"](spark, data_dir), expected)


def test_value_audit(spark, data_dir, tmp_path):
    downloads = read_downloads(data_dir)
    lines_dir = write_dataset(tmp_path, flight_lines=to_flight_lines(downloads))
    invalid_rows = duckdb_rows(
        lines_dir, load_plain_sql(QUERIES["flight_csv_quarantine"])
    )
    expected = [
        (d.path, column, len(d.flights), len(record_nos), min(record_nos))
        for d in downloads
        for column in ("flightdate", *FLIGHT_OUTCOME)
        if (
            record_nos := [
                n
                for path, n, _, bad_cols, *_ in invalid_rows
                if path == d.path and column in bad_cols.split(",")
            ]
        )
    ]
    assert expected
    assert_same_rows(QUERIES["archive_value_audit"](spark, data_dir), expected)


def test_record_overlap(spark, data_dir):
    first_path_by_record, expected = {}, []
    for d in sorted(read_downloads(data_dir), key=lambda d: (d.modified_at, d.path)):
        sources = Counter(
            first_path_by_record.setdefault(fields, d.path)
            for fields in d.flights.values()
        )
        del sources[d.path]
        if sources:
            expected.append(
                (
                    d.path,
                    len(d.flights),
                    sources.total(),
                    min(sources, key=lambda s: (-sources[s], s)),
                )
            )
    assert expected
    assert_same_rows(QUERIES["archive_record_overlap"](spark, data_dir), expected)


def test_overlap_reports_largest_source_of_duplicates(spark):
    lines_by_archive = {
        "c": GOLDEN_LINES[:2],
        "b": GOLDEN_LINES[2:6] * 2,
        "a": GOLDEN_LINES,
    }
    archives = [
        (
            f"{name}.zip",
            parse_utc_timestamp(f"2024-01-0{n}"),
            make_zip((f"{name}.csv", make_raw_csv(lines))),
        )
        for n, (name, lines) in enumerate(lines_by_archive.items(), 1)
    ]
    assert collect_sorted_rows(
        compute_record_overlap(make_dataframe(spark, "flight_archives", archives))
    ) == [("a.zip", 12, 6, "b.zip")]


def test_ingest_writes_one_csv_per_archive_without_extracting_other_members(
    spark, tree, tmp_path
):
    output = tmp_path / "out" / "ingest"
    ingest_archives(read_archive_tree(spark, tree), str(output))
    manifest = {
        row.file_path: row
        for row in spark.read.parquet(str(output / "manifest")).collect()
    }
    assert manifest.keys() == make_edge_case_files().keys()
    for path, content in make_edge_case_files().items():
        name = manifest[path].output_name
        actual = (
            split_records((output / "csv" / name).read_bytes().decode()) if name else []
        )
        assert actual == [
            [text or "" for text in fields]
            for fields in parse_download(path, None, content).flights.values()
        ]
    reasons = Counter(
        row.bad_reason for row in spark.read.parquet(str(output / "rejects")).collect()
    )
    assert reasons == {"unreadable": 4, "no_member": 2, "short": 2}
    assert not list(tmp_path.rglob("escape.txt"))
    with pytest.raises(FileExistsError):
        ingest_archives(read_archive_tree(spark, tree), str(output))


def test_reads_last_member_when_names_are_duplicated(spark):
    with pytest.warns(UserWarning, match="Duplicate name"):
        content = make_zip(
            ("a.csv", make_raw_csv(GOLDEN_LINES)),
            ("a.csv", make_raw_csv(GOLDEN_LINES[:1])),
        )
    archives = make_dataframe(
        spark,
        "flight_archives",
        [("a.zip", parse_utc_timestamp("2024-01-01"), content)],
    )
    assert collect_sorted_rows(
        read_members(archives).select("member_no", "chosen")
    ) == [(1, False), (2, True)]
    assert unpack(archives).filter(FLIGHT_ROW).count() == 1


def test_record_numbers_are_contiguous_across_batches(spark):
    content = make_zip(("big.csv", make_raw_csv(GOLDEN_LINES * 4000)))
    records = unpack(
        make_dataframe(
            spark,
            "flight_archives",
            [("big.zip", parse_utc_timestamp("2024-01-01"), content)],
        )
    ).filter(FLIGHT_ROW)
    assert (
        tuple(
            records.selectExpr(
                "count(*)", "count(DISTINCT record_no)", "max(record_no)"
            ).first()
        )
        == (48_000,) * 3
    )


def test_discovers_hidden_empty_and_special_character_files(spark, tmp_path):
    valid_paths = [
        "_x.zip",
        ".old/y.zip",
        "a:b.zip",
        "2024-01-01T10:00/[*]?.zip",
        "z.zip._COPYING_",
    ]
    contents = {
        path: make_zip(
            (Path(path).name.replace(".zip", ".csv"), make_raw_csv(GOLDEN_LINES[:1]))
        )
        for path in valid_paths
    }
    input_dir = write_files(tmp_path / "in", contents | {"_empty": b""})
    manifest = write_manifest(
        read_archive_tree(spark, input_dir), str(tmp_path / "manifest")
    )
    assert_same_rows(
        manifest.select("file_path", "status"),
        [("_empty", "unreadable"), *((p, "ok") for p in valid_paths)],
    )
    job = ArchiveIngest(spark, str(tmp_path / "job"), input_dir)
    job.run(job.watch())
    ingested = ingest_archives(
        read_archive_tree(spark, input_dir), str(tmp_path / "out"), with_records=True
    )
    for records in (ingested, job.flights.read()):
        assert sorted(row.file_path for row in records.collect()) == sorted(valid_paths)
    assert collect_sorted_rows(job.quarantine.read().select("file_path")) == [
        ("_empty",)
    ]
    ignored = unpack(
        read_archive_tree(spark, input_dir, ignore=r"^\.|_COPYING_$")
    ).filter("status = 'ignored'")
    assert collect_sorted_rows(ignored.select("file_path")) == [
        (".old/y.zip",),
        ("z.zip._COPYING_",),
    ]


def test_parallel_listing_finds_all_files(spark, tmp_path):
    paths = [f"{a}/{b}/f" for a in range(5) for b in range(3)] + ["top", "0/f"]
    listing = list_tree(
        spark, write_files(tmp_path, dict.fromkeys(paths, b"")), top_folders=2
    )
    assert sorted(row.file_path for row in listing.collect()) == sorted(paths)


def test_restore_rejects_path_traversal(spark, tmp_path):
    archives = make_dataframe(
        spark,
        "flight_archives",
        [("a/../../x.zip", parse_utc_timestamp("2024-01-01"), b"")],
    )
    with pytest.raises(PythonException, match="not a plain relative path"):
        restore_archives(archives, str(tmp_path / "tree"))
    assert not list(tmp_path.rglob("x.zip"))


def test_filtered_files(spark, data_dir):
    def format_csv_field(text: str | None) -> str:
        needs_quotes = text and (text[0].isspace() or set(text) & set(',"\r\n'))
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text or ""

    expected = []
    for index, d in enumerate(
        sorted(read_downloads(data_dir), key=lambda d: d.path.split("/"))
    ):
        lines = list(
            enumerate(
                (
                    ",".join(map(format_csv_field, fields))
                    for fields in d.flights.values()
                ),
                1,
            )
        )
        if d.status == "ok":
            expected += [
                (d.path, f"On_Time_Filtered_{index:04d}.csv", *line)
                for line in lines or [(0, None)]
            ]
    assert_same_rows(QUERIES["archive_filtered_files"](spark, data_dir), expected)


def test_filter_rerun_overwrites_output_files(spark, tmp_path):
    def filter_and_count_lines(**contents: bytes) -> dict[str, int]:
        input_dir = write_files(
            tmp_path / "in",
            {f"{name}.zip": content for name, content in contents.items()},
        )
        filter_archives(read_archive_tree(spark, input_dir), str(tmp_path / "out"))
        return {
            path.name: path.read_text().count("\n")
            for path in (tmp_path / "out").iterdir()
            if path.is_file()
        }

    names = ["On_Time_Filtered_0000.csv", "On_Time_Filtered_0001.csv"]
    assert filter_and_count_lines(
        a=make_zip(("a.csv", make_raw_csv(GOLDEN_LINES))), b=make_zip(("b.csv", ""))
    ) == dict(zip(names, [12, 0]))
    assert filter_and_count_lines(
        a=make_zip(("a.csv", make_raw_csv(GOLDEN_LINES[:2])))
    ) == dict(zip(names, [2, 0]))
    with pytest.raises(FileExistsError, match=names[0]):
        filter_and_count_lines(a=b"no longer a zip")


def test_ingest_decompresses_each_member_once(monkeypatch):
    content = make_zip(("a.csv", make_raw_csv(GOLDEN_LINES)), ("note", "x"))
    opened = []
    original_open = zipfile.ZipFile.open
    monkeypatch.setattr(
        zipfile.ZipFile,
        "open",
        lambda self, member: opened.append(member) or original_open(self, member),
    )
    member = Archive("a.zip", io.BytesIO(content), check_first=False).open_csv()
    assert sum(len(block.numbers) for block in member.blocks([5])) == 12
    assert [member.filename for member in opened] == ["note", "a.csv"]


def test_late_checksum_failure_leaves_no_partial_output(spark, tmp_path):
    text = (
        make_raw_csv(GOLDEN_LINES)
        + "short\n"
        + make_raw_csv(GOLDEN_LINES * 1500)
        + "last"
    )
    corrupt_zip = make_zip(("a.csv", text), method=zipfile.ZIP_STORED).replace(
        b"last", b"lost"
    )
    archives = read_archive_tree(
        spark, write_files(tmp_path / "in", {"a.zip": corrupt_zip})
    )
    assert ingest_archives(archives, str(tmp_path / "out"), with_records=True).isEmpty()
    assert not list((tmp_path / "out" / "csv").iterdir())
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "rejects")).select("bad_reason")
    ) == [("unreadable",)]


def test_reports_parse_multiline_fields_from_ingest_output(spark, tmp_path):
    lines = {
        "a": '2024-01-01,AA,"1\n2",LAX,SFO,0800,5.00,1000,1.00,0,0',
        "b": "2024-01-01,AA,3~4,LAX,ORD,,,,,0,0",
    }
    members = {
        name: make_raw_csv([line]).replace("~", "\r") for name, line in lines.items()
    }
    archives = {
        f"{name}.zip": make_zip((f"{name}.csv", text)) for name, text in members.items()
    }
    input_dir = write_files(tmp_path / "in", archives)
    ingest_archives(read_archive_tree(spark, input_dir), str(tmp_path / "out"))
    traffic = run_report(
        spark, AIRPORT_REPORT, str(tmp_path / "out" / "csv"), str(tmp_path / "report")
    )
    assert collect_sorted_rows(traffic.drop("rk")) == [
        ("LAX", 2),
        ("ORD", 1),
        ("SFO", 1),
    ]


def test_object_store_access_uses_session_config():
    session = SimpleNamespace(
        conf=SimpleNamespace(
            getAll={"spark.hadoop.fs.s3a.endpoint.region": "eu-north-1"}
        )
    )
    filesystem, path = storage.Storage(session).locate("s3a://bucket/raw/a b%.zip")
    assert (filesystem.region, path) == ("eu-north-1", "bucket/raw/a b%.zip")


def test_filesystem_error_is_not_treated_as_corrupt_archive(spark, monkeypatch):
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("connection reset")

    filesystem = SimpleNamespace(
        open_input_file=lambda path: FailingStream(make_zip(("a.csv", "")))
    )
    monkeypatch.setattr(storage, "locate", lambda *_: (filesystem, ""))
    with storage.Storage(spark).opened("file:/a.zip") as stream, pytest.raises(
        storage.StorageError
    ):
        Archive("a.zip", stream)


def test_strict_header_check_lists_invalid_files_in_error(spark, tree):
    archives = read_archive_tree(spark, tree)
    with pytest.raises(LayoutError, match=r"layout in 2008/shifted.zip, hollow.zip$"):
        check_headers(archives, strict=True)
    assert (
        check_headers(
            archives.filter("file_path = '2008/bom.zip'"), strict=True
        ).count()
        == 1
    )


def test_strict_header_check_reports_all_invalid_files(spark):
    archives = [
        (
            f"{n}/a.zip",
            parse_utc_timestamp("2024-01-01"),
            make_zip(("a.csv", "drifted")),
        )
        for n in range(150)
    ]
    with pytest.raises(LayoutError, match="150 files") as exc_info:
        check_headers(make_dataframe(spark, "flight_archives", archives), strict=True)
    assert exc_info.value.report in str(exc_info.value)
    assert_same_rows(
        spark.read.parquet(exc_info.value.report).select("file_path"),
        [row[:1] for row in archives],
    )


def test_quarantine_preserves_raw_fields(spark, tree, tmp_path):
    quarantined = quarantine_records(
        read_archive_tree(spark, tree), str(tmp_path / "faults")
    ).filter("record_no > 0")
    records = parse_download(
        "100%25+uneven.zip",
        None,
        make_edge_case_files()["2008/by hand/100%25+uneven.zip"],
    ).records
    assert [
        row.fields for row in quarantined.orderBy("record_no").collect()
    ] == records[:4]


def test_flight_table_contains_only_latest_valid_deliveries(spark, tmp_path):
    first = (
        "old/a.zip",
        parse_utc_timestamp("2024-01-01"),
        make_zip(("a.csv", make_raw_csv(GOLDEN_LINES))),
    )
    second = (
        "new/a.zip",
        parse_utc_timestamp("2024-01-02"),
        make_zip(("a.csv", make_raw_csv(GOLDEN_LINES[:2]))),
    )
    corrupt = ("newest/a.zip", parse_utc_timestamp("2024-01-03"), b"")
    for archives, expected in (
        ([first], [("old/a.zip", 12)]),
        ([first, second, corrupt], [("new/a.zip", 2)]),
    ):
        load_latest_deliveries(
            make_dataframe(spark, "flight_archives", archives), str(tmp_path)
        )
        assert (
            collect_sorted_rows(
                VersionedTable(spark, str(tmp_path)).read().groupBy("file_path").count()
            )
            == expected
        )


def test_resumed_ingest_loads_records_exactly_once(spark, tmp_path):
    all_files = make_edge_case_files()
    first_batch = dict(list(all_files.items())[::2])
    downloads = tmp_path / "downloads"
    ingest = ResumableIngest(spark, str(tmp_path / "table"))
    ingest.run(read_archive_tree(spark, write_files(downloads, first_batch)))
    initial_mtimes = {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "table").rglob("*.parquet")
    }

    # Corrupt the already ingested archives so that any reprocessing shows up in the results.
    write_files(downloads, all_files | dict.fromkeys(first_batch, b"spoilt"))
    ingest.write_new(read_archive_tree(spark, str(downloads)))
    assert ingest.ledger().count() == len(first_batch)
    for _ in range(2):
        ingest.run(read_archive_tree(spark, str(downloads)))

    parsed_downloads = [
        parse_download(path, None, content) for path, content in all_files.items()
    ]
    expected = [
        (d.path, 1 if d.path in first_batch else 2, d.status != "ok", len(d.flights))
        for d in parsed_downloads
    ]
    assert_same_rows(ingest.reconcile(), expected)
    assert ingest.rejects().count() == 8
    assert ingest.table.version().number == 2
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in initial_mtimes.items()
    )


def test_full_run_resumes_after_interruption(spark, tree, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    output = tmp_path / "run"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Report, "write", interrupt)
        end_to_end.run_all(read_archive_tree(spark, tree), str(output))
    assert not (output / "reports").exists()
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in output.rglob("*") if path.is_file()
    }

    end_to_end.run_all(read_archive_tree(spark, tree), str(output))
    new_files = {
        path for path in output.rglob("*") if path.is_file()
    } - initial_mtimes.keys()
    assert {path.relative_to(output).parts[0] for path in new_files} == {"reports"}
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in initial_mtimes.items()
    )
    assert {
        Path(path).parent.name for path in output.glob("reports/*/part-*.csv")
    } == end_to_end.REPORT_JOBS.keys()


def test_backdated_file_does_not_reopen_ingested_archives(spark, tmp_path):
    content = make_zip(("a.csv", make_raw_csv(GOLDEN_LINES)))
    input_dir = tmp_path / "in"
    ingest = ResumableIngest(spark, str(tmp_path / "table"))
    ingest.run(read_archive_tree(spark, write_files(input_dir, {"new/a.zip": content})))
    os.utime(Path(write_files(input_dir, {"old/a.zip": content}), "old/a.zip"), (0, 0))
    listing = read_archive_tree(spark, str(input_dir))
    (input_dir / "new" / "a.zip").unlink()
    ingest.run(listing)
    assert ingest.records().count() == 24


def test_new_run_on_reused_path_replaces_serving_tables(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path / "serving"), CARRIERS_FROM_ORIGIN)
    for carrier in ("AA", "BB"):
        csv_text = make_raw_csv(
            [f"2024-01-01,{carrier},1,LAX,SFO,0800,5.00,1000,1.00,0,0"]
        )
        input_dir = write_files(
            tmp_path / "in", {"a.zip": make_zip(("a.csv", csv_text))}
        )
        end_to_end.run_all(
            read_archive_tree(spark, input_dir),
            str(tmp_path / "run"),
            str(tmp_path / "serving"),
        )
        assert collect_sorted_rows(table.read()) == [("LAX", carrier, 5.0)]
        (tmp_path / "run").rename(tmp_path / f"run-{carrier}")
