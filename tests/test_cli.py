"""End-to-end CLI tests, from raw file ingestion to serving table lookups."""

import pytest

from blocktime.cli import build_parser, main
from tests.comparing import collect_sorted_rows
from tests.datasets import (
    GOLDEN_LINES,
    make_edge_case_files,
    make_raw_csv,
    write_files,
    make_zip,
)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr("blocktime.cli.start_session", lambda master, settings: spark)

    def run_and_capture(*args) -> str:
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_and_capture


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "ingest in",
        "airport-traffic in",
        "carrier-delay in",
        "weekday-delay in",
        "run-all in",
        "origin-carriers",
    ],
)
def test_rejects_missing_required_arguments(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args(arguments.split())
    assert exc_info.value.code == 2 and "required" in capsys.readouterr().err


def test_ingest_report_and_lookup_commands(run, tmp_path):
    downloads = write_files(
        tmp_path / "downloads",
        {"2008/a.zip": make_zip(("a.csv", make_raw_csv(GOLDEN_LINES)))},
    )
    csv_dir = tmp_path / "ingest" / "csv"
    run("ingest", downloads, tmp_path / "ingest", "--strict")
    for command in ("airport-traffic", "carrier-delay", "weekday-delay"):
        run(command, csv_dir, tmp_path / command, "--top", 2)
        (report,) = (tmp_path / command).glob("*.csv")
        assert len(report.read_text().splitlines()) == 3

    run("origin-carriers", csv_dir, "--on-tie", "overwrite")
    assert (
        "WN" in (stdout := run("lookup", "top10airlinesfromx", "CMI"))
        and "AA" not in stdout
    )
    run("origin-dests", csv_dir, "--origins", "JFK", "--serving", tmp_path / "serving")
    assert "SFO" in run(
        "lookup", "top10airportsfromx", "JFK", "--serving", tmp_path / "serving"
    )
    run("route-carriers", csv_dir, "--all-airports")
    assert "DL" in run("lookup", "top10airlinesbyxy", "CMI", "DFW")

    run(
        "sql", csv_dir, "SELECT max(deptime) AS latest FROM ontime", tmp_path / "answer"
    )
    assert [path.read_text() for path in (tmp_path / "answer").glob("*.csv")] == [
        "latest\n2400\n"
    ]
    run("load-csv", csv_dir, tmp_path / "typed")
    assert "2008-01-09" in run("show", tmp_path / "typed")
    assert "flightdate,deptime" in run("quarantine-csv", csv_dir, tmp_path / "lines")
    run("stream", "airport-traffic", csv_dir, tmp_path / "live")
    assert "ORD" in run("show", tmp_path / "live" / "traffic")


def test_archive_commands(run, tmp_path, caplog):
    downloads = write_files(tmp_path / "downloads", make_edge_case_files())
    assert "empty file.zip" in run("manifest", downloads, tmp_path / "manifest")
    assert "../escape.txt" in run("members", downloads)
    assert "shifted.zip" in run("check-headers", downloads)
    assert "ragged" in run("quarantine-archives", downloads, tmp_path / "faults")
    assert "2008-resent/golden.zip" in run(
        "replace-resent", downloads, tmp_path / "current"
    )
    run("ingest-new", downloads, tmp_path / "records")
    run("stream", "archives", downloads, tmp_path / "live")
    run("run-all", downloads, tmp_path / "all")
    assert "unreadable: 4 files" in caplog.text
    assert "AA" in run(
        "lookup", "top10airlinesfromx", "CMI", "--serving", tmp_path / "all" / "serving"
    )


def test_commands_on_typed_flights(spark, run, odd_dir, tmp_path, store_connector):
    flights_path = f"{odd_dir}/flights.parquet"
    serving_args = ("--serving", tmp_path / "serving")
    run("publish-all", flights_path, *serving_args)
    run(
        "answer-lookups",
        f"{odd_dir}/ranking_lookups.parquet",
        tmp_path / "answers",
        *serving_args,
    )
    run("query", "serving_lookup_answers", odd_dir, "--output", tmp_path / "expected")
    actual, expected = (
        spark.read.parquet(str(tmp_path / name)) for name in ("answers", "expected")
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    run(
        "export-serving",
        "top10airlinesbyxy",
        store_connector,
        "--option",
        f"store={tmp_path}",
        *serving_args,
    )
    assert "LAX" in (tmp_path / "top10airlinesbyxy.json").read_text()
    for command in ("merge", "restate", "validate", "export-csv"):
        run(command, flights_path, tmp_path / command)
        assert any((tmp_path / command).rglob("part-*"))
    assert "repaired_columns" in run(
        "repair", flights_path, odd_dir, tmp_path / "repaired"
    )
    run("refresh", flights_path, "--serving", tmp_path / "refreshed")
    assert "AA" in run(
        "lookup", "top10airlinesfromx", "LAX", "--serving", tmp_path / "refreshed"
    )
