"""Tests for loading flight CSV files into typed tables and exporting them."""

import pytest

from blocktime.plans.ingest.csv_tables import export_csv, load_csv, quarantine_lines
from blocktime.plans.rankings.adhoc import run_sql
from blocktime.schema import FLIGHT_COLUMNS
from blocktime.sources.flight_csv import read_flights_csv, read_numbered_lines
from blocktime.streaming.rankings import AirportTraffic
from blocktime.streaming.runner import watch_flights_csv
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.datasets import (
    GOLDEN_LINES,
    make_flight,
    make_dataframe,
    make_edge_case_flights,
    make_edge_case_lines,
    write_files,
)


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_are_numbered_across_input_splits(spark, tmp_path, small_blocks):
    contents = {
        "a b+.csv": GOLDEN_LINES * 9 + ["", "x" * 3000, "end"],
        "c.csv": GOLDEN_LINES,
    }
    csv_dir = write_files(
        tmp_path, {name: "\n".join(lines) for name, lines in contents.items()}
    )
    expected = [
        (name, line_no, line)
        for name, lines in contents.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(read_numbered_lines(spark, csv_dir), expected)


def test_csv_export_round_trip(spark, tmp_path):
    edge_cases = [
        make_flight(1, depdelay=-0.0, arrdelay=1e22, flightnum="a\r\nb\rc"),
        make_flight(2, arrdelay=-2.25, origin="\\"),
    ]
    flights = make_edge_case_flights(500) + edge_cases
    export_csv(make_dataframe(spark, "flights", flights), str(tmp_path / "csv"))
    expected = [
        tuple(None if row[name] == "" else row[name] for name in FLIGHT_COLUMNS)
        for row in flights
    ]
    assert_same_rows(read_flights_csv(spark, str(tmp_path / "csv")), expected)


def test_reload_overwrites_table(spark, tmp_path):
    csv_dir = write_files(tmp_path / "csv", {"a.csv": "\n".join(GOLDEN_LINES)})
    for _ in range(2):
        load_csv(spark, csv_dir, str(tmp_path / "table"))
    counts_by_year = spark.sql("SELECT flight_year, count(*) FROM ontime GROUP BY ALL")
    assert collect_sorted_rows(counts_by_year) == [(2008, 11), (None, 1)]
    assert len(list(tmp_path.glob("table/data/*/flight_year=2008"))) == 2


def test_every_non_blank_line_is_valid_or_quarantined(spark, tmp_path):
    lines = make_edge_case_lines(make_edge_case_flights(50))
    csv_dir = write_files(tmp_path / "csv", {"a.csv": "\n".join(lines)})
    quarantined = quarantine_lines(
        read_numbered_lines(spark, csv_dir), str(tmp_path / "out")
    ).collect()
    valid = spark.read.parquet(str(tmp_path / "out" / "verdict=sound")).collect()
    assert quarantined and valid
    assert sorted(row.line_no for row in quarantined + valid) == [
        n for n, line in enumerate(lines, 1) if line.strip(" ")
    ]


def test_batch_streaming_and_quarantine_use_same_record_boundaries(spark, tmp_path):
    lines = [
        "2024-01-01,AA,1,LAX,SFO" + "," * 50_000,
        "\t",
        "\x01",
        "  ",
        "\r",
        "2024-01-01,AA,1\r2,LAX,ORD\r",
    ]
    csv_dir = write_files(tmp_path / "csv", {"a.csv": "\n".join(lines).encode()})
    expected = [("1", "SFO"), ("1\r2", "ORD"), (None, None), (None, None)]
    assert_same_rows(
        read_flights_csv(spark, csv_dir).select("flightnum", "dest"), expected
    )
    quarantined = quarantine_lines(
        read_numbered_lines(spark, csv_dir), str(tmp_path / "out")
    )
    assert collect_sorted_rows(quarantined.select("line_no", "field_count")) == [
        (1, 50_005),
        (2, 1),
        (3, 1),
        (6, 5),
    ]
    traffic = AirportTraffic(spark, str(tmp_path / "job")).run(
        watch_flights_csv(spark, csv_dir)
    )
    assert collect_sorted_rows(traffic.select("airport", "total")) == [
        ("LAX", 2),
        ("ORD", 1),
        ("SFO", 1),
    ]


def test_multiline_records_across_input_splits(spark, tmp_path, small_blocks):
    flight_numbers = [f'{n}\n\n"\r\n' * 40 for n in range(20)]
    export_csv(
        make_dataframe(
            spark,
            "flights",
            [make_flight(0, flightnum=number) for number in flight_numbers],
        ),
        str(tmp_path / "csv"),
    )
    part_files = {path.name: path.read_bytes() for path in tmp_path.glob("csv/part*")}
    dir_without_marker = write_files(tmp_path / "other", part_files)
    for flights in (
        read_flights_csv(spark, str(tmp_path / "csv")),
        read_flights_csv(spark, dir_without_marker, True),
    ):
        assert sorted(row.flightnum for row in flights.collect()) == sorted(
            flight_numbers
        )
    with pytest.raises(ValueError, match="span lines"):
        watch_flights_csv(spark, str(tmp_path / "csv"))


def test_sql_statement_executes_once(spark, tmp_path):
    csv_dir = write_files(tmp_path / "csv", {"a.csv": GOLDEN_LINES[0]})
    result = run_sql(
        spark,
        csv_dir,
        "SELECT unix_micros(now()) AS at FROM ontime",
        str(tmp_path / "answer"),
    )
    assert [path.read_text() for path in tmp_path.glob("answer/*.csv")] == [
        f"at\n{result.first().at}\n"
    ]
