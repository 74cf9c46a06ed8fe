"""Tests for flight table compaction."""

from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from blocktime import files
from blocktime.plans.ingest.compaction import compact, add_data_file_column
from blocktime.sinks.versioned import VersionedTable
from tests.comparing import collect_sorted_rows
from tests.datasets import day, make_flight, make_dataframe, make_edge_case_flights

FILE_ROWS = 100


def get_keys_by_year_and_file(table: VersionedTable) -> dict:
    keys = defaultdict(lambda: defaultdict(list))
    for row in add_data_file_column(table).collect():
        sort_key = [
            (value is not None, value) for value in (row.origin, row.flightdate)
        ]
        keys[row.flight_year][row.data_file].append(sort_key)
    return keys


def test_compaction_sorts_files_and_preserves_rows(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), ["flight_year"])
    flights = make_edge_case_flights(600) + [make_flight(1)] * 300
    for batch in (
        flights[::2],
        flights[1::2],
        [make_flight(0, flightdate=day("1999-01-01"))],
    ):
        table.append(
            make_dataframe(spark, "flights", batch).withColumn(
                "flight_year", F.year("flightdate")
            )
        )
    rows = collect_sorted_rows(table.read())
    before = get_keys_by_year_and_file(table)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", interrupt)
        compact(spark, str(tmp_path), file_rows=FILE_ROWS)
    assert get_keys_by_year_and_file(table) == before

    reports = compact(spark, str(tmp_path), file_rows=FILE_ROWS)
    after = get_keys_by_year_and_file(table)
    assert (
        collect_sorted_rows(table.read()) == rows
        and after[1999] == before[1999]
        and None in after
    )
    for key_ranges in (
        sorted(partition.values(), key=lambda keys: (keys[0], keys[-1]))
        for partition in after.values()
    ):
        assert len(key_ranges) <= 1 + 2 * sum(map(len, key_ranges)) / FILE_ROWS
        assert all(
            len(keys) <= FILE_ROWS and keys == sorted(keys) for keys in key_ranges
        )
        assert all(left[-1] <= right[0] for left, right in pairwise(key_ranges))
    assert sum(report.files_before for report in reports) == sum(
        map(len, before.values())
    )
    assert sum(report.files_after for report in reports) == sum(
        map(len, after.values())
    )
    assert (
        sum(report.rows_before for report in reports)
        == sum(report.rows_after for report in reports)
        == len(rows)
    )

    version = table.version()
    compact(spark, str(tmp_path), file_rows=FILE_ROWS)
    assert table.version() == version


def create_table_with_files(spark, folder, *keys_by_file) -> VersionedTable:
    """Create an unpartitioned table with one file per list of (origin, day of March 2024) keys."""
    table = VersionedTable(spark, str(folder))
    for keys in keys_by_file:
        rows = [
            make_flight(1, origin=origin, flightdate=n and day(f"2024-03-{n:02}"))
            for origin, n in keys
        ]
        table.append(make_dataframe(spark, "flights", rows).coalesce(1))
    return table


@pytest.mark.parametrize(
    ("one", "other", "overlap"),
    [
        ([("JFK", 9), ("LAX", 2)], [("LAX", 2), ("LAX", 2), ("SFO", 1)], False),
        ([("JFK", 1), ("LAX", 3)], [("LAX", 2), ("SFO", 9)], True),
        ([("JFK", 1), ("LAX", 1)], [("LAX", None), ("LAX", 2)], True),
        ([("JFK", 1), ("LAX", None)], [("LAX", None), ("LAX", 2)], False),
        ([(None, None), (None, 5)], [("", 1), ("LAX", None)], False),
        ([("JFK", 1), ("JFK", 2)], [(None, 5), ("LAX", 1)], True),
        ([], [], False),
    ],
)
def test_table_with_few_files_is_rewritten_only_if_key_ranges_overlap(
    spark, tmp_path, one, other, overlap
):
    table = create_table_with_files(spark, tmp_path, one, other)
    version = table.version()
    rows = collect_sorted_rows(table.read())
    reports = compact(spark, str(tmp_path), file_rows=5)
    assert (table.version() != version) == overlap and collect_sorted_rows(
        table.read()
    ) == rows
    assert [(r.files_before, r.rows_before, r.rows_after) for r in reports] == [
        (2, len(rows), len(rows))
    ] * bool(rows)


def test_file_stats_are_computed_without_sorting_rows(
    spark, tmp_path, monkeypatch, capsys
):
    dataframe_cls = type(
        create_table_with_files(spark, tmp_path, [("JFK", 1), ("LAX", 2)]).read()
    )
    original_collect = dataframe_cls.collect

    def explain_and_collect(df):
        df.explain()
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", explain_and_collect)
    compact(spark, str(tmp_path))
    scan_stage_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert (
        "FileScan" in scan_stage_plan
        and "HashAggregate" in scan_stage_plan
        and "Sort" not in scan_stage_plan
    )
