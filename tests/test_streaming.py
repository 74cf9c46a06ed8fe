"""Tests for streaming jobs with multiple micro-batches, out-of-order input and mid-batch failures."""

import itertools
import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blocktime import files
from blocktime.catalog import QUERIES
from blocktime.plain_sql import load_plain_sql
from blocktime.plans.rankings.definitions import ORIGIN_CARRIERS, SERVED_RANKINGS
from blocktime.streaming import departures, rankings, records
from blocktime.streaming.downloads import ArchiveIngest
from blocktime.streaming.runner import watch_flights, watch_flights_csv
from tests.archive_model import read_downloads, parse_download, to_flight_lines
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    duckdb_rows,
    collect_sorted_rows,
)
from tests.datasets import (
    GOLDEN_LINES,
    make_arrow_table,
    day,
    make_flight,
    parse_utc_timestamp,
    make_edge_case_files,
    make_edge_case_flights,
    make_edge_case_lines,
    write_dataset,
    write_files,
)

JOBS = {
    "stream_airport_traffic": (rankings.AirportTraffic, watch_flights_csv),
    "stream_delay_reports": (rankings.DelayReports, watch_flights_csv),
    "stream_serving_top_ten": (rankings.ServingTopTen, watch_flights),
    "stream_daily_origin_delay": (departures.DailyOriginDelay, watch_flights),
    "stream_delay_bursts": (departures.DelayBursts, watch_flights),
    "stream_flight_dedup": (records.FlightDedup, watch_flights),
    "stream_corrected_carrier_delay": (records.CorrectedCarrierDelay, watch_flights),
    "stream_through_leg_matching": (records.ThroughLegMatching, watch_flights),
}


def write_input_file(input_dir, name: str, flights: list[dict]) -> str:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table("flights", flights), input_dir / f"{name}.parquet")
    return str(input_dir)


def fail_after_first_commit(patch: pytest.MonkeyPatch) -> None:
    """Fail the batch after its first table commit, so it is replayed against partially committed state."""
    write_text = files.write_text
    call_counter = itertools.count()

    def write_once_then_fail(*args):
        if next(call_counter) == 0:
            write_text(*args)
        raise InterruptedError

    patch.setattr(files, "write_text", write_once_then_fail)


@pytest.mark.parametrize("name", JOBS)
def test_batching_and_restarts_do_not_change_result(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    (job_type, read_stream), input_dir, flights = (
        JOBS[name],
        tmp_path / "inbox",
        make_edge_case_flights(),
    )

    def write_batch(batch_index: int) -> None:
        if read_stream is watch_flights:
            write_input_file(input_dir, str(batch_index), flights[batch_index::3])
        else:
            write_files(
                input_dir,
                {
                    f"{batch_index}.csv": "\n".join(
                        make_edge_case_lines(flights)[batch_index::3]
                    )
                },
            )

    def run_job():
        return job_type(spark, str(tmp_path / "job")).run(
            read_stream(spark, str(input_dir), max_files=1)
        )

    write_batch(2)
    run_job()
    write_batch(0)
    write_batch(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_first_commit(patch)
        run_job()
    assert_matches_sql(run_job(), QUERIES[name], odd_dir)


def test_reports_are_overwritten_while_job_runs(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {"1.csv": GOLDEN_LINES[0]})
    (query,) = rankings.DelayReports(spark, str(tmp_path / "job")).start(
        watch_flights_csv(spark, input_dir), "1 second"
    )
    try:
        query.processAllAvailable()
        assert (
            tmp_path / "job" / "carrier.csv"
        ).read_text() == "UniqueCarrier,AvgDelay\nWN,-14.0\n"
        write_files(tmp_path / "inbox", {".2.csv": "\n".join(GOLDEN_LINES[1:4])})
        (tmp_path / "inbox" / ".2.csv").rename(tmp_path / "inbox" / "2.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        tmp_path / "job" / "carrier.csv"
    ).read_text() == "UniqueCarrier,AvgDelay\nAA,-5.0\nWN,-5.0\nDL,9.0\n"
    assert (
        (tmp_path / "job" / "weekday.csv")
        .read_text()
        .startswith("FlightDate,AvgDelay\nFRIDAY,-5.0\n")
    )


def test_carrier_reenters_top_n_with_running_totals_intact(spark, tmp_path):
    job = rankings.ServingTopTen(spark, str(tmp_path / "job"), top_n=1)
    steps = [
        ("AA", 10.0, ("AA", 10.0)),
        ("BB", 5.0, ("BB", 5.0)),
        ("CC", 9.0, ("BB", 5.0)),
        ("AA", -8.0, ("AA", 1.0)),
    ]
    for n, (carrier, delay, expected_top) in enumerate(steps):
        input_dir = write_input_file(
            tmp_path / "in",
            str(n),
            [make_flight(n, uniquecarrier=carrier, depdelay=delay)],
        )
        job.run(watch_flights(spark, input_dir))
        assert collect_sorted_rows(job.table(ORIGIN_CARRIERS).read()) == [
            ("LAX", *expected_top)
        ]
    assert job.table(ORIGIN_CARRIERS).store.version().number == 3


def test_batch_rewrites_only_affected_origin_partitions(spark, tmp_path):
    job = rankings.ServingTopTen(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "in"
    job.run(
        watch_flights(
            spark,
            write_input_file(
                input_dir,
                "0",
                [make_flight(0, origin=o) for o in ("LAX", "ORD", "lax", "ord")],
            ),
        )
    )
    files_before = [
        set(job.table(ranking).read().inputFiles()) for ranking in SERVED_RANKINGS
    ]
    delayed_flights = [
        make_flight(1, origin=origin, depdelay=8.0, arrdelay=8.0)
        for origin in ("LAX", "lax")
    ]
    job.run(watch_flights(spark, write_input_file(input_dir, "1", delayed_flights)))
    for ranking, old_files in zip(SERVED_RANKINGS, files_before):
        stored_df = job.table(ranking).read()
        assert [
            "=ORD/" in path for path in old_files & set(stored_df.inputFiles())
        ] == [True]
        assert collect_sorted_rows(stored_df.select("origin", "avgdelay")) == [
            ("LAX", 4.0),
            ("ORD", 0.0),
            ("lax", 4.0),
            ("ord", 0.0),
        ]


@pytest.mark.parametrize(
    "job_type",
    [records.FlightDedup, records.CorrectedCarrierDelay, records.ThroughLegMatching],
)
def test_single_day_batch_pushes_date_filter_down_to_state_scan(
    spark, tmp_path, monkeypatch, capsys, job_type
):
    job = job_type(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "in"
    state_reads = []
    march_flights = [
        make_flight(n, flightdate=day(f"2024-03-{n:02d}")) for n in range(1, 29)
    ]
    job.run(watch_flights(spark, write_input_file(input_dir, "0", march_flights)))
    read_days_of = records.RecordStateStore.read_days_of

    def capture_state_read(state_store, batch_df):
        state_reads.append(read_days_of(state_store, batch_df))
        return state_reads[-1]

    monkeypatch.setattr(records.RecordStateStore, "read_days_of", capture_state_read)
    job.run(
        watch_flights(
            spark,
            write_input_file(
                input_dir, "1", [make_flight(99, flightdate=day("2024-03-05"))]
            ),
        )
    )
    (state_df,) = state_reads
    state_df.explain("formatted")
    assert collect_sorted_rows(state_df.select("flightdate")) == [(day("2024-03-05"),)]
    assert "EqualTo(flightdate,2024-03-05)" in capsys.readouterr().out


def test_correction_retracts_monthly_aggregate_and_stale_record_is_ignored(
    spark, tmp_path
):
    job = records.CorrectedCarrierDelay(spark, str(tmp_path / "job"))
    steps = [
        (make_flight(1, arrdelay=4.0), [(day("2024-03-01"), "AA", 1, 4.0)]),
        (
            make_flight(
                2, cancelled=1.0, received_at=parse_utc_timestamp("2024-05-01")
            ),
            [],
        ),
        (
            make_flight(3, arrdelay=9.0, received_at=parse_utc_timestamp("2024-04-01")),
            [],
        ),
    ]
    for n, (record, expected) in enumerate(steps):
        assert (
            collect_sorted_rows(
                job.run(
                    watch_flights(
                        spark, write_input_file(tmp_path / "in", str(n), [record])
                    )
                )
            )
            == expected
        )


def test_late_records_are_routed_to_side_output(spark, tmp_path):
    flights = [
        make_flight(1, received_at=parse_utc_timestamp("2024-03-12T23:59:59")),
        make_flight(2, received_at=parse_utc_timestamp("2024-03-13")),
    ]
    job = departures.DailyOriginDelay(spark, str(tmp_path / "job"))
    daily_df = job.run(
        watch_flights(spark, write_input_file(tmp_path / "in", "0", flights))
    )
    assert collect_sorted_rows(daily_df) == [("LAX", day("2024-03-05"), 1, 0.0, 1)]
    assert [row.record_id for row in job.late_records().collect()] == [2]


def test_late_record_merges_two_bursts_across_month_boundary(spark, tmp_path):
    def make_delayed_flight(record_id: int, date: str, deptime: int) -> dict:
        return make_flight(
            record_id, flightdate=day(date), deptime=deptime, depdelay=15.0
        )

    initial_departures = [
        ("2024-01-10", 900),
        ("2024-01-10", 959),
        ("2024-03-31", 2230),
        ("2024-03-31", 2300),
        ("2024-04-01", 45),
    ]
    job = departures.DelayBursts(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "in"
    bursts_df = job.run(
        watch_flights(
            spark,
            write_input_file(
                input_dir,
                "0",
                [
                    make_delayed_flight(n, *departure)
                    for n, departure in enumerate(initial_departures)
                ],
            ),
        )
    )
    assert collect_sorted_rows(bursts_df.select("n_flights")) == [(2,), (2,)]
    dirs_before = set(job.table.version().folders)

    bursts_df = job.run(
        watch_flights(
            spark,
            write_input_file(
                input_dir, "1", [make_delayed_flight(9, "2024-03-31", 2350)]
            ),
        )
    )
    burst_ends_df = bursts_df.selectExpr("n_flights", "CAST(last_departure AS STRING)")
    assert collect_sorted_rows(burst_ends_df) == [
        (2, "2024-01-10 09:59:00"),
        (4, "2024-04-01 00:45:00"),
    ]
    (rewritten_dir,) = dirs_before - set(job.table.version().folders)
    assert rewritten_dir.endswith("2024-03-01")


def compute_monthly_summary(downloads, data_dir) -> list[tuple]:
    load_sql = load_plain_sql(QUERIES["flight_csv_load"])
    summary_sql = f"SELECT date_trunc('month', flightdate)::DATE, uniquecarrier, count(*), sum(depdelay) FROM ({load_sql})"
    return duckdb_rows(
        write_dataset(data_dir, flight_lines=to_flight_lines(downloads)),
        f"{summary_sql} GROUP BY ALL",
    )


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_archive_stream_matches_reference_summary(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    expected = compute_monthly_summary(read_downloads(data_dir), tmp_path)
    assert_same_rows(QUERIES["stream_archive_ingest"](spark, data_dir), expected)


def test_archive_stream_resumes_and_ingests_files_with_old_mtimes(
    spark, tmp_path, monkeypatch
):
    source_files = list(make_edge_case_files().items())
    downloads_dir = tmp_path / "downloads"
    job = ArchiveIngest(
        spark,
        str(tmp_path / "job"),
        write_files(downloads_dir, dict(source_files[::2])),
    )
    job.run(job.watch())
    job = ArchiveIngest(
        spark,
        str(tmp_path / "job"),
        write_files(downloads_dir, dict(source_files[1::2])),
        max_files=4,
    )
    old_mtime = time.time() - 1e8
    for path, _ in source_files[1::2]:
        os.utime(downloads_dir / path, (old_mtime, old_mtime))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_first_commit(patch)
        job.run(job.watch())
    summary_df = job.run(job.watch())
    downloads = [parse_download(path, None, data) for path, data in source_files]
    assert_same_rows(summary_df, compute_monthly_summary(downloads, tmp_path / "data"))
    reason_counts = Counter(row.bad_reason for row in job.quarantine.read().collect())
    assert reason_counts == {"unreadable": 4, "no_member": 2, "short": 2}
