"""Tests for detecting and repairing errors in the flight feed and lookup tables. The errors are synthetic."""

import datetime

from blocktime.catalog import QUERIES
from blocktime.plans.connections.clock_offsets import infer_utc_offsets
from blocktime.plans.quality.audits import find_volume_shortfalls
from blocktime.plans.quality.repairs import write_repaired
from blocktime.sources.tables import read_deliveries
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.datasets import day, make_flight, make_dataframe

AIRPORTS = [
    ("LAX", "A", "CA", -480),
    ("SFO", "B", "CA", -480),
    ("ORD", "C", "IL", None),
]
CARRIERS = [("AA", "Alpha")]


def test_repair_preserves_all_records_and_fixes_only_unambiguous_errors(
    spark, tmp_path
):
    unchanged = [
        make_flight(4, origin="lxa", dest=None),
        make_flight(5, depdelay=1450.0, arrdelay=1445.0),
        make_flight(6, depdelay=1450.0, arrdelay=None),
        make_flight(7, arrdelay=900.0),
    ]
    repairable = [
        make_flight(1, uniquecarrier="aa\xa0", dest=" SFO"),
        make_flight(2, depdelay=1445.0),
        make_flight(3, arrdelay=-1430.0),
    ]
    lookup_dfs = (
        make_dataframe(spark, "airports", AIRPORTS),
        make_dataframe(spark, "carriers", CARRIERS),
    )
    output_dir = str(tmp_path / "mended")
    changed_df = write_repaired(
        make_dataframe(spark, "flights", repairable + unchanged),
        *lookup_dfs,
        output_dir
    )
    assert_same_rows(
        changed_df.select("record_id", "repaired_columns"),
        [(1, "uniquecarrier,dest"), (2, "depdelay"), (3, "arrdelay")],
    )
    repaired = [
        make_flight(1),
        make_flight(2, depdelay=5.0),
        make_flight(3, arrdelay=10.0),
    ]
    assert collect_sorted_rows(
        read_deliveries(spark, output_dir)
    ) == collect_sorted_rows(make_dataframe(spark, "flights", repaired + unchanged))


def test_volume_audit_flags_partial_and_missing_days_but_not_weekly_seasonality(spark):
    days = [day("2024-01-01") + datetime.timedelta(n) for n in range(42)]
    daily_counts = {date: 5 if date.weekday() == 5 else 40 for date in days} | {
        days[16]: 12,
        days[24]: 0,
        days[25]: 30,
    }
    flight_dates = [
        None,
        *(date for date, count in daily_counts.items() for _ in range(count)),
    ]
    flights = [
        make_flight(n, flightdate=date, uniquecarrier=carrier)
        for n, date in enumerate(flight_dates)
        for carrier in ("AA", "ZZ")
    ]
    shortfalls_df = find_volume_shortfalls(
        make_dataframe(spark, "flights", flights),
        make_dataframe(spark, "carriers", CARRIERS),
    )
    assert_same_rows(
        shortfalls_df, [("AA", days[16], 12, 40.0), ("AA", days[24], 0, 40.0)]
    )


def test_infers_utc_offset_when_local_arrival_time_precedes_departure(spark):
    flights = [
        make_flight(1, origin="LAX", dest="ORD", deptime=2300, arrtime=230),
        make_flight(
            2, origin="ORD", dest="LAX", deptime=1010, depdelay=10.0, arrtime=934
        ),
        make_flight(3, origin="SFO", dest="ORD"),
    ]
    offsets_df = infer_utc_offsets(
        make_dataframe(spark, "flights", flights),
        make_dataframe(spark, "airports", AIRPORTS),
    )
    assert collect_sorted_rows(offsets_df) == [("ORD", None, -360, 1, 1)]


def test_inferred_offsets_match_listed_offsets_and_fill_missing_ones(spark, sample_dir):
    rows = QUERIES["airport_clock_offsets"](spark, sample_dir).collect()
    matches = [
        row.inferred_offset == row.listed_offset
        for row in rows
        if row.listed_offset is not None
    ]
    assert 100 < len(matches) < len(rows)
    assert sum(matches) >= 0.99 * len(matches)
