"""Tests for historical rankings, using cases small enough to verify by hand."""

import pytest

from blocktime.catalog import QUERIES
from blocktime.plans.rankings.history import (
    backtest_recommendations,
    compute_point_in_time_rankings,
    decompose_yearly_change,
)
from tests.comparing import assert_same_rows
from tests.datasets import day, make_flight, make_dataframe, parse_utc_timestamp


def test_correction_affects_only_later_rankings(spark):
    flights = [
        make_flight(
            1, arrdelay=30.0, received_at=parse_utc_timestamp("2024-03-31T23:59:59")
        ),
        make_flight(2, arrdelay=2.0, received_at=parse_utc_timestamp("2024-05-01")),
        make_flight(3, uniquecarrier="BB", arrdelay=10.0),
        make_flight(4, uniquecarrier="BB", arrdelay=10.0),
        make_flight(
            5,
            uniquecarrier="BB",
            cancelled=1.0,
            received_at=parse_utc_timestamp("2024-06-15"),
        ),
        make_flight(6, flightnum=None, arrdelay=500.0),
    ]
    initial_ranking = [("BB", 10.0, 1), ("AA", 30.0, 2)]
    before = [
        (day(month_end), *entry)
        for month_end in ("2024-03-31", "2024-04-30")
        for entry in initial_ranking
    ]
    after = [
        (day("2024-05-31"), "AA", 2.0, 1),
        (day("2024-05-31"), "BB", 10.0, 2),
        (day("2024-06-30"), "AA", 2.0, 1),
    ]
    assert_same_rows(
        compute_point_in_time_rankings(make_dataframe(spark, "flights", flights)).drop(
            "n_flights"
        ),
        before + after,
    )


def test_shift_to_high_delay_route_is_attributed_to_route_mix(spark):
    flight_specs = (
        [(2023, "SFO", 0.0)] * 3
        + [(2023, "ORD", 40.0), (2024, "SFO", -1.0)]
        + [(2024, "ORD", 39.0)] * 3
    )
    flights = [
        make_flight(n, flightdate=day(f"{year}-05-01"), dest=dest, arrdelay=delay)
        for n, (year, dest, delay) in enumerate(
            [*flight_specs, (2021, "SFO", 7.0), (2024, None, 7.0)]
        )
    ]
    breakdown = decompose_yearly_change(make_dataframe(spark, "flights", flights))
    assert_same_rows(breakdown, [("AA", 2024, 10.0, 29.0, 19.0, -1.0, 20.0, 0.0, 0.0)])


def test_decomposition_sums_to_total_change(spark, odd_dir):
    rows = QUERIES["carrier_delay_change_breakdown"](spark, odd_dir).collect()
    assert any(row.from_new_routes and row.from_dropped_routes for row in rows)
    assert [sum(row[-4:]) for row in rows] == pytest.approx(
        [row.change for row in rows]
    )


def test_backtest_uses_only_past_data_and_active_carriers(spark):
    flight_specs = [
        (1, "AA", 5.0),
        (1, "BB", 9.0),
        (1, "CC", 0.0),
        (2, "AA", 20.0),
        (2, "BB", 8.0),
    ]
    flight_specs += [
        (3, "AA", 10.0),
        (3, "BB", 4.0),
        (3, "DD", 0.0),
        (4, "BB", 1.0),
        (8, "AA", 1.0),
        (8, "BB", 2.0),
    ]
    flights = [
        make_flight(
            n,
            flightdate=day(f"2024-0{month}-09"),
            uniquecarrier=carrier,
            arrdelay=delay,
        )
        for n, (month, carrier, delay) in enumerate(flight_specs)
    ]
    expected = [(day("2024-02-01"), 1, 0, 1, -12.0), (day("2024-03-01"), 1, 1, 1, 1.0)]
    assert_same_rows(
        backtest_recommendations(make_dataframe(spark, "flights", flights)), expected
    )
