"""Tests for aircraft rotation inference."""

from collections import defaultdict

import pytest

from blocktime.catalog import QUERIES
from blocktime.plain_sql import load_plain_sql
from blocktime.plans.connections.rotations import infer_rotations
from blocktime.sources.tables import read_flights
from tests.comparing import assert_same_rows, duckdb_rows, collect_sorted_rows
from tests.datasets import make_flight, make_dataframe, parse_utc_timestamp


def make_leg(
    record_id,
    flight_number,
    route,
    departure_hour,
    arrival_hour,
    depdelay=0,
    arrdelay=0,
    **overrides,
):
    """Build a flight record from scheduled times in hours and delays in minutes."""

    def to_actual_hhmm(scheduled_hour, delay):
        hours, minutes = divmod(round(scheduled_hour * 60) + delay, 60)
        return hours * 100 + minutes

    origin, dest = route.split("-")
    times = {
        "deptime": to_actual_hhmm(departure_hour, depdelay),
        "arrtime": to_actual_hhmm(arrival_hour, arrdelay),
    }
    delays = {"depdelay": float(depdelay), "arrdelay": float(arrdelay)}
    return make_flight(
        record_id,
        flightnum=flight_number,
        origin=origin,
        dest=dest,
        **times,
        **delays,
        **overrides,
    )


def test_delay_is_traced_across_flight_numbers(spark):
    flights = [
        make_leg(1, "10", "SFO-LAX", 6, 7),
        make_leg(2, "10", "LAX-ORD", 8, 10, 60, 70),
        make_leg(3, "20", "ORD-IAH", 10.5, 12, 65, 60),
        make_leg(4, "30", "IAH-CMI", 13, 14, 20, 5),
        make_leg(5, "40", "CMI-SFO", 15, 17, 90, 90),
        make_leg(6, "50", "JFK-LAX", 5, 7.5),
        make_leg(7, "60", "LAX-JFK", 9, 12),
        make_leg(8, "70", "JFK-ORD", 17, 18),
        make_leg(9, "80", "ORD-JFK", 10.5, 12, uniquecarrier="BB"),
        make_leg(
            10, "30", "IAH-CMI", 13, 14, received_at=parse_utc_timestamp("2024-03-05")
        ),
        make_leg(11, "90", "SFO-LAX", 18, 19, cancelled=1.0),
    ]
    rotations_df = infer_rotations(make_dataframe(spark, "flights", flights))
    assert_same_rows(
        rotations_df.select(
            "record_id",
            "rotation_id",
            "leg_no",
            "previous_id",
            "inherited_delay",
            "first_cause_id",
        ),
        [
            (1, 1, 1, None, 0.0, None),
            (2, 1, 2, 1, 0.0, None),
            (3, 1, 3, 2, 60.0, 2),
            (4, 1, 4, 3, 20.0, 2),
            (5, 1, 5, 4, 0.0, None),
            (6, 6, 1, None, 0.0, None),
            (7, 6, 2, 6, 0.0, None),
            (8, 8, 1, None, 0.0, None),
            (9, 9, 1, None, 0.0, None),
        ],
    )


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_rotations_match_per_airport_lifo_reference_model(spark, request, data):
    data_dir = request.getfixturevalue(data)
    legs = duckdb_rows(
        data_dir,
        f"""WITH current AS ({load_plain_sql(QUERIES["flight_corrections_merge"])})
            SELECT flightdate, uniquecarrier, flightnum, leaves, record_id, origin, dest,
                   leaves + ((arrtime // 100 * 60 + arrtime % 100 - arrdelay - leaves) % 1440 + 1440) % 1440
            FROM (SELECT *, ((deptime // 100 * 60 + deptime % 100 - depdelay) % 1440 + 1440) % 1440 AS leaves
                  FROM current)
            WHERE cancelled = 0 AND diverted = 0 AND leaves IS NOT NULL AND arrdelay IS NOT NULL
              AND least(deptime, arrtime) >= 0 AND deptime <= 2400 AND arrtime <= 2400
              AND deptime % 100 < 60 AND arrtime % 100 < 60""",
    )
    legs.sort()
    predecessors = {
        b[4]: a[4]
        for a, b in zip(legs, legs[1:])
        if a[:3] == b[:3] and a[6] == b[5] and 1 <= b[3] - a[7] <= 240
    }
    through_inbound_ids = set(predecessors.values())
    events = [
        (row[7] + 20, False, row[4], (*row[:2], row[6]))
        for row in legs
        if row[4] not in through_inbound_ids
    ]
    events += [
        (row[3], True, row[4], (*row[:2], row[5]))
        for row in legs
        if row[4] not in predecessors
    ]
    available_aircraft = defaultdict(list)
    for minute, is_departure, record_id, station_key in sorted(events):
        if not is_departure:
            available_aircraft[station_key].append((minute, record_id))
        elif available_aircraft[station_key]:
            ready_minute, inbound_id = available_aircraft[station_key].pop()
            if minute - ready_minute <= 220:
                predecessors[record_id] = inbound_id

    def get_rotation_position(record_id, leg_no=1):
        return (
            get_rotation_position(predecessors[record_id], leg_no + 1)
            if record_id in predecessors
            else (record_id, leg_no)
        )

    rotations_df = QUERIES["aircraft_rotation_inference"](spark, data_dir)
    expected = [
        (row[4], predecessors.get(row[4]), *get_rotation_position(row[4]))
        for row in legs
    ]
    assert_same_rows(
        rotations_df.select("record_id", "previous_id", "rotation_id", "leg_no"),
        expected,
    )
    assert len(predecessors) > len(through_inbound_ids) > 0


def test_unskewed_days_are_shuffled_once_and_not_materialized(spark, odd_dir, capsys):
    flights_df = read_flights(spark, odd_dir)
    rotations_df = infer_rotations(flights_df)
    rotations_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(rotations_df.inputFiles()) == sorted(flights_df.inputFiles())


def test_splitting_skewed_days_produces_same_rotations(spark):
    routes = ["SFO-LAX", "LAX-ORD", "ORD-LAX", "LAX-SFO"]
    skewed_legs = [
        make_leg(
            4 * aircraft + n,
            str(aircraft + n // 2 * 50),
            route,
            6 + 2 * n + aircraft % 3,
            7 + 2 * n + aircraft % 3,
            30,
            aircraft * 2,
        )
        for aircraft in range(40)
        for n, route in enumerate(routes)
    ]
    unskewed_legs = [
        make_leg(200 + n, str(n), route, 6 + 2 * n, 7 + 2 * n, uniquecarrier="BB")
        for n, route in enumerate(routes)
    ]
    flights_df = make_dataframe(spark, "flights", skewed_legs + unskewed_legs)
    rotations_df = infer_rotations(flights_df, task_rows=20)
    assert (
        rotations_df.inputFiles()
        and rotations_df.filter("first_cause_id != previous_id").count()
    )
    assert collect_sorted_rows(rotations_df) == collect_sorted_rows(
        infer_rotations(flights_df)
    )
