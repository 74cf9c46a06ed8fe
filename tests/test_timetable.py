"""Tests for timetable reconstruction. All flights are synthetic."""

import pytest
from pyspark.sql import functions as F

from blocktime.plans.connections import timetable
from blocktime.plans.connections.timetable import (
    build_timetable_periods,
    timetable_reconstruction,
)
from blocktime.sources.tables import read_flights
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.datasets import day, make_flight, make_dataframe, parse_utc_timestamp


def test_plan_shuffles_once_and_prunes_status_columns(spark, odd_dir, capsys):
    timetable_reconstruction(spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "cancelled" not in plan and "diverted" not in plan


def test_skew_handling_produces_same_periods(spark, odd_dir):
    periods_df = build_timetable_periods(read_flights(spark, odd_dir), task_rows=200)
    assert_matches_sql(periods_df, timetable_reconstruction, odd_dir)


@pytest.mark.parametrize("settings", [{}, {"task_rows": 10}])
def test_handles_null_keys_duplicate_ids_and_retracted_times(spark, settings):
    first_day, second_day, third_day = (day(f"2024-03-0{n}") for n in (4, 5, 6))
    records = [
        *[make_flight(1, flightdate=first_day)] * 2,
        make_flight(
            2, flightdate=second_day, deptime=905, depdelay=-20.0, cancelled=1.0
        ),
        make_flight(2, flightdate=second_day, deptime=910, depdelay=10.0),
        make_flight(4, flightdate=third_day),
        make_flight(
            3,
            flightdate=third_day,
            deptime=None,
            received_at=parse_utc_timestamp("2024-03-09"),
        ),
        *[make_flight(5, flightnum=None), make_flight(6, flightdate=None)] * 2,
    ]
    periods_df = build_timetable_periods(
        make_dataframe(spark, "flights", records), **settings
    )
    assert collect_sorted_rows(periods_df) == [
        ("AA", "1", "LAX", "SFO", first_day, second_day, 900, 1030, "12", 2)
    ]
    assert build_timetable_periods(
        make_dataframe(spark, "flights", []), **settings
    ).isEmpty()


@pytest.mark.parametrize(("services", "copies"), [(1000, 0), (6000, 0), (1000, 5000)])
def test_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, services, copies
):
    repartition = timetable.dealt_by_size
    partition_sizes = []

    def capture_partition_sizes(*args):
        repartitioned_df = repartition(*args)
        partition_sizes.extend(
            n
            for _, n in repartitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return repartitioned_df

    monkeypatch.setattr(timetable, "dealt_by_size", capture_partition_sizes)
    records = [
        make_flight(n, flightnum=str(n) if n < services else "0")
        for n in range(services + copies)
    ]
    assert (
        build_timetable_periods(
            make_dataframe(spark, "flights", records), task_rows=500
        ).count()
        == services
    )
    assert max(partition_sizes) < 750
