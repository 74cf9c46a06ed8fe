"""Tests for deriving local timestamps from clock times and delays."""

import pytest

from blocktime.functions.clock import (
    LOCAL_TIMES,
    local_timestamp,
    with_non_null_times,
    with_local_times,
)
from tests.comparing import collect_sorted_rows
from tests.datasets import make_flight, make_dataframe, make_edge_case_flights


@pytest.mark.parametrize(
    "times", [*([time] for time in LOCAL_TIMES), LOCAL_TIMES], ids="+".join
)
def test_with_non_null_times_matches_dropna(spark, times):
    outliers = [
        make_flight(1, depdelay=1e15),
        make_flight(2, arrdelay=-(2.0**31)),
        make_flight(3, depdelay=2.0**31 - 1),
    ]
    flights = make_dataframe(spark, "flights", make_edge_case_flights(1000) + outliers)
    assert collect_sorted_rows(
        with_non_null_times(flights, *times)
    ) == collect_sorted_rows(with_local_times(flights).dropna(subset=list(times)))


def test_supports_large_delays_within_timestamp_range(spark):
    flights = with_non_null_times(
        make_dataframe(spark, "flights", [make_flight(1, depdelay=1e11)]), "actual_dep"
    )
    timestamps = flights.select(
        local_timestamp("sched_dep").alias("due"),
        local_timestamp("actual_dep").alias("gone"),
    )
    assert collect_sorted_rows(
        timestamps.selectExpr("timestampdiff(MINUTE, due, gone)")
    ) == [(10**11,)]
