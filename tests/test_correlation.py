"""Tests for daily delay correlations between airports."""

import datetime

from blocktime.plans.punctuality.correlation import compute_delay_correlations
from tests.comparing import assert_same_rows
from tests.datasets import day, make_flight, make_dataframe


def test_correlations_for_lagged_constant_and_short_series(spark):
    series = {
        "LEAD": [1, 5, 2, 9],
        "NEXT": [7, 2, 10, 4],
        "FLAT": [0.1] * 4,
        "RARE": [1, 2],
    }
    flights = [
        make_flight(
            0,
            origin=airport,
            flightdate=day("2024-02-27") + datetime.timedelta(n),
            depdelay=float(delay),
        )
        for airport, delays in series.items()
        for n, delay in enumerate(delays)
    ]
    actual = {
        row[:3]: row[3:]
        for row in compute_delay_correlations(
            make_dataframe(spark, "flights", flights), min_days=3
        ).collect()
    }
    assert len(actual) == 12 and actual["LEAD", "NEXT", 0] == actual["NEXT", "LEAD", 0]
    assert_same_rows(
        [actual["LEAD", "NEXT", 1], actual["FLAT", "LEAD", 0]], [(3, 1.0), (4, None)]
    )
