"""Tests that approximate query results stay within their documented error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blocktime.catalog import QUERIES
from blocktime.plans.estimates.sampling import (
    bootstrap_carrier_means,
    sample_carrier_means,
)
from blocktime.plans.estimates.sketches import (
    estimate_busiest_routes,
    estimate_distinct_services,
    summarize_services,
)
from blocktime.sources.tables import read_flights
from tests.comparing import duckdb_rows, collect_sorted_rows
from tests.datasets import make_flight, make_dataframe

ARRIVED_FLIGHTS_SQL = (
    "FROM flights WHERE cancelled = 0 AND diverted = 0 AND arrdelay IS NOT NULL"
)
HAS_ROUTE_FILTER = "origin IS NOT NULL AND dest IS NOT NULL"


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def generate_flights(spark, num_rows: int, **column_exprs: str):
    """Generate synthetic flights, overriding the given columns with SQL expressions over `id`."""
    template = make_dataframe(spark, "flights", [make_flight(0)]).first().asDict()
    constants = {name: F.lit(value) for name, value in template.items()}
    return spark.range(num_rows, numPartitions=7).withColumns(
        constants | {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def test_route_quantiles(spark, data_dir):
    routes = duckdb_rows(
        data_dir,
        f"SELECT origin, dest, list(arrdelay) {ARRIVED_FLIGHTS_SQL} AND {HAS_ROUTE_FILTER} GROUP BY ALL",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            QUERIES["approx_route_delay_quantiles"](spark, data_dir)
        )
    }
    assert len(actual) == len(routes)
    for origin, dest, delays in routes:
        n, *quantiles = actual[origin, dest]
        assert n == len(delays) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays
            assert np.less(delays, value).sum() <= (q + 0.01) * n
            assert np.less_equal(delays, value).sum() >= (q - 0.01) * n


def test_distinct_services(spark, data_dir):
    exact = duckdb_rows(
        data_dir,
        f"""SELECT origin, date_trunc('month', flightdate)::DATE AS month, count(*),
                   count(DISTINCT (uniquecarrier, flightnum, dest))
            FROM flights
            WHERE {HAS_ROUTE_FILTER} AND flightdate IS NOT NULL AND uniquecarrier IS NOT NULL AND flightnum IS NOT NULL
            GROUP BY origin, ROLLUP (month)""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            QUERIES["approx_distinct_services"](spark, data_dir)
        )
    }
    assert len(actual) == len(exact)
    for origin, month, n_flights, n_services in exact:
        assert actual[origin, month] == (
            n_flights,
            pytest.approx(n_services, rel=0.1, abs=2),
        )


def test_service_sketch_size_is_bounded(spark):
    sketches = summarize_services(
        generate_flights(spark, 300_000, flightnum="CAST(id % 200000 AS STRING)")
    )
    assert len(sketches.first().services) < 10_000
    assert [
        row.approx_services for row in estimate_distinct_services(sketches).collect()
    ] == [pytest.approx(2e5, 0.05)] * 2


def assert_heavy_hitters(actual: list[tuple], exact: list[tuple]) -> None:
    counts = {row[:2]: row[2] for row in exact}
    estimates = {row[:2]: row[2] for row in actual}
    total = sum(counts.values())
    assert {
        route for route, n in counts.items() if n >= 0.004 * total
    } <= estimates.keys()
    for route, estimate in estimates.items():
        assert (
            counts[route] >= 0.003 * total
            and abs(estimate - counts[route]) <= 0.001 * total
        )


def test_busiest_routes(spark, data_dir):
    exact = duckdb_rows(
        data_dir,
        f"SELECT origin, dest, count(*) FROM flights WHERE {HAS_ROUTE_FILTER} GROUP BY ALL",
    )
    assert_heavy_hitters(
        collect_sorted_rows(QUERIES["approx_busiest_routes"](spark, data_dir)), exact
    )


def test_busiest_routes_when_cardinality_exceeds_sketch_capacity(spark):
    dest_expr = "CASE WHEN id % 250 = 0 THEN 'just' WHEN id % 3 = 0 THEN 'hub' WHEN id % 340 = 1 THEN 'not' ELSE hex(id) END"
    flights = generate_flights(spark, 200_000, dest=dest_expr)
    assert_heavy_hitters(
        collect_sorted_rows(estimate_busiest_routes(flights)),
        collect_sorted_rows(flights.groupBy("origin", "dest").count()),
    )


def test_sampled_means(spark, data_dir):
    select_list = "uniquecarrier, count(*), avg(arrdelay), stddev_pop(arrdelay)"
    exact = duckdb_rows(
        data_dir,
        f"SELECT {select_list} {ARRIVED_FLIGHTS_SQL} AND uniquecarrier IS NOT NULL GROUP BY ALL",
    )
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            QUERIES["sampled_carrier_delay"](spark, data_dir)
        )
    }
    assert len(actual) == len(exact)
    for carrier, n, mean, stddev in exact:
        if n <= 2000:
            assert actual[carrier] == (n, n, pytest.approx(mean))
        else:
            approx_mean = pytest.approx(mean, abs=6 * stddev / math.sqrt(2000))
            assert actual[carrier] == (n, pytest.approx(2000, abs=300), approx_mean)


def test_sample_depends_on_seed_not_partitioning(spark, sample_dir):
    flights = read_flights(spark, sample_dir)
    sample = collect_sorted_rows(sample_carrier_means(flights, seed=1))
    assert sample == collect_sorted_rows(
        sample_carrier_means(flights.repartition(9), seed=1)
    )
    assert sample != collect_sorted_rows(sample_carrier_means(flights, seed=2))


def assert_confidence_intervals(
    actual: list[tuple], data_dir: str, min_days: int
) -> None:
    expected = duckdb_rows(
        data_dir,
        f"""WITH days AS (
                SELECT uniquecarrier, flightdate, count(*) AS n, sum(arrdelay) AS total
                {ARRIVED_FLIGHTS_SQL} AND uniquecarrier IS NOT NULL AND flightdate IS NOT NULL GROUP BY ALL)
            SELECT uniquecarrier, sum(n)::BIGINT, any_value(mean), sqrt(sum((total - n * mean) ** 2)) / sum(n)
            FROM (SELECT *, sum(total) OVER w / sum(n) OVER w AS mean
                  FROM days WINDOW w AS (PARTITION BY uniquecarrier))
            GROUP BY ALL HAVING count(*) >= {min_days} ORDER BY uniquecarrier""",
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected] != []
    for (_, _, mean, std_error, low, high), (_, _, exact_mean, expected_se) in zip(
        actual, expected
    ):
        assert mean == pytest.approx(exact_mean) and std_error == pytest.approx(
            expected_se, rel=0.15
        )
        assert (
            0.8 <= (mean - low) / expected_se <= 3.5
            and 0.8 <= (high - mean) / expected_se <= 3.5
        )


def test_bootstrap_on_sample_data(spark, sample_dir):
    assert_confidence_intervals(
        collect_sorted_rows(QUERIES["carrier_delay_bootstrap"](spark, sample_dir)),
        sample_dir,
        100,
    )


def test_bootstrap_on_edge_cases(spark, odd_dir):
    assert_confidence_intervals(
        collect_sorted_rows(
            bootstrap_carrier_means(read_flights(spark, odd_dir), min_days=15)
        ),
        odd_dir,
        15,
    )
