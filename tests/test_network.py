"""Tests for graph algorithms against dense-matrix reference implementations, with and without broadcast joins."""

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from blocktime.catalog import QUERIES
from blocktime.functions.clock import with_local_times
from blocktime.operators.paths import cheapest_paths, earliest_arrivals
from blocktime.plans.network.communities import find_regions
from blocktime.plans.network.components import find_connected_components
from blocktime.plans.network.pagerank import pagerank
from blocktime.plans.network.routings import filter_flown_legs
from blocktime.sources.tables import read_flights
from blocktime.tuning import session_settings
from tests.comparing import assert_same_rows, duckdb_rows, collect_sorted_rows
from tests.datasets import make_flight, make_dataframe

COMPLETED_FLIGHTS_SQL = "FROM flights WHERE cancelled = 0 AND diverted = 0 AND origin IS NOT NULL AND dest IS NOT NULL"


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    """Run a test with automatic broadcast joins enabled, then disabled to simulate a graph too large to broadcast."""
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


def make_flights_for_routes(spark, routes):
    return make_dataframe(
        spark,
        "flights",
        [make_flight(n, origin=a, dest=b) for n, (a, b) in enumerate(routes)],
    )


def build_adjacency_matrix(
    routes: list[tuple], fill_value: float
) -> tuple[list[str], np.ndarray]:
    airports = sorted({airport for route in routes for airport in route[:2]})
    matrix = np.full((len(airports), len(airports)), fill_value)
    for origin, dest, weight in routes:
        matrix[airports.index(origin), airports.index(dest)] = weight
    return airports, matrix


def compute_all_pairs_shortest_paths(routes: list[tuple]) -> list[tuple]:
    airports, cost = build_adjacency_matrix(routes, np.inf)
    for via in range(len(airports)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    return [
        (airports[a], airports[b], float(cost[a, b]))
        for a, b in np.argwhere(np.isfinite(cost))
        if a != b
    ]


def compute_exact_pagerank(routes: list[tuple], damping: float = 0.85) -> list[tuple]:
    airports, weights = build_adjacency_matrix(routes, 0.0)
    n = len(airports)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition = np.where(out_weights > 0, weights / np.maximum(out_weights, 1), 1 / n)
    return list(
        zip(
            airports,
            np.linalg.solve(
                np.eye(n) - damping * transition.T, np.full(n, (1 - damping) / n)
            ).tolist(),
        )
    )


def test_fewest_legs(spark, data_dir):
    routes = duckdb_rows(
        data_dir, f"SELECT origin, dest, 1 {COMPLETED_FLIGHTS_SQL} GROUP BY ALL"
    )
    expected = [(a, b, int(n)) for a, b, n in compute_all_pairs_shortest_paths(routes)]
    assert_same_rows(QUERIES["fewest_legs_between_airports"](spark, data_dir), expected)


def test_least_delay_routing(spark, data_dir):
    cost_expr = "avg(if(arrdelay < 0, 0, arrdelay))"
    routes = duckdb_rows(
        data_dir,
        f"SELECT origin, dest, {cost_expr} {COMPLETED_FLIGHTS_SQL} AND arrdelay IS NOT NULL GROUP BY ALL",
    )
    direct_costs = {route[:2]: route[2] for route in routes}
    expected = [
        (*path, direct_costs.get(path[:2]))
        for path in compute_all_pairs_shortest_paths(routes)
    ]
    assert_same_rows(QUERIES["least_delay_routing"](spark, data_dir), expected)


@pytest.mark.parametrize("bytes_in_task", [0, 2**20])
def test_cheapest_paths_with_task_local_and_join_strategies(spark, bytes_in_task):
    chain = [(a, b, 1.0) for a, b in pairwise("ABCDEFG")]
    routes = [
        *chain,
        ("A", "G", 9.0),
        ("C", "B", 0.0),
        ("G", "G", 0.0),
        ("X", "", 0.0),
        ("", "X", 0.0),
    ]
    actual = cheapest_paths(
        spark.createDataFrame(routes, "origin string, dest string, cost double"),
        bytes_in_task,
    )
    assert_same_rows(actual, compute_all_pairs_shortest_paths(routes))


def test_earliest_arrivals_are_unchanged_when_days_exceed_task_limit(spark, odd_dir):
    timed_flights = with_local_times(
        filter_flown_legs(read_flights(spark, odd_dir))
    ).dropna(subset=["actual_dep", "actual_arr"])
    legs = timed_flights.selectExpr(
        "flightdate AS day",
        "origin",
        "dest",
        "actual_dep AS leaves",
        "actual_arr AS arrives",
    )
    max_legs = int(
        np.median([row["count"] for row in legs.groupBy("day").count().collect()])
        * 0.85
    )
    origins = ["CMI", "lax", "nowhere"]
    assert collect_sorted_rows(
        earliest_arrivals(legs, origins, 30, max_legs)
    ) == collect_sorted_rows(earliest_arrivals(legs, origins, 30))


def test_pagerank(spark, data_dir):
    expected = compute_exact_pagerank(
        duckdb_rows(
            data_dir,
            f"SELECT origin, dest, count(*) {COMPLETED_FLIGHTS_SQL} GROUP BY ALL",
        )
    )
    assert_same_rows(
        QUERIES["airport_pagerank"](spark, data_dir), expected, tolerance=1e-11
    )


def test_pagerank_with_sinks_sources_and_loops(spark, either_join):
    routes = [
        *pairwise("ABCDA"),
        ("A", "B"),
        ("A", "A"),
        ("C", "sink"),
        ("source", "D"),
        ("X", "Y"),
        ("Y", "X"),
    ]
    scores = pagerank(
        make_flights_for_routes(spark, routes), damping=0.4, tolerance=1e-7
    )
    expected = compute_exact_pagerank(
        [(*route, n) for route, n in Counter(routes).items()], damping=0.4
    )
    assert_same_rows(scores, expected, tolerance=1e-6)


def test_pagerank_on_long_directed_chain(spark):
    routes = list(pairwise(f"A{n:02d}" for n in range(40)))
    expected = compute_exact_pagerank([(*route, 1) for route in routes])
    assert_same_rows(
        pagerank(make_flights_for_routes(spark, routes)), expected, tolerance=1e-10
    )


def test_connected_components_on_long_chain(spark):
    chain = [f"A{n:05d}" for n in np.random.default_rng(0).permutation(25_000)]
    components = find_connected_components(
        make_flights_for_routes(spark, [*pairwise(chain), ("Z", "Z")])
    )
    assert collect_sorted_rows(
        components.groupBy("component", "component_size").count()
    ) == [("A00000", 25_000, 25_000), ("Z", 1, 1)]


def test_find_regions_recovers_planted_cliques(spark, either_join):
    cliques = [[f"{name}{n}" for n in range(5)] for name in "ABC"]
    routes = [pair for clique in cliques for pair in combinations(clique, 2)] * 3 + [
        ("A4", "B4"),
        ("B3", "C3"),
    ]
    actual = find_regions(make_flights_for_routes(spark, [*routes, ("Z", "Z")]))
    cross_region_counts = {"A": 1, "B": 2, "C": 1}
    expected = [
        (airport, clique[0], 5, 30, cross_region_counts[airport[0]])
        for clique in cliques
        for airport in clique
    ]
    assert_same_rows(actual.drop("community"), [*expected, ("Z", "Z", 1, 1, 0)])


def test_regions_have_more_internal_than_cross_region_flights(spark, data_dir):
    actual = QUERIES["airport_communities"](spark, data_dir).collect()
    routes = duckdb_rows(
        data_dir, f"SELECT origin, dest, count(*) {COMPLETED_FLIGHTS_SQL} GROUP BY ALL"
    )
    airports, weights = build_adjacency_matrix(routes, 0.0)
    actual.sort(key=lambda row: row.airport)
    assert [row.airport for row in actual] == airports
    regions = np.array([row.region for row in actual])
    for row in actual:
        in_region = regions == row.region
        assert row.flights_inside == weights[in_region][:, in_region].sum()
        assert (
            row.flights_across
            == weights[in_region][:, ~in_region].sum()
            + weights[~in_region][:, in_region].sum()
        )
        assert (
            row.flights_inside > row.flights_across
            and row.region_size == in_region.sum()
        )


def test_communities_have_high_modularity(spark, sample_dir):
    actual = sorted(
        QUERIES["airport_communities"](spark, sample_dir).collect(),
        key=lambda row: row.airport,
    )
    _, weights = build_adjacency_matrix(
        duckdb_rows(
            sample_dir,
            f"SELECT origin, dest, count(*) {COMPLETED_FLIGHTS_SQL} GROUP BY ALL",
        ),
        0.0,
    )
    edge_fractions = (weights + weights.T) / (2 * weights.sum())
    communities = np.array([row.community for row in actual])
    modularity_matrix = edge_fractions - np.outer(
        edge_fractions.sum(axis=0), edge_fractions.sum(axis=0)
    )
    assert modularity_matrix[communities[:, None] == communities].sum() > 0.2
