"""Shortest paths through the route network, with no limit on the number of legs.

Searches from different airports or on different days are independent, so they run in parallel Spark tasks
as long as the input of each search is within a size threshold. Larger inputs fall back to iterative joins,
which produce the same result by extending all paths by one leg per iteration.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.operators.skew import (
    hot_key_condition,
    salted_join_with_hot_keys,
    materialize_sized,
)
from blocktime.tuning import repartition_without_coalescing
from blocktime.workspace import materialize, materialize_with_metrics

MAX_ROUTE_BYTES_PER_TASK = 16 * 2**20
MAX_DAY_ROWS_PER_TASK = 5_000_000

# Every path into an airport is joined with all of its outbound routes, so the hot key threshold is low.
_HUB_ROUTES = 1000

_UNREACHABLE = np.iinfo(np.int64).max


def cheapest_paths(
    routes: DataFrame, max_bytes_per_task: int = MAX_ROUTE_BYTES_PER_TASK
) -> DataFrame:
    """Return the minimum total `cost` from each `origin` to every other reachable `dest`.

    `routes` must have one row per origin and dest, with a non-negative cost.
    """
    routes, size_bytes = materialize_sized(
        routes.selectExpr("origin", "dest", "CAST(cost AS DOUBLE) AS cost")
    )
    search = (
        _search_from_each_origin
        if size_bytes <= max_bytes_per_task
        else _search_routes_by_joins
    )
    return search(routes).filter("origin != dest")


def _search_routes_by_joins(routes: DataFrame) -> DataFrame:
    legs = routes.selectExpr("origin AS dest", "dest AS onward", "cost AS leg_cost")
    is_hub = hot_key_condition(legs, ["dest"], _HUB_ROUTES)

    def extend_paths(frontier: DataFrame) -> DataFrame:
        extended = salted_join_with_hot_keys(legs, frontier, ["dest"], is_hub)
        return extended.selectExpr(
            "origin", "onward AS dest", "cost + leg_cost AS cost"
        )

    return _relax_until_converged(routes, extend_paths, ["origin", "dest"], "cost")


def _search_from_each_origin(routes: DataFrame) -> DataFrame:
    """Replicate the routes to every task, and run Dijkstra's algorithm from each origin in the task's shard."""
    n_shards = routes.sparkSession.sparkContext.defaultParallelism

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        adjacency, shard_id = defaultdict(list), 0
        for batch in batches:
            shard_id = batch["share"][0].as_py()
            for origin, dest, cost in zip(
                *(batch[name].to_pylist() for name in ("origin", "dest", "cost"))
            ):
                adjacency[origin].append((dest, cost))
        for origin in sorted(adjacency)[shard_id::n_shards]:
            costs = _dijkstra(adjacency, origin)
            yield pa.record_batch(
                {
                    "origin": [origin] * len(costs),
                    "dest": [*costs],
                    "cost": [*costs.values()],
                }
            )

    replicated = routes.withColumn(
        "share", F.expr(f"explode(sequence(0, {n_shards - 1:d}))")
    )
    return (
        repartition_without_coalescing(replicated, "share")
        .groupBy("share")
        .applyInArrow(search_shard, routes.schema)
    )


def _dijkstra(
    adjacency: dict[str, list[tuple[str, float]]], origin: str
) -> dict[str, float]:
    costs, queue = {origin: 0.0}, [(0.0, origin)]
    while queue:
        cost, airport = heapq.heappop(queue)
        if cost == costs[airport]:
            for dest, leg_cost in adjacency.get(airport, ()):
                if cost + leg_cost < costs.get(dest, math.inf):
                    costs[dest] = cost + leg_cost
                    heapq.heappush(queue, (cost + leg_cost, dest))
    return costs


def earliest_arrivals(
    legs: DataFrame,
    start_airports: Collection[str],
    transfer_minutes: int,
    max_rows_per_task: int = MAX_DAY_ROWS_PER_TASK,
) -> DataFrame:
    """Return the earliest arrival minute (`arrives`) at every other reachable `airport`, per `start` and `day`.

    `legs` has columns `day`, `origin`, `dest`, `leaves` and `arrives`, with times in minutes. Any leg from the start
    airport can be taken; a connecting leg must depart at least `transfer_minutes` after arrival at its origin.
    """
    start_airports = sorted(set(start_airports))
    timetable = materialize(
        legs.groupBy("day", "origin", "dest", "leaves").agg(
            F.min("arrives").alias("arrives")
        )
    )
    oversized_days = [
        row.day
        for row in timetable.groupBy("day")
        .count()
        .filter(f"count > {max_rows_per_task:d}")
        .collect()
    ]
    is_oversized = F.col("day").isin(oversized_days)

    def search_day(day_legs: pa.Table) -> pa.Table:
        return _search_one_day(day_legs, start_airports, transfer_minutes)

    schema = "start string, day date, airport string, arrives bigint"
    arrivals = (
        timetable.filter(~is_oversized).groupBy("day").applyInArrow(search_day, schema)
    )
    if oversized_days:
        arrivals = arrivals.unionByName(
            _search_days_by_joins(
                timetable.filter(is_oversized), start_airports, transfer_minutes
            )
        )
    return arrivals.filter("airport != start")


def _search_one_day(
    legs: pa.Table, start_airports: Sequence[str], transfer_minutes: int
) -> pa.Table:
    airports = pa.chunked_array([*legs["origin"].chunks, *legs["dest"].chunks]).unique()
    origin, dest = (
        pc.index_in(legs[endpoint_col], airports).to_numpy()
        for endpoint_col in ("origin", "dest")
    )
    transfer_cutoffs = legs["leaves"].to_numpy() - transfer_minutes
    arrival_times = legs["arrives"].to_numpy()
    earliest_by_start = np.full((len(start_airports), len(airports)), _UNREACHABLE)
    for earliest, start in zip(earliest_by_start, start_airports):
        frontier = visited = origin == airports.index(start).as_py()
        while frontier.any():
            np.minimum.at(earliest, dest[frontier], arrival_times[frontier])
            frontier = ~visited & (earliest[origin] <= transfer_cutoffs)
            visited = visited | frontier
    start_indices, airport_indices = np.nonzero(earliest_by_start != _UNREACHABLE)
    return pa.table(
        {
            "start": pa.array(start_airports, pa.string()).take(start_indices),
            "day": pa.repeat(legs["day"][0], len(start_indices)),
            "airport": airports.take(airport_indices),
            "arrives": earliest_by_start[start_indices, airport_indices],
        }
    )


def _search_days_by_joins(
    timetable: DataFrame, start_airports: Sequence[str], transfer_minutes: int
) -> DataFrame:
    legs = timetable.selectExpr(
        "day", "origin AS airport", "dest", "leaves", "arrives AS lands"
    )
    is_hub = hot_key_condition(legs, ["day", "airport"])

    def extend_paths(frontier: DataFrame) -> DataFrame:
        connections = salted_join_with_hot_keys(
            legs, frontier, ["day", "airport"], is_hub
        )
        valid_connections = connections.filter(
            f"leaves >= arrives + {transfer_minutes:d}"
        )
        return valid_connections.selectExpr(
            "start", "day", "dest AS airport", "lands AS arrives"
        )

    first_legs = timetable.filter(F.col("origin").isin(start_airports))
    direct_arrivals = first_legs.selectExpr(
        "origin AS start", "day", "dest AS airport", "arrives"
    )
    return _relax_until_converged(
        direct_arrivals, extend_paths, ["start", "day", "airport"], "arrives"
    )


def _relax_until_converged(
    candidates: DataFrame,
    extend_paths: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Track the minimum `value_col` per key, calling `extend_paths` on the improved rows until no row improves.

    Each iteration materializes only the rows that improved.
    """
    accumulated = candidates.limit(0)
    while True:
        improved = (
            accumulated.withColumn("before", F.col(value_col))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(F.min(value_col).alias(value_col), F.min("before").alias("before"))
            .filter(f"before IS NULL OR {value_col} < before")
        )
        improved, metrics = materialize_with_metrics(
            improved.drop("before"), improved=F.count("*")
        )
        if not metrics["improved"]:
            return accumulated.groupBy(*keys).agg(F.min(value_col).alias(value_col))
        accumulated = accumulated.unionByName(improved)
        candidates = extend_paths(improved)
