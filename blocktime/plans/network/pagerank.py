"""Airport importance by weighted PageRank over the flown routes.

The scores are proportional to the solution of visits = 1 + damping * (incoming visits), which also handles
dangling nodes (airports without departures). Each power iteration is one join with the routes and one aggregation.

Shuttle routes between two airports make plain power iteration converge very slowly. Each pass of a few iterations
therefore ends with reduced rank extrapolation (Sidi, 2008): the next pass starts from the linear combination of
iterates closest to a fixed point. Its weights come from the residuals' inner products, aggregated in the same pass.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.plans.network.routings import filter_flown_legs
from blocktime.sources.tables import read_flights
from blocktime.tuning import create_loop_session
from blocktime.workspace import (
    drop_materialized,
    materialize_with_metrics,
    reopen_in_session,
)

_STEPS_PER_PASS = 12

# The residuals of a pass are nearly collinear; ridge regularization keeps the extrapolation system solvable.
_RIDGE = 1e-14


def pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each airport's PageRank, weighted by flight count, with teleport probability 1 - `damping`.

    The L1 error of the scores is less than `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("the damping must be at least 0 and below 1")
    edges, edge_metrics = materialize_with_metrics(
        _build_transition_edges(flights, damping), n=F.count("*")
    )
    edges = reopen_in_session(
        edges, create_loop_session(flights.sparkSession, edge_metrics["n"])
    )
    initial_scores = edges.filter("origin = dest").selectExpr(
        "origin AS airport", "1D AS visits_0"
    )
    last_iterate = F.col(f"visits_{_STEPS_PER_PASS}")
    prev_residual = math.inf
    use_extrapolation = True
    stale_results = []
    while True:
        iterates, metrics = materialize_with_metrics(
            _run_power_iterations(initial_scores, edges), **_convergence_metrics()
        )
        drop_materialized(*stale_results)
        if (
            2 * damping * metrics["change"]
            <= (1 - damping) * tolerance * metrics["total"]
        ):
            return reopen_in_session(iterates, flights.sparkSession).select(
                "airport", (last_iterate / metrics["total"]).alias("score")
            )
        # Power iteration always converges, so fall back to it permanently if extrapolation fails to help.
        use_extrapolation &= metrics["change"] < prev_residual * damping
        prev_residual = metrics["change"]
        visits = (
            _extrapolate_scores(metrics["products"])
            if use_extrapolation
            else last_iterate
        )
        initial_scores = iterates.select("airport", visits.alias("visits_0"))
        stale_results = [iterates]


def _build_transition_edges(flights: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition probability of each route, adding a zero-weight self-loop for every airport."""
    route_and_self_loops = "stack(3, origin, dest, count, origin, origin, 0L, dest, dest, 0L) AS (origin, dest, n)"
    departures = F.greatest(F.sum("n").over(Window.partitionBy("origin")), F.lit(1))
    return (
        filter_flown_legs(flights)
        .groupBy("origin", "dest")
        .count()
        .selectExpr(route_and_self_loops)
        .repartition("origin")
        .groupBy("origin", "dest")
        .agg(F.sum("n").alias("n"))
        .select("origin", "dest", (F.col("n") / departures * damping).alias("share"))
    )


def _run_power_iterations(initial_scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a column per iteration (`visits_1`, `visits_2`, ...). Self-loops carry earlier values through each join."""
    query = "{start}"
    for step in range(_STEPS_PER_PASS):
        prev_columns = ", ".join(
            f"sum(if(origin = dest, visits_{n}, 0)) AS visits_{n}"
            for n in range(step + 1)
        )
        query = f"""(
            SELECT dest AS airport, {prev_columns}, 1 + sum(share * visits_{step}) AS visits_{step + 1}
            FROM {query} JOIN {{links}} ON airport = origin
            GROUP BY dest)"""
    return initial_scores.sparkSession.sql(query, start=initial_scores, links=edges)


def _convergence_metrics() -> dict[str, Column]:
    """Build aggregates for the last iterate's total, the last residual's L1 norm and all residual inner products."""
    residuals = [f"(visits_{n + 1} - visits_{n})" for n in range(_STEPS_PER_PASS)]
    inner_products = (
        f"sum({a} * {b})" for a, b in combinations_with_replacement(residuals, 2)
    )
    return {
        "total": F.expr(f"coalesce(sum(visits_{_STEPS_PER_PASS}), 1)"),
        "change": F.expr(f"coalesce(sum(abs({residuals[-1]})), 0)"),
        "products": F.expr(f"array({', '.join(inner_products)})"),
    }


def _extrapolate_scores(inner_products: list[float]) -> Column:
    """Return the weighted mean of the iterates, using the weights that minimize the combined residual."""
    gram = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
    upper_indices = np.triu_indices(_STEPS_PER_PASS)
    gram[upper_indices] = gram.T[upper_indices] = inner_products
    scale = 1 / np.sqrt(gram.diagonal())
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + _RIDGE * np.eye(_STEPS_PER_PASS), scale
    )
    return F.expr(
        " + ".join(
            f"{weight:.17e}D * visits_{n}"
            for n, weight in enumerate(weights / weights.sum(), 1)
        )
    )


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank centrality in the flown network rather than by traffic volume."""
    return pagerank(read_flights(spark, data_dir))
