"""Community detection: find regions of the airport network with more internal than external flights.

Each airport starts in its own cluster, and clusters are merged iteratively. The first phase forms communities
by merging wherever modularity increases (Newman, 2004). Communities around large hubs still have mostly external
flights, so a second phase keeps merging them until each region has more internal than external flights.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.plans.network.routings import filter_flown_legs
from blocktime.sources.tables import read_flights
from blocktime.tuning import create_loop_session
from blocktime.workspace import (
    drop_materialized,
    materialize_with_metrics,
    reopen_in_session,
)

# Conditions for merging a cluster with its highest-affinity neighbour. Internal flights count twice, once per endpoint.
_RAISES_MODULARITY = "affinity > 0"
_HAS_MOSTLY_EXTERNAL_FLIGHTS = "ends_inside / 2 <= home_ends - ends_inside"


def find_regions(flights: DataFrame) -> DataFrame:
    """Return each airport's `community` and `region` (labelled by smallest code), with region size and flight counts."""
    endpoints = filter_flown_legs(flights).selectExpr(
        "stack(2, origin, dest, dest, origin) AS (home, away)"
    )
    edges = (
        endpoints.groupBy("home", "away")
        .agg(F.count("*").alias("ends"))
        .withColumn("airport", F.col("home"))
    )
    edges, metrics = materialize_with_metrics(
        edges, n=F.count("*"), ends=F.expr("coalesce(sum(ends), 0)")
    )
    edges = reopen_in_session(
        edges, create_loop_session(flights.sparkSession, metrics["n"])
    )
    communities = _merge_communities(edges, _RAISES_MODULARITY, metrics["ends"])
    labelled = communities.select(*edges.columns, F.col("home").alias("community"))
    edges = reopen_in_session(
        _merge_communities(labelled, _HAS_MOSTLY_EXTERNAL_FLIGHTS, metrics["ends"]),
        flights.sparkSession,
    )
    drop_materialized(communities)

    airports = edges.groupBy("home", "community", "airport").agg(
        F.expr("sum(if(home = away, ends, 0)) AS inside"),
        F.expr("sum(if(home = away, 0, ends)) AS across"),
    )
    return airports.repartition("home").selectExpr(
        "airport",
        "min(airport) OVER (PARTITION BY home, community) AS community",
        "min(airport) OVER (PARTITION BY home) AS region",
        "count(*) OVER (PARTITION BY home) AS region_size",
        "sum(inside) OVER (PARTITION BY home) DIV 2 AS flights_inside",
        "sum(across) OVER (PARTITION BY home) AS flights_across",
    )


def _merge_communities(
    edges: DataFrame, merge_condition: str, total_degree: int
) -> DataFrame:
    """Merge clusters until none meets `merge_condition`. Edges run from `airport` in cluster `home` to cluster `away`."""
    stale_results = []
    while True:
        merges = _select_merges(edges, merge_condition, total_degree)
        columns = edges.columns
        for endpoint in ("home", "away"):
            edges = edges.join(
                merges.toDF(endpoint, f"new_{endpoint}"), endpoint, "left"
            )
            edges = edges.withColumn(endpoint, F.coalesce(f"new_{endpoint}", endpoint))
        materialized, metrics = materialize_with_metrics(
            edges, moved=F.count("new_home")
        )
        drop_materialized(*stale_results)
        if not metrics["moved"]:
            return materialized
        edges = materialized.select(columns)
        stale_results = [materialized]


def _select_merges(
    edges: DataFrame, merge_condition: str, total_degree: int
) -> DataFrame:
    """Return the clusters to merge in this iteration, each with its target cluster (`host`).

    The cluster with fewer flights merges into the larger one, which prevents cycles. A cluster that is itself a
    merge target is deferred to a later iteration, so all spokes merge into their hub before the hub is merged.
    """
    home_key, away_key = (
        f"struct({side}_ends AS ends, xxhash64({side}) AS lot, {side} AS name)"
        for side in ("home", "away")
    )
    candidates = (
        _compute_affinities(edges, total_degree)
        .filter(f"home != away AND {merge_condition}")
        .groupBy("home", "home_ends")
        .agg(F.expr(f"max(struct(affinity, {away_key} AS partner)) AS closest"))
        .selectExpr(
            "closest.affinity",
            f"least({home_key}, closest.partner).name AS guest",
            f"greatest({home_key}, closest.partner).name AS host",
        )
    )
    return (
        candidates.selectExpr("*", "explode(array(guest, host)) AS name")
        .groupBy("name")
        .agg(
            F.expr("max(struct(affinity, host)).host AS host"),
            F.expr("bool_or(name = host) AS is_wanted"),
        )
        .filter("NOT is_wanted")
        .select("name", "host")
    )


def _compute_affinities(edges: DataFrame, total_degree: int) -> DataFrame:
    """Score adjacent clusters by how far their flight count exceeds the count expected from their weighted degrees."""
    cluster_edges = (
        edges.repartition("away")
        .groupBy("home", "away")
        .agg(F.expr("CAST(sum(ends) AS DOUBLE) AS ends"))
    )
    home_window = Window.partitionBy("home")
    return (
        cluster_edges.withColumn(
            "away_ends", F.sum("ends").over(Window.partitionBy("away"))
        )
        .withColumns(
            {
                "home_ends": F.sum("ends").over(home_window),
                "ends_inside": F.expr("sum(if(home = away, ends, 0))").over(
                    home_window
                ),
            }
        )
        .withColumn(
            "affinity",
            F.expr(
                f"(ends * {total_degree:d} - home_ends * away_ends) / sqrt(home_ends * away_ends)"
            ),
        )
    )


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the airport network into regions with more internal than external flights."""
    return find_regions(read_flights(spark, data_dir))
