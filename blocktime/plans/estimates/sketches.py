"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.conditions import COMPLETED, all_not_null
from blocktime.functions.dates import month_start
from blocktime.schema import FLIGHT_KEY
from blocktime.sinks.versioned import VersionedTable
from blocktime.sources.tables import read_flights
from blocktime.workspace import fresh_folder

# 2**13 registers: at most 8 kB per sketch, with a standard error of about 1%.
_SERVICE_SKETCH_BITS = 13


def estimate_route_delay_quantiles(
    flights: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delay per route. Each is an observed delay with rank within `rank_error`."""
    return (
        flights.filter(COMPLETED)
        .filter(all_not_null("origin", "dest", "arrdelay"))
        .groupBy("origin", "dest")
        .agg(
            F.count("*").alias("n_flights"),
            F.percentile_approx(
                "arrdelay", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
            ).alias("q"),
        )
        .selectExpr(
            "origin", "dest", "n_flights", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def summarize_services(flights: DataFrame) -> DataFrame:
    """Count flights and build a HyperLogLog sketch of (carrier, flight number, destination) per origin and month."""
    service_hash = F.xxhash64("uniquecarrier", "flightnum", "dest")
    return (
        flights.filter(all_not_null(*FLIGHT_KEY))
        .groupBy("origin", month_start())
        .agg(
            F.count("*").alias("n_flights"),
            F.hll_sketch_agg(service_hash, _SERVICE_SKETCH_BITS).alias("services"),
        )
    )


def estimate_distinct_services(sketches: DataFrame) -> DataFrame:
    """Estimate distinct services per origin and month from sketches. Rows with a null month cover all months."""
    origin_totals = sketches.groupBy("origin").agg(
        F.sum("n_flights").alias("n_flights"),
        F.hll_union_agg("services").alias("services"),
    )
    return sketches.unionByName(origin_totals, allowMissingColumns=True).selectExpr(
        "origin",
        "month_start",
        "n_flights",
        "least(hll_sketch_estimate(services), n_flights) AS approx_services",
    )


def estimate_busiest_routes(
    flights: DataFrame, share: float = 0.004, error: float = 0.001
) -> DataFrame:
    """Return approximate counts for all routes with at least `share` of flights and none below `share - error`.

    Builds a frequent-items sketch in one pass. Its size depends on `error`, not on the number of routes.
    """
    if not 0 < error < share:
        raise ValueError("the counting error must be positive and below the share")
    top_k = math.ceil(1 / (share - error))
    n_counters = math.ceil(8 / error)
    route_key = "length(origin) || ':' || origin || dest"
    origin_length = "CAST(substring_index(item, ':', 1) AS INT)"
    origin_dest = "substr(item, instr(item, ':') + 1)"
    return (
        flights.filter(all_not_null("origin", "dest"))
        .selectExpr(
            "count(*) AS n_all",
            f"approx_top_k({route_key}, {top_k}, {max(top_k, n_counters)}) AS top",
        )
        .selectExpr("n_all", "inline(top)")
        .filter(f"count >= n_all * {share - error / 2}D")
        .selectExpr(
            f"left({origin_dest}, {origin_length}) AS origin",
            f"substr({origin_dest}, {origin_length} + 1) AS dest",
            "count AS approx_flights",
        )
    )


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail arrival delay for every route."""
    return estimate_route_delay_quantiles(read_flights(spark, data_dir))


def approx_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct services departing each airport, per month and overall, from persisted sketches."""
    sketch_table = VersionedTable(spark, fresh_folder(spark, "summaries"))
    sketch_table.replace(summarize_services(read_flights(spark, data_dir)))
    return estimate_distinct_services(sketch_table.read())


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest routes by approximate share of all flights."""
    return estimate_busiest_routes(read_flights(spark, data_dir))
