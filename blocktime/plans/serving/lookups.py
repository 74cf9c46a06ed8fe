"""Answer client lookups in bulk from the serving tables and diagnose lookup misses."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.operators.ranking import with_rank
from blocktime.operators.skew import join_lookup
from blocktime.plans.rankings.definitions import SERVED_RANKINGS, DelayRanking
from blocktime.plans.serving.totals import (
    build_complete_entries,
    labelled,
    compute_route_carrier_totals,
)
from blocktime.sinks.serving import (
    CARRIERS_ON_ROUTE,
    DEFAULT_ENTRIES,
    SERVING_SPECS,
    ServingTable,
)
from blocktime.sources.tables import read_flights, read_table
from blocktime.workspace import fresh_folder, materialize, run_concurrently

# Join key for lookups and entries. For rankings not grouped by destination, `dest` is an empty string on both sides.
_LOOKUP_KEY = ["ranking", "origin", "dest"]


def publish_all_airports(flights: DataFrame, serving_dir: str) -> None:
    """Overwrite the three serving tables with complete rankings for all airports, scanning the flights once."""
    spark = flights.sparkSession
    totals = materialize(compute_route_carrier_totals(flights))

    def publish_ranking(ranking: DelayRanking) -> None:
        ServingTable(spark, serving_dir, ranking.table).write(
            build_complete_entries(totals, ranking)
        )

    run_concurrently(
        spark, [partial(publish_ranking, ranking) for ranking in SERVED_RANKINGS]
    )


def answer_lookups(lookups: DataFrame, serving_dir: str) -> DataFrame:
    """Return the top `max_rows` entries per lookup. Retries are deduplicated and unmatched lookups return no rows.

    The tables are ranked once rather than per lookup, and the join avoids skew from hub airports.
    """
    ranked = with_rank(
        _read_serving_entries(lookups.sparkSession, serving_dir),
        ["avgdelay", "entity"],
        _LOOKUP_KEY,
    )
    matches = join_lookup(
        _normalize_lookups(lookups).filter("max_rows > 0"), ranked, _LOOKUP_KEY
    )
    return matches.filter("rk <= max_rows").select(
        "lookup_id", "rk", "entity", "avgdelay"
    )


def explain_misses(lookups: DataFrame, serving_dir: str) -> DataFrame:
    """Count the lookups that get no rows from `answer_lookups`, by lookup key and first applicable `reason`."""
    entries = _read_serving_entries(lookups.sparkSession, serving_dir)
    lookup_counts = (
        _normalize_lookups(lookups)
        .groupBy(*_LOOKUP_KEY, F.expr("max_rows > 0 AS wants_rows"))
        .count()
    )
    for flag, keys in (
        ("origin_is_served", _LOOKUP_KEY[:2]),
        ("is_served", _LOOKUP_KEY),
    ):
        lookup_counts = lookup_counts.join(
            entries.select(*keys, F.lit(True).alias(flag)).distinct(), keys, "left"
        )
    reason = (
        F.when(
            F.isnull("ranking") | ~F.col("ranking").isin(*SERVING_SPECS),
            "unknown_ranking",
        )
        .when(~F.col("wants_rows"), "no_rows_wanted")
        .when(F.isnull("origin") | F.isnull("dest"), "missing_airport")
        .when(F.isnull("origin_is_served"), "unknown_origin")
        .when(F.isnull("is_served"), "unknown_route")
    )
    dest = F.when(F.col("ranking") == CARRIERS_ON_ROUTE.name, F.col("dest"))
    return (
        lookup_counts.groupBy(
            "ranking", "origin", dest.alias("dest"), reason.alias("reason")
        )
        .agg(F.sum("count").alias("n_lookups"))
        .filter("reason IS NOT NULL")
    )


def _read_serving_entries(spark: SparkSession, serving_dir: str) -> DataFrame:
    tables = (
        labelled(ServingTable(spark, serving_dir, r.table).read(), r)
        for r in SERVED_RANKINGS
    )
    return reduce(DataFrame.unionByName, tables).fillna({"dest": ""})


def _normalize_lookups(lookups: DataFrame) -> DataFrame:
    return lookups.selectExpr(
        "lookup_id",
        "ranking",
        "origin",
        f"if(ranking = '{CARRIERS_ON_ROUTE.name}', dest, '') AS dest",
        f"coalesce(max_rows, {DEFAULT_ENTRIES}) AS max_rows",
    ).distinct()


def serving_lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three rankings and answer every client lookup from the published tables."""
    serving_dir = fresh_folder(spark, "serving")
    publish_all_airports(read_flights(spark, data_dir), serving_dir)
    return answer_lookups(read_table(spark, data_dir, "ranking_lookups"), serving_dir)


def serving_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three rankings and classify lookup misses as invalid requests or gaps in table coverage."""
    serving_dir = fresh_folder(spark, "serving")
    publish_all_airports(read_flights(spark, data_dir), serving_dir)
    return explain_misses(read_table(spark, data_dir, "ranking_lookups"), serving_dir)
