"""Upsert into the serving tables strictly by primary key, and report the entries lost as a result.

A serving table's primary key is the group columns plus the mean, and excludes the entity. Two carriers with the
same mean at the same airport therefore collide on one row, and an entry with a null mean is not stored.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from blocktime.plans.rankings.definitions import SERVED_RANKINGS, DelayRanking
from blocktime.plans.serving.totals import (
    build_entries,
    labelled,
    compute_route_carrier_totals,
)
from blocktime.sinks.serving import LoadReport, ServingTable, deduplicate_by_key
from blocktime.sources.tables import read_flights
from blocktime.workspace import fresh_folder, materialize, run_concurrently


def upsert_rankings(
    flights: DataFrame, serving_dir: str
) -> tuple[DataFrame, list[LoadReport]]:
    """Upsert the three rankings for all airports.

    Returns the resulting table contents, with the number of entries that each row overwrote in this
    load, and one load report per table.
    """
    spark = flights.sparkSession
    totals = materialize(compute_route_carrier_totals(flights))

    def load_table(ranking: DelayRanking) -> tuple[DataFrame, LoadReport]:
        spec = ranking.table
        entries = build_entries(totals, ranking)
        table = ServingTable(spark, serving_dir, spec)
        report = table.upsert(entries)
        key_collisions = (
            deduplicate_by_key(entries, spec)
            .filter("overwritten > 0")
            .drop(spec.entity)
        )
        stored = table.read().join(key_collisions, list(spec.primary_key), "left")
        return (
            labelled(stored, ranking, "coalesce(overwritten, 0) AS overwritten"),
            report,
        )

    contents, reports = zip(
        *run_concurrently(
            spark, [partial(load_table, ranking) for ranking in SERVED_RANKINGS]
        )
    )
    return reduce(DataFrame.unionByName, contents), list(reports)


def serving_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the three serving tables and return each stored row with the number of entries it overwrote."""
    contents, _ = upsert_rankings(
        read_flights(spark, data_dir), fresh_folder(spark, "serving")
    )
    return contents
