"""Overwrite a serving table with a newer ranking and report the changes between versions."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.operators.ranking import mean_delay
from blocktime.operators.skew import null_safe_join_condition
from blocktime.plans.rankings.definitions import ROUTE_CARRIERS
from blocktime.sinks.serving import ServingTable
from blocktime.sources.tables import read_flights
from blocktime.workspace import fresh_folder, materialize


def republish(table: ServingTable, entries: DataFrame) -> DataFrame:
    """Overwrite the table with `entries` and return every entry in either version with its change type in `outcome`.

    Both snapshots are read from the table, so the diff reflects what clients see before and after the write.
    """
    keys = [*table.spec.group, table.spec.entity]
    old = table.read().select(*keys, F.col("avgdelay").alias("old_avgdelay"))
    table.replace(entries)
    new = table.read().select(*keys, F.col("avgdelay").alias("new_avgdelay"))
    return old.join(new, null_safe_join_condition(old, new, keys), "full").select(
        *(F.coalesce(old[name], new[name]).alias(name) for name in keys),
        "old_avgdelay",
        "new_avgdelay",
        F.expr(
            """CASE WHEN old_avgdelay IS NULL THEN 'added' WHEN new_avgdelay IS NULL THEN 'removed'
               WHEN old_avgdelay = new_avgdelay THEN 'same' ELSE 'changed' END AS outcome"""
        ),
    )


def roll_over(
    flights: DataFrame, serving_dir: str, cutoff_date: datetime.date
) -> DataFrame:
    """Publish the route ranking for flights before `cutoff_date`, then replace it using flights from that date on."""
    ranking = ROUTE_CARRIERS.without_unknowns()
    is_new = (F.col("flightdate") >= cutoff_date).alias("is_new")
    mean_delays = materialize(
        mean_delay(ranking.counted(flights), [*ranking.keys, is_new], ranking.measure)
    )
    table = ServingTable(flights.sparkSession, serving_dir, ranking.table)
    table.replace(mean_delays.filter("NOT is_new").select(*table.spec.types))
    return republish(table, mean_delays.filter("is_new").select(*table.spec.types))


def serving_republish_changes(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: datetime.date = datetime.date(2024, 1, 1),
) -> DataFrame:
    """Report which route entries are added, removed or changed when a new year's ranking replaces the old one."""
    return roll_over(
        read_flights(spark, data_dir), fresh_folder(spark, "serving"), cutoff_date
    )
