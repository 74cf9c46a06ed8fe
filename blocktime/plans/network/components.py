"""Connected components of each carrier's route network."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.functions.conditions import all_not_null
from blocktime.functions.dates import month_start
from blocktime.operators.components import connected_components
from blocktime.plans.network.routings import filter_flown_legs
from blocktime.sources.tables import read_flights


def find_connected_components(flights: DataFrame) -> DataFrame:
    """Return each airport's component (labelled by smallest code) and its size, per month and carrier."""
    edges = (
        filter_flown_legs(flights)
        .filter(all_not_null("flightdate", "uniquecarrier"))
        .withColumnsRenamed({"origin": "a", "dest": "b"})
        .withColumn("month_start", month_start())
    )
    return connected_components(
        edges, ["month_start", "uniquecarrier"]
    ).withColumnRenamed("node", "airport")


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's route network per month."""
    return find_connected_components(read_flights(spark, data_dir))
