"""Descriptive delay models: carrier and airport effects, and airport clustering by time-of-day delay profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.functions.clock import scheduled_hour
from blocktime.functions.conditions import (
    COMPLETED,
    DEPARTED,
    LATE_MINUTES,
    all_not_null,
)
from blocktime.operators.effects import fit_ridge_effects
from blocktime.sources.tables import read_flights
from blocktime.workspace import materialize

# Periods of the day as inclusive ranges of scheduled hours.
PERIODS = {
    "late_morning": (0, 11),
    "late_afternoon": (12, 16),
    "late_evening": (17, 23),
}

_FACTORS = ("uniquecarrier", "origin", "dest")
_KMEANS_STARTS = 20


def estimate_delay_effects(flights: DataFrame, penalty: float = 10) -> DataFrame:
    """Estimate carrier, origin and destination effects on arrival delay in minutes, each controlling for the others."""
    return fit_ridge_effects(
        flights.filter(COMPLETED).filter(all_not_null(*_FACTORS, "arrdelay")),
        _FACTORS,
        "arrdelay",
        penalty,
    )


def cluster_origins_by_delay(
    flights: DataFrame, n_clusters: int = 4, min_flights: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster origins with k-means on their late departure rate in each period.

    Origins need at least `min_flights` in every period. Clusters are numbered by their smallest origin code, and
    `distance` is the Euclidean distance from an origin to its cluster centroid.
    """
    late_rates = []
    for name, (first_hour, last_hour) in PERIODS.items():
        n_flights = f"count_if(hour BETWEEN {first_hour} AND {last_hour})"
        n_late = f"count_if(hour BETWEEN {first_hour} AND {last_hour} AND depdelay >= {LATE_MINUTES})"
        late_rates.append(
            F.expr(
                f"if({n_flights} >= {min_flights:d}, try_divide({n_late}, {n_flights}), NULL) AS {name}"
            )
        )
    departures = (
        flights.filter(DEPARTED)
        .filter(all_not_null("origin", "flightdate"))
        .withColumn("hour", scheduled_hour())
    )
    profiles = materialize(
        departures.groupBy("origin").agg(*late_rates).filter(all_not_null(*PERIODS))
    )

    cluster_window = Window.partitionBy("cluster")
    squared_diffs = [
        (F.col(name) - F.avg(name).over(cluster_window)) ** 2 for name in PERIODS
    ]
    return (
        _assign_clusters(profiles, n_clusters, seed)
        .withColumns(
            {
                "smallest": F.min("origin").over(cluster_window),
                "distance": F.sqrt(sum(squared_diffs)),
            }
        )
        .select(
            "origin",
            *PERIODS,
            F.dense_rank().over(Window.orderBy("smallest")).alias("cluster_no"),
            "distance",
        )
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    if profiles.select(*PERIODS).distinct().count() <= n_clusters:
        return profiles.withColumn("cluster", F.struct(*PERIODS))
    vectors = profiles.withColumn("features", array_to_vector(F.array(*PERIODS)))
    for init_seed in range(seed, seed + _KMEANS_STARTS):
        model = KMeans(
            k=n_clusters,
            seed=init_seed,
            tol=1e-9,
            maxIter=1000,
            predictionCol="cluster",
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(vectors)
    raise RuntimeError(f"k-means left a cluster empty in {_KMEANS_STARTS} starts")


def carrier_airport_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival delay attributable to each carrier, origin and destination."""
    return estimate_delay_effects(read_flights(spark, data_dir))


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports by their late departure rates across the day."""
    return cluster_origins_by_delay(read_flights(spark, data_dir))
