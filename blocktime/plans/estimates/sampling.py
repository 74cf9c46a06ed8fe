"""Sample-based carrier ranking and bootstrap confidence intervals for the full ranking."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.functions.conditions import COMPLETED, all_not_null
from blocktime.operators.ranking import aggregate_delays
from blocktime.operators.skew import join_lookup
from blocktime.sources.tables import read_flights
from blocktime.workspace import materialize

_HASH_BUCKETS = 2**53


def sample_carrier_means(
    flights: DataFrame, rows_per_carrier: int = 2000, seed: int = 0
) -> DataFrame:
    """Estimate each carrier's mean arrival delay from about `rows_per_carrier` flights, or all if it has fewer.

    Rows are sampled by hashing the record id with the seed, so the sample is stable across retries and repartitioning.
    """
    completed = flights.filter(COMPLETED).filter(
        all_not_null("uniquecarrier", "arrdelay")
    )
    carrier_counts = completed.groupBy("uniquecarrier").agg(
        F.count("*").alias("n_flights")
    )
    is_sampled = f"pmod(xxhash64({seed:d}L, record_id), {_HASH_BUCKETS}) / {_HASH_BUCKETS} < {rows_per_carrier:d} / n_flights"
    return (
        join_lookup(completed, carrier_counts, ["uniquecarrier"])
        .withColumn("sampled_delay", F.expr(f"if({is_sampled}, arrdelay, NULL)"))
        .groupBy("uniquecarrier", "n_flights")
        .agg(
            F.count("sampled_delay").alias("n_sampled"),
            F.avg("sampled_delay").alias("approx_avgdelay"),
        )
    )


def bootstrap_carrier_means(
    flights: DataFrame, n_resamples: int = 1000, min_days: int = 100, seed: int = 0
) -> DataFrame:
    """Bootstrap the standard error and 95% confidence interval of each carrier's mean arrival delay.

    Whole days are resampled because weather correlates flights on the same day. Flights are first aggregated to
    one row per carrier and day; each carrier's task then uses the same seed and so samples the same days.
    """
    completed = flights.filter(COMPLETED).filter(
        all_not_null("flightdate", "uniquecarrier", "arrdelay")
    )
    daily_delays = materialize(
        aggregate_delays(completed, ["uniquecarrier", "flightdate"], "arrdelay")
    )
    dates = daily_delays.select("flightdate").distinct()
    date_index = dates.selectExpr(
        "flightdate",
        "row_number() OVER (ORDER BY flightdate) - 1 AS day_no",
        "count(*) OVER () AS n_days",
    )

    def bootstrap_carrier(carrier_days: pa.Table) -> pa.Table:
        day_no, counts, delay_sums = (
            carrier_days[name].to_numpy() for name in ("day_no", "n", "total")
        )
        n_days = carrier_days["n_days"][0].as_py()
        rng = np.random.default_rng(seed)
        resamples = (
            np.bincount(rng.integers(n_days, size=n_days), minlength=n_days)[day_no]
            for _ in range(n_resamples)
        )
        means = [
            weights @ delay_sums / (weights @ counts)
            for weights in resamples
            if weights.any()
        ]
        return pa.table(
            {
                "uniquecarrier": carrier_days["uniquecarrier"][:1],
                "n_flights": [counts.sum()],
                "avgdelay": [delay_sums.sum() / counts.sum()],
                "std_error": [np.std(means, ddof=1)],
                "ci_low": [np.percentile(means, 2.5)],
                "ci_high": [np.percentile(means, 97.5)],
            }
        )

    schema = "uniquecarrier string, n_flights bigint, avgdelay double, std_error double, ci_low double, ci_high double"
    return (
        daily_delays.join(date_index, "flightdate")
        .withColumn("own_days", F.count("*").over(Window.partitionBy("uniquecarrier")))
        .filter(f"own_days >= {min_days:d}")
        .groupBy("uniquecarrier")
        .applyInArrow(bootstrap_carrier, schema)
    )


def sampled_carrier_delay(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate the carrier ranking from a stratified sample that includes all flights of small carriers."""
    return sample_carrier_means(read_flights(spark, data_dir), seed=seed)


def carrier_delay_bootstrap(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute bootstrap confidence intervals for the carrier ranking."""
    return bootstrap_carrier_means(read_flights(spark, data_dir), seed=seed)
