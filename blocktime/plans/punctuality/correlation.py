"""Correlation of departure delays between airports, on the same day and with a one-day lag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.functions.conditions import DEPARTED, all_not_null
from blocktime.operators.skew import join_sized_lookup, materialize_sized
from blocktime.sources.tables import read_flights
from blocktime.tuning import repartition_without_coalescing

MIN_DAYS = 30


def compute_delay_correlations(
    flights: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute the Pearson correlation of each airport's daily mean delay with another's, `lag_days` (0 or 1) later.

    Pairs need at least `min_days` overlapping days; the correlation is null if either series is constant.
    Flights are aggregated to daily means first, so the self-join scales with airports and days, not with flights.
    """
    daily_means = (
        flights.filter(DEPARTED)
        .filter(all_not_null("flightdate", "origin", "depdelay"))
        .groupBy(
            F.col("origin").alias("airport"), F.unix_date("flightdate").alias("day")
        )
        .agg(F.avg("depdelay").alias("delay"))
    )
    eligible = daily_means.withColumn(
        "days", F.count("*").over(Window.partitionBy("airport"))
    ).filter(f"days >= {min_days:d}")
    delays, size = materialize_sized(eligible.drop("days"))
    other_delays = delays.selectExpr(
        "airport AS other_airport",
        "delay AS other_delay",
        "stack(2, 0, day, 1, day - 1) AS (lag_days, day)",
    )
    both_have_variance = (
        "min(delay) < max(delay) AND min(other_delay) < max(other_delay)"
    )
    pearson = "try_divide(covar_pop(delay, other_delay), stddev_pop(delay) * stddev_pop(other_delay))"
    # Same-day correlation is symmetric, so compute each pair once and emit it in both orders.
    pair = "array(airport, other_airport)"
    reversed_pair = "array(other_airport, airport)"
    return (
        join_sized_lookup(
            repartition_without_coalescing(delays, "airport"),
            other_delays,
            2 * size,
            ["day"],
        )
        .filter("airport < other_airport OR (airport > other_airport AND lag_days = 1)")
        .groupBy("airport", "other_airport", "lag_days")
        .agg(
            F.count("*").alias("n_days"),
            F.expr(f"if({both_have_variance}, {pearson}, NULL) AS correlation"),
        )
        .filter(f"n_days >= {min_days:d}")
        .withColumn(
            "pair",
            F.expr(
                f"explode(if(lag_days = 0, array({pair}, {reversed_pair}), array({pair})))"
            ),
        )
        .selectExpr(
            "pair[0] AS airport",
            "pair[1] AS other_airport",
            "lag_days",
            "n_days",
            "correlation",
        )
    )


def airport_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return same-day and next-day departure delay correlations for all airport pairs."""
    return compute_delay_correlations(read_flights(spark, data_dir))
