"""Carrier performance: monthly scorecards, delay percentiles, competitor benchmarks and ranking history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.functions.conditions import (
    COMPLETED,
    DEPARTED,
    LATE_MINUTES,
    all_not_null,
)
from blocktime.functions.dates import month_number, month_start
from blocktime.operators.quantiles import exact_percentiles
from blocktime.operators.ranking import (
    aggregate_delays,
    mean_delay,
    rank_by_mean,
    with_rank,
)
from blocktime.operators.sequences import with_run_id
from blocktime.sources.tables import read_flights, read_table


def build_monthly_scorecard(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Aggregate punctuality per month and carrier, including the cancellations and diversions that mean delay omits."""
    completed_delay = f"CASE WHEN {COMPLETED} THEN arrdelay END"
    monthly_stats = (
        flights.filter(all_not_null("flightdate", "uniquecarrier"))
        .groupBy(month_start(), "uniquecarrier")
        .agg(
            F.expr("count(*) AS n_flights"),
            F.expr("count_if(cancelled = 1) AS n_cancelled"),
            F.expr(f"count_if({DEPARTED} AND diverted = 1) AS n_diverted"),
            F.expr(f"count({completed_delay}) AS n_measured"),
            F.expr(f"avg({completed_delay}) AS avgdelay"),
            F.expr(
                f"avg(CAST({completed_delay} < {LATE_MINUTES} AS INT)) AS on_time_share"
            ),
        )
    )
    enriched = monthly_stats.join(
        carriers.withColumnRenamed("carrier_code", "uniquecarrier"),
        "uniquecarrier",
        "left",
    )
    return enriched.select(
        "month_start", "uniquecarrier", "carrier_name", *monthly_stats.columns[2:]
    )


def compute_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum arrival delay per carrier."""
    arrivals = flights.filter(COMPLETED).filter(
        all_not_null("uniquecarrier", "arrdelay")
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "max_delay": 100}
    return exact_percentiles(arrivals, ["uniquecarrier"], "arrdelay", percentiles)


def rank_by_route_adjusted_delay(flights: DataFrame) -> DataFrame:
    """Rank carriers by arrival delay relative to their competitors on the same route in the same month.

    The competitors' mean is derived by subtracting the carrier's totals from the market's, which avoids a self-join.
    """
    market_window = Window.partitionBy("origin", "dest", "month_start")
    arrivals = flights.filter(COMPLETED).filter(
        all_not_null("flightdate", "uniquecarrier", "origin", "dest", "arrdelay")
    )
    adjusted_delays = (
        aggregate_delays(
            arrivals, ["origin", "dest", month_start(), "uniquecarrier"], "arrdelay"
        )
        .withColumns(
            {
                "market_n": F.sum("n").over(market_window),
                "market_total": F.sum("total").over(market_window),
            }
        )
        .filter("market_n > n")
        .groupBy("uniquecarrier")
        .agg(
            F.expr("sum(n) AS n_compared"),
            F.expr("sum(total) / sum(n) AS avgdelay"),
            F.expr(
                "sum(n * (market_total - total) / (market_n - n)) / sum(n) AS benchmark_delay"
            ),
        )
        .withColumn("excess_delay", F.expr("avgdelay - benchmark_delay"))
    )
    return with_rank(adjusted_delays, [F.round("excess_delay", 6), "uniquecarrier"])


def _filter_valid_departures(flights: DataFrame) -> DataFrame:
    return flights.filter(DEPARTED).filter(
        all_not_null("flightdate", "origin", "uniquecarrier", "depdelay")
    )


def compute_yearly_rank_changes(flights: DataFrame) -> DataFrame:
    """Rank carriers per origin and year, adding the previous calendar year's mean delay and the change in rank."""
    departures = _filter_valid_departures(flights).withColumn(
        "flight_year", F.year("flightdate")
    )
    ranked = rank_by_mean(
        departures, "uniquecarrier", "depdelay", ["flight_year", "origin"]
    ).drop("n_flights")
    prev_year_window = (
        Window.partitionBy("origin", "uniquecarrier")
        .orderBy("flight_year")
        .rangeBetween(-1, -1)
    )
    return ranked.withColumns(
        {
            "prev_avgdelay": F.max("avgdelay").over(prev_year_window),
            "places_gained": F.max("rk").over(prev_year_window) - F.col("rk"),
        }
    )


def find_lead_periods(flights: DataFrame) -> DataFrame:
    """Find periods of consecutive months in which one carrier had an origin's lowest mean departure delay."""
    monthly_delays = mean_delay(
        _filter_valid_departures(flights),
        ["origin", month_start(), "uniquecarrier"],
        "depdelay",
    )
    leaders = (
        monthly_delays.repartition("origin")
        .groupBy("origin", "month_start")
        .agg(
            F.expr(
                "min(struct(avgdelay, uniquecarrier)).uniquecarrier AS uniquecarrier"
            )
        )
    )
    return (
        with_run_id(leaders, ["origin", "uniquecarrier"], month_number("month_start"))
        .groupBy("origin", "uniquecarrier", "run")
        .agg(
            F.expr("min(month_start) AS valid_from"),
            F.expr("add_months(max(month_start), 1) AS valid_to"),
            F.expr("CAST(count(*) AS INT) AS n_months"),
        )
        .select("origin", "valid_from", "valid_to", "uniquecarrier", "n_months")
    )


def carrier_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly punctuality, cancellations and diversions per carrier."""
    return build_monthly_scorecard(
        read_flights(spark, data_dir), read_table(spark, data_dir, "carriers")
    )


def carrier_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and tail percentiles of arrival delay per carrier."""
    return compute_delay_percentiles(read_flights(spark, data_dir))


def route_adjusted_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers against their competitors on the same routes in the same months."""
    return rank_by_route_adjusted_delay(read_flights(spark, data_dir))


def carrier_rank_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers per origin and year, with year-over-year rank changes."""
    return compute_yearly_rank_changes(read_flights(spark, data_dir))


def best_carrier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top carrier in each airport's monthly departure ranking, collapsed into validity periods."""
    return find_lead_periods(read_flights(spark, data_dir))
