"""Airport punctuality and traffic metrics. Queries pre-aggregate by hour, day or minute before applying a window."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.functions.clock import (
    local_month,
    local_timestamp,
    scheduled_hour,
    with_local_times,
)
from blocktime.functions.conditions import DEPARTED, LATE_MINUTES, all_not_null
from blocktime.operators.ranking import with_rank
from blocktime.operators.sequences import with_run_id
from blocktime.plans.rankings.top_ten import rank_busiest_airports
from blocktime.sources.tables import read_flights


def rank_departure_hours(flights: DataFrame) -> DataFrame:
    """Rank each origin's scheduled departure hours by mean departure delay."""
    hourly_stats = (
        flights.filter(DEPARTED)
        .withColumn("sched_hour", scheduled_hour())
        .filter(all_not_null("origin", "sched_hour"))
        .groupBy("origin", "sched_hour")
        .agg(
            F.expr("count(*) AS n_flights"),
            F.expr("avg(depdelay) AS avgdelay"),
            F.expr(f"count_if(depdelay >= {LATE_MINUTES}) / count(*) AS late_share"),
        )
    )
    return with_rank(hourly_stats, ["avgdelay", "sched_hour"], ["origin"])


def compute_rolling_delay(flights: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute each origin's daily mean departure delay and its flight-weighted mean over the last `window_days` calendar days."""
    rolling_window = (
        Window.partitionBy("origin")
        .orderBy(F.unix_date("flightdate"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_count = F.sum("n_flights").over(rolling_window)
    return (
        flights.filter(DEPARTED)
        .filter(all_not_null("flightdate", "origin", "depdelay"))
        .groupBy("origin", "flightdate")
        .agg(F.count("*").alias("n_flights"), F.sum("depdelay").alias("total"))
        .select(
            "origin",
            "flightdate",
            "n_flights",
            F.expr("total / n_flights AS avgdelay"),
            rolling_count.alias(f"n_flights_{window_days}d"),
            (F.sum("total").over(rolling_window) / rolling_count).alias(
                f"avgdelay_{window_days}d"
            ),
        )
    )


def find_disruption_episodes(flights: DataFrame, min_flights: int = 3) -> DataFrame:
    """Find consecutive days on which an origin had `min_flights` or more flights, at least half late or cancelled."""
    disrupted_days = (
        flights.filter(all_not_null("flightdate", "origin"))
        .groupBy("origin", "flightdate")
        .agg(
            F.expr("count(*) AS n_flights"),
            F.expr(f"count_if(cancelled = 1 OR depdelay >= {LATE_MINUTES}) AS n_bad"),
        )
        .filter(f"n_flights >= {min_flights:d} AND 2 * n_bad >= n_flights")
    )
    return (
        with_run_id(disrupted_days, ["origin"], F.unix_date("flightdate"))
        .groupBy("origin", "run")
        .agg(
            F.expr("min(flightdate) AS first_day"),
            F.expr("max(flightdate) AS last_day"),
            F.expr("CAST(count(*) AS INT) AS n_days"),
            F.expr("sum(n_flights) AS n_flights"),
            F.expr("sum(n_bad) AS n_bad"),
        )
        .drop("run")
    )


def find_peak_hours(flights: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Find the `window_minutes` window with the most departures and arrivals per airport and month, earliest on ties.

    Movements are counted per minute and partitioned by airport and month. The first minutes of a month are also
    copied to the previous month's partition to cover windows that cross the boundary. Each window's count is the
    difference of two running totals, because Spark would recompute a sliding frame for every row.
    """
    movements = with_local_times(flights.filter(DEPARTED)).selectExpr(
        "stack(2, origin, actual_dep, dest, if(diverted = 0, actual_arr, NULL)) AS (airport, minute)"
    )
    event_month = local_month("minute")
    window_start_month = local_month(f"minute - {window_minutes - 1:d}")
    month_window = Window.partitionBy("airport", "month_start").orderBy("minute")

    def running_total(offset_minutes: int) -> Column:
        return F.sum("count").over(
            month_window.rangeBetween(Window.unboundedPreceding, offset_minutes)
        )

    return (
        movements.filter(all_not_null("airport", "minute"))
        .groupBy("airport", "minute")
        .count()
        .withColumn("own_month", event_month)
        .withColumn(
            "month_start",
            F.explode(F.array_distinct(F.array("own_month", window_start_month))),
        )
        .withColumn(
            "movements",
            running_total(window_minutes - 1) - running_total(0) + F.col("count"),
        )
        .filter("month_start = own_month")
        .groupBy("airport", "month_start")
        .agg(
            local_timestamp("min(struct(-movements, minute)).minute").alias(
                "peak_start"
            ),
            F.max("movements").alias("movements"),
        )
    )


def fit_traffic_power_law(flights: DataFrame) -> DataFrame:
    """Rank airports by traffic, add their cumulative share, and fit a power law of traffic against rank."""
    rank_window = Window.orderBy("rk")
    global_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_variance = F.min("total").over(global_window) < F.max("total").over(
        global_window
    )

    def regression_stat(function_name: str) -> Column:
        return F.when(
            has_variance,
            F.expr(f"{function_name}(ln(total), ln(rk))").over(global_window),
        )

    return rank_busiest_airports(flights).select(
        "airport",
        "total",
        "rk",
        (F.sum("total").over(rank_window) / F.sum("total").over(global_window)).alias(
            "cumulative_share"
        ),
        F.exp(
            regression_stat("regr_intercept")
            + regression_stat("regr_slope") * F.log("rk")
        ).alias("fitted_total"),
        regression_stat("regr_slope").alias("slope"),
        regression_stat("regr_r2").alias("r_squared"),
    )


def best_departure_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airport's scheduled departure hours by mean departure delay."""
    return rank_departure_hours(read_flights(spark, data_dir))


def origin_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean departure delay per airport with its trailing four-week mean."""
    return compute_rolling_delay(read_flights(spark, data_dir))


def airport_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days on which at least half of an airport's departures were late or cancelled."""
    return find_disruption_episodes(read_flights(spark, data_dir))


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per airport and month."""
    return find_peak_hours(read_flights(spark, data_dir))


def airport_popularity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic distribution across airports and how well a power law of rank fits it."""
    return fit_traffic_power_law(read_flights(spark, data_dir))
