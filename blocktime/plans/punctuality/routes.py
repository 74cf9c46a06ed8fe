"""Delay metrics by route, numbered service, state and any combination of origin, carrier and weekday."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.functions.conditions import COMPLETED, LATE_MINUTES, all_not_null
from blocktime.functions.dates import month_number, month_start, weekday_name
from blocktime.operators.quantiles import exact_percentiles
from blocktime.operators.ranking import aggregate_delays
from blocktime.operators.sequences import with_run_id
from blocktime.operators.skew import join_lookup
from blocktime.sources.tables import read_flights, read_table

ROUTE_KEY = ["origin", "dest"]
SERVICE_KEY = ["uniquecarrier", "flightnum", *ROUTE_KEY]


def compute_route_delays(flights: DataFrame) -> DataFrame:
    """Compute mean arrival delay for each route and its return route. Both share a two-row window partition."""
    pair_window = Window.partitionBy(F.least(*ROUTE_KEY), F.greatest(*ROUTE_KEY))

    def mean_delay_where(condition: str) -> Column:
        return F.expr(f"max(if({condition}, avgdelay, NULL))").over(pair_window)

    return_delay = F.when(
        F.expr("origin < dest"), mean_delay_where("origin > dest")
    ).otherwise(mean_delay_where("origin <= dest"))
    return (
        flights.filter(COMPLETED)
        .filter(all_not_null(*ROUTE_KEY))
        .groupBy(ROUTE_KEY)
        .agg(F.count("*").alias("n_flights"), F.avg("arrdelay").alias("avgdelay"))
        .withColumn("return_avgdelay", return_delay)
    )


def find_delay_outliers(
    flights: DataFrame, min_flights: int = 20, iqr_multiplier: float = 3
) -> DataFrame:
    """Find flights with an arrival delay more than `iqr_multiplier` interquartile ranges outside their route's quartiles."""
    arrivals = flights.filter(COMPLETED).filter(all_not_null(*ROUTE_KEY, "arrdelay"))
    quartiles = exact_percentiles(arrivals, ROUTE_KEY, "arrdelay", {"q1": 25, "q3": 75})
    enriched = join_lookup(
        arrivals,
        quartiles.filter(f"n_flights >= {min_flights:d}").drop("n_flights"),
        ROUTE_KEY,
    )
    threshold = F.expr("q3 - q1") * iqr_multiplier
    side = F.when(F.expr("arrdelay - q3") > threshold, "late").when(
        F.expr("q1 - arrdelay") > threshold, "early"
    )
    return enriched.select(
        "record_id", *ROUTE_KEY, "arrdelay", "q1", "q3", side.alias("side")
    ).filter(all_not_null("side"))


def find_chronically_delayed_services(
    flights: DataFrame, min_flights: int = 10
) -> DataFrame:
    """Find months in which most of a service's flights were cancelled, diverted or late, with the running streak length."""
    disrupted_months = (
        flights.filter(all_not_null("flightdate", *SERVICE_KEY))
        .groupBy(*SERVICE_KEY, month_start())
        .agg(
            F.expr("count(*) AS n_flights"),
            F.expr(
                f"count_if(cancelled = 1 OR diverted = 1 OR arrdelay >= {LATE_MINUTES}) AS n_bad"
            ),
        )
        .filter(f"n_flights >= {min_flights:d} AND 2 * n_bad > n_flights")
    )
    streak = F.row_number().over(
        Window.partitionBy(*SERVICE_KEY, "run").orderBy("month_start")
    )
    return (
        with_run_id(disrupted_months, SERVICE_KEY, month_number("month_start"))
        .withColumn("streak_months", streak)
        .drop("run")
    )


def compute_state_flows(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute flights, cancellations and mean arrival delay per state pair, aggregating by route before the lookup joins."""
    routes = flights.groupBy(ROUTE_KEY).agg(
        F.expr("count(*) AS n_flights"),
        F.expr("count_if(cancelled = 1) AS n_cancelled"),
        F.expr(f"count(arrdelay) FILTER (WHERE {COMPLETED}) AS n_measured"),
        F.expr(f"sum(arrdelay) FILTER (WHERE {COMPLETED}) AS total"),
    )
    for endpoint in ROUTE_KEY:
        routes = routes.join(
            airports.selectExpr(
                f"airport_code AS {endpoint}", f"state_code AS {endpoint}_state"
            ),
            endpoint,
            "left",
        )
    return routes.groupBy("origin_state", "dest_state").agg(
        F.expr("sum(n_flights) AS n_flights"),
        F.expr("sum(n_cancelled) AS n_cancelled"),
        F.expr("try_divide(sum(total), sum(n_measured)) AS avgdelay"),
    )


def build_delay_cube(flights: DataFrame) -> DataFrame:
    """Build a cube of mean arrival delay by origin, carrier and weekday. `rolled_up` is the `grouping_id()` bitmask.

    Flights are pre-aggregated to the finest grain, so only aggregated rows are expanded into the eight grouping sets.
    """
    dimensions = ["origin", "uniquecarrier", "weekday"]
    arrivals = flights.filter(COMPLETED).filter(all_not_null("arrdelay"))
    base_aggregates = aggregate_delays(
        arrivals, ["origin", "uniquecarrier", weekday_name()], "arrdelay"
    )
    return (
        base_aggregates.cube(dimensions)
        .agg(
            F.expr("CAST(grouping_id() AS INT) AS rolled_up"),
            F.expr("sum(n) AS n_flights"),
            F.expr("sum(total) / sum(n) AS avgdelay"),
        )
        .select("rolled_up", *dimensions, "n_flights", "avgdelay")
    )


def route_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay of each route and of its return route."""
    return compute_route_delays(read_flights(spark, data_dir))


def route_delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose arrival delay is an outlier for their route."""
    return find_delay_outliers(read_flights(spark, data_dir))


def chronically_delayed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbered services that are mostly cancelled, diverted or late, with their monthly streaks."""
    return find_chronically_delayed_services(read_flights(spark, data_dir))


def state_traffic_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, cancellations and mean arrival delay between states."""
    return compute_state_flows(
        read_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )


def arrival_delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean arrival delay by origin, carrier and weekday with all subtotals, for drill-down."""
    return build_delay_cube(read_flights(spark, data_dir))
