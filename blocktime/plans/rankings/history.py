"""Historical analysis: point-in-time rankings, year-over-year decomposition and recommendation backtests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.functions.conditions import all_not_null
from blocktime.functions.dates import month_start, utc_date
from blocktime.functions.keys import sort_prefix
from blocktime.operators.ranking import aggregate_delays, with_rank
from blocktime.operators.versions import VERSION_ORDER, get_latest_versions
from blocktime.plans.rankings.definitions import CARRIERS, ROUTE_CARRIERS, DelayRanking
from blocktime.schema import FLIGHT_KEY
from blocktime.sources.tables import read_flights
from blocktime.workspace import materialize_with_metrics


def compute_point_in_time_rankings(
    flights: DataFrame, ranking: DelayRanking = CARRIERS
) -> DataFrame:
    """Compute the ranking as of each UTC month end (`known_on`), using only the records received by then.

    Each flight counts once, in its latest version at that time. Months are computed incrementally: each version
    contributes a delta against the version it supersedes, and the deltas are accumulated as running totals.
    """
    deltas = _compute_monthly_deltas(flights, ranking)
    deltas, metrics = materialize_with_metrics(
        deltas, last_month=F.expr("CAST(max(month) AS STRING)")
    )
    entry_window = Window.partitionBy(*ranking.keys).orderBy("month")
    month_before_next_delta = F.add_months(F.lead("month").over(entry_window), -1)
    valid_until = F.coalesce(
        month_before_next_delta, F.to_date(F.lit(metrics["last_month"]))
    )
    running_totals = deltas.withColumns(
        {
            "n_flights": F.sum("n").over(entry_window),
            "total": F.sum("total").over(entry_window),
            "until": valid_until,
        }
    )
    means = (
        running_totals.filter("n_flights > 0")
        .withColumn(
            "month", F.expr("explode(sequence(month, until, INTERVAL 1 MONTH))")
        )
        .selectExpr(
            "last_day(month) AS known_on",
            *ranking.keys,
            "n_flights",
            "total / n_flights AS avgdelay",
        )
    )
    return with_rank(means, ["avgdelay", ranking.entity], ["known_on", *ranking.within])


def _compute_monthly_deltas(flights: DataFrame, ranking: DelayRanking) -> DataFrame:
    """Compute the change in each entry's flight count and total delay per month of receipt.

    Versions are deduplicated first, so a flight's window partition holds at most one row per month.
    """
    versions = flights.filter(
        all_not_null(*FLIGHT_KEY) & ranking.airport_condition()
    ).select(
        *FLIGHT_KEY,
        *VERSION_ORDER,
        F.trunc(utc_date("received_at"), "month").alias("month"),
        F.expr(f"if({ranking.flag_condition}, {ranking.measure}, NULL) AS delay"),
    )
    flight_window = Window.partitionBy(sort_prefix(FLIGHT_KEY), *FLIGHT_KEY).orderBy(
        "month"
    )
    return (
        get_latest_versions(versions, [*FLIGHT_KEY, "month"])
        .withColumn("replaced", F.lag("delay").over(flight_window))
        .groupBy(*ranking.keys, "month")
        .agg(
            F.expr("count(delay) - count(replaced) AS n"),
            F.expr("sum(coalesce(delay, 0) - coalesce(replaced, 0)) AS total"),
        )
    )


def decompose_yearly_change(flights: DataFrame) -> DataFrame:
    """Decompose the year-over-year `change` in each carrier's mean arrival delay into four additive components.

    `from_punctuality` measures delay changes on continuing routes, and `from_route_mix` changes in their share of
    flights. `from_new_routes` and `from_dropped_routes` account for the remainder (Griliches and Regev, 1995).
    """
    completed = (
        ROUTE_CARRIERS.without_unknowns()
        .counted(flights)
        .filter(all_not_null("flightdate"))
    )
    yearly_totals = aggregate_delays(
        completed,
        [*ROUTE_CARRIERS.keys, F.year("flightdate").alias("year")],
        "arrdelay",
    )
    carrier_year_keys = ["uniquecarrier", "flight_year"]
    routes = (
        yearly_totals.withColumn(
            "flight_year", F.expr("explode(array(year, year + 1))")
        )
        .groupBy(*carrier_year_keys, "origin", "dest")
        .agg(
            F.expr("sum(n) FILTER (WHERE year = flight_year) AS n"),
            F.expr("sum(total) FILTER (WHERE year = flight_year) AS total"),
            F.expr("sum(n) FILTER (WHERE year < flight_year) AS prev_n"),
            F.expr("sum(total) FILTER (WHERE year < flight_year) AS prev_total"),
        )
    )
    carrier_year_window = Window.partitionBy(carrier_year_keys)
    for prefix in ("", "prev_"):
        n = F.col(f"{prefix}n")
        total = F.col(f"{prefix}total")
        routes = routes.withColumns(
            {
                f"{prefix}mean": total / n,
                f"{prefix}share": n / F.sum(n).over(carrier_year_window),
                f"{prefix}avgdelay": F.sum(total).over(carrier_year_window)
                / F.sum(n).over(carrier_year_window),
            }
        )
    baseline = "(avgdelay + prev_avgdelay) / 2"
    components = {
        "from_punctuality": "(share + prev_share) / 2 * (mean - prev_mean)",
        "from_route_mix": f"(share - prev_share) * ((mean + prev_mean) / 2 - {baseline})",
        "from_new_routes": f"if(prev_n IS NULL, share * (mean - {baseline}), 0)",
        "from_dropped_routes": f"if(n IS NULL, prev_share * ({baseline} - prev_mean), 0)",
    }
    return (
        routes.filter(all_not_null("avgdelay", "prev_avgdelay"))
        .groupBy(
            *carrier_year_keys,
            "prev_avgdelay",
            "avgdelay",
            F.expr("avgdelay - prev_avgdelay AS change"),
        )
        .agg(
            *(
                F.expr(f"coalesce(sum({term}), 0) AS {name}")
                for name, term in components.items()
            )
        )
    )


def backtest_recommendations(
    flights: DataFrame, ranking: DelayRanking = ROUTE_CARRIERS, lookback_months: int = 3
) -> DataFrame:
    """Backtest, month by month, recommending the top-ranked entry of the preceding `lookback_months` months.

    The recommendation for a group, such as a route, is its best entry among those with flights in the test month.
    It is compared with all other flights in the group, and groups with no alternative are skipped. `n_better` of
    the `n_choices` recommendations had a lower mean delay, and `minutes_saved` is the mean delay reduction per
    recommended flight.
    """
    ranking = ranking.without_unknowns()
    eligible_flights = ranking.counted(flights).filter(all_not_null("flightdate"))
    entries = (
        aggregate_delays(
            eligible_flights, [*ranking.keys, month_start()], ranking.measure
        )
        .withColumn("age", F.expr(f"explode(sequence(0, {lookback_months:d}))"))
        .groupBy(*ranking.keys, F.add_months("month_start", "age").alias("month_start"))
        .agg(
            F.expr("sum(n) FILTER (WHERE age = 0) AS n"),
            F.expr("sum(total) FILTER (WHERE age = 0) AS total"),
            F.expr(
                "sum(total) FILTER (WHERE age > 0) / sum(n) FILTER (WHERE age > 0) AS past_mean"
            ),
        )
    )
    best_entry_sql = f"min(struct(past_mean, {ranking.entity}, n, total)) FILTER (WHERE past_mean IS NOT NULL)"
    recommendations = (
        entries.filter("n > 0")
        .groupBy(*ranking.within, "month_start")
        .agg(
            F.expr(f"{best_entry_sql} AS advised"),
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
        )
        .filter("n > advised.n")
        .withColumn("others_mean", F.expr("(total - advised.total) / (n - advised.n)"))
    )
    return recommendations.groupBy("month_start").agg(
        F.expr("count(*) AS n_choices"),
        F.expr("count_if(advised.total / advised.n < others_mean) AS n_better"),
        F.expr("sum(advised.n) AS n_advised_flights"),
        F.expr(
            "sum(advised.n * others_mean - advised.total) / sum(advised.n) AS minutes_saved"
        ),
    )


def carrier_ranking_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrier ranking as of each month end, applying only the corrections received by then."""
    return compute_point_in_time_rankings(read_flights(spark, data_dir))


def carrier_delay_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's year-over-year delay change into punctuality and route network effects."""
    return decompose_yearly_change(read_flights(spark, data_dir))


def route_advice_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time saved each month by choosing each route's top carrier from the previous three months."""
    return backtest_recommendations(read_flights(spark, data_dir))
