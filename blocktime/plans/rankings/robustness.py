"""Robustness of the delay rankings to duplicate records and small sample sizes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.functions.conditions import all_not_null
from blocktime.operators.ranking import with_rank
from blocktime.operators.versions import VERSION_ORDER, get_latest_versions
from blocktime.plans.rankings.definitions import (
    ORIGIN_CARRIERS,
    ROUTE_CARRIERS,
    DelayRanking,
)
from blocktime.schema import FLIGHT_KEY
from blocktime.sources.tables import read_flights
from blocktime.workspace import materialize_with_metrics


def compute_correction_impact(
    flights: DataFrame, ranking: DelayRanking = ORIGIN_CARRIERS
) -> DataFrame:
    """Compare the ranking over all raw records with the ranking over the latest version of each flight.

    The `current_` columns are null for an entry with no flights left after corrections. Records with an
    incomplete flight key cannot be deduplicated, so they are included in both rankings.
    """
    ranking = ranking.without_unknowns()
    has_key = all_not_null(*FLIGHT_KEY)
    records = flights.select(
        *FLIGHT_KEY, *VERSION_ORDER, ranking.measure, "cancelled", "diverted"
    )
    current = ranking.rank(
        get_latest_versions(records.filter(has_key)).unionByName(
            records.filter(~has_key)
        )
    )
    current = current.withColumnsRenamed(
        {name: f"current_{name}" for name in ("n_flights", "avgdelay", "rk")}
    )
    comparison = ranking.rank(records).join(current, list(ranking.keys), "left")
    return comparison.withColumn("places_gained", F.expr("rk - current_rk"))


def rank_with_shrinkage(
    flights: DataFrame, ranking: DelayRanking = ROUTE_CARRIERS
) -> DataFrame:
    """Rank by `expected_delay`: each entry's mean shrunk towards its group mean, more strongly for small samples.

    The weight of the entry's own mean is its Buhlmann-Straub `credibility`. It is based on the ratio of the
    within-entry variance to the variance between entries of a group, both pooled over all groups.
    """
    ranking, group_window = ranking.without_unknowns(), Window.partitionBy(
        *ranking.within
    )
    entries = (
        ranking.counted(flights)
        .groupBy(*ranking.keys)
        .agg(
            F.count("*").alias("n_flights"),
            F.sum(ranking.measure).alias("total"),
            F.avg(ranking.measure).alias("avgdelay"),
            F.var_pop(ranking.measure).alias("variance"),
        )
        .withColumns(
            {
                "group_entries": F.count("*").over(group_window),
                "group_flights": F.sum("n_flights").over(group_window),
                "group_delay": F.sum("total").over(group_window)
                / F.sum("n_flights").over(group_window),
            }
        )
    )
    within_var_sql = (
        "coalesce(try_divide(sum(n_flights * variance), sum(n_flights - 1)), 0)"
    )
    excess_sum_sq_sql = f"sum(n_flights * pow(avgdelay - group_delay, 2)) - {within_var_sql} * sum(1 - 1 / group_entries)"
    between_var_sql = f"coalesce(try_divide({excess_sum_sq_sql}, sum(n_flights * (1 - n_flights / group_flights))), 0)"
    entries, variances = materialize_with_metrics(
        entries, within=F.expr(within_var_sql), between=F.expr(between_var_sql)
    )

    n_flights = F.col("n_flights")
    has_between_var = variances["between"] > 0
    credibility = (
        n_flights / (n_flights + variances["within"] / variances["between"])
        if has_between_var
        else F.lit(0.0)
    )
    estimates = entries.withColumn("credibility", credibility).selectExpr(
        *ranking.keys,
        "n_flights",
        "avgdelay",
        "credibility",
        "group_delay + credibility * (avgdelay - group_delay) AS expected_delay",
    )
    return with_rank(
        estimates,
        [F.round("expected_delay", 6), "avgdelay", ranking.entity],
        ranking.within,
    )


def ranking_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in carrier ranks at each origin after removing duplicate and superseded records."""
    return compute_correction_impact(read_flights(spark, data_dir))


def credible_carriers_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers per route by credibility-weighted delay, so that small samples do not rank first by chance."""
    return rank_with_shrinkage(read_flights(spark, data_dir))
