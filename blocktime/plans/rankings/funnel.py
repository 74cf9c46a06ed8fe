"""Filter funnel showing how many input records each delay ranking drops at each filter."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.conditions import DEPARTED, all_not_null
from blocktime.plans.rankings import definitions
from blocktime.plans.rankings.definitions import DelayRanking
from blocktime.sources.tables import read_flights

DELAY_RANKINGS = {
    "carrier": definitions.CARRIERS,
    "weekday": definitions.WEEKDAYS,
    "origin_carrier": definitions.ORIGIN_CARRIERS,
    "origin_dest": definitions.ORIGIN_DESTS,
    "route_carrier": definitions.ROUTE_CARRIERS,
}
_FILTER_OUTCOMES = ("by_cancelled", "by_diverted", "by_airport", "by_null", "averaged")


def _count_filters_passed(ranking: DelayRanking) -> Column:
    """Count how many of the ranking's four filters a record passes before it first fails one."""
    null_check = F.when(all_not_null(ranking.measure, *ranking.required), 4).otherwise(
        3
    )
    airport_check = F.when(ranking.airport_condition(), null_check).otherwise(2)
    flag_check = F.when(F.expr(ranking.flag_condition), airport_check).otherwise(1)
    return F.when(F.expr(DEPARTED), flag_check).otherwise(0)


def build_filter_funnel(
    flights: DataFrame, rankings: Mapping[str, DelayRanking] = DELAY_RANKINGS
) -> DataFrame:
    """Return one row per ranking, counting records by the first filter they fail. All rankings share one scan."""
    filters_passed = flights.select(
        *(
            _count_filters_passed(ranking).alias(name)
            for name, ranking in rankings.items()
        )
    )

    def build_funnel_struct(name: str) -> Column:
        counts = (
            F.expr(f"count_if(`{name}` = {n}) AS {outcome}")
            for n, outcome in enumerate(_FILTER_OUTCOMES)
        )
        return F.struct(F.lit(name).alias("job"), *counts)

    return filters_passed.agg(
        F.array(*map(build_funnel_struct, rankings)).alias("funnels")
    ).select(F.inline("funnels"))


def ranking_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each delay ranking, count the records dropped by each filter and those included in the mean."""
    return build_filter_funnel(read_flights(spark, data_dir))
