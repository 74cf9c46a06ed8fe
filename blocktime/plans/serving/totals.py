"""Pre-aggregate delays by route and carrier so that all three served rankings can share one scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.functions.conditions import COMPLETED, DEPARTED, all_not_null
from blocktime.plans.rankings.definitions import DelayRanking

TOTALS_KEY = ("origin", "dest", "uniquecarrier")


def compute_route_carrier_totals(flights: DataFrame) -> DataFrame:
    """Compute departure and arrival delay sums and counts by route and carrier. Also supports streaming input."""
    return (
        flights.filter(DEPARTED)
        .groupBy(*TOTALS_KEY)
        .agg(
            F.expr("count(*) AS depdelay_flights"),
            F.expr("count(depdelay) AS depdelay_count"),
            F.expr("sum(depdelay) AS depdelay_sum"),
            F.expr(f"count_if({COMPLETED}) AS arrdelay_flights"),
            F.expr(f"count(arrdelay) FILTER (WHERE {COMPLETED}) AS arrdelay_count"),
            F.expr(f"sum(arrdelay) FILTER (WHERE {COMPLETED}) AS arrdelay_sum"),
        )
    )


def build_entries(totals: DataFrame, ranking: DelayRanking) -> DataFrame:
    """Build the ranking's entries for all airports, including those with a null code or null mean delay."""
    measure = ranking.measure
    return (
        totals.filter(f"{measure}_flights > 0")
        .groupBy(*ranking.keys)
        .agg(
            F.expr(f"try_divide(sum({measure}_sum), sum({measure}_count)) AS avgdelay")
        )
    )


def build_complete_entries(totals: DataFrame, ranking: DelayRanking) -> DataFrame:
    return build_entries(totals, ranking).filter(
        all_not_null(*ranking.keys, "avgdelay")
    )


def labelled(
    entries: DataFrame, ranking: DelayRanking, *extra_columns: str
) -> DataFrame:
    """Project entries onto the common ranking schema: `ranking`, `origin`, `dest`, `entity`, `avgdelay`."""
    return entries.selectExpr(
        f"'{ranking.table.name}' AS ranking",
        "origin",
        "dest" if "dest" in ranking.within else "CAST(NULL AS STRING) AS dest",
        f"{ranking.entity} AS entity",
        "avgdelay",
        *extra_columns,
    )
