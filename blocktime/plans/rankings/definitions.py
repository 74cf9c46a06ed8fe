"""Delay ranking definitions: the ranked entity, measure, flight filters and default airports."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.functions.conditions import (
    COMPLETED,
    DEPARTED,
    matches_codes,
    all_not_null,
)
from blocktime.functions.dates import weekday_name
from blocktime.operators.ranking import rank_by_mean
from blocktime.sinks.serving import (
    CARRIERS_FROM_ORIGIN,
    CARRIERS_ON_ROUTE,
    DESTS_FROM_ORIGIN,
    ServingSpec,
)

# Default airports for the serving tables. Routes are the Cartesian product of ROUTE_ORIGINS and ROUTE_DESTS.
SERVED_ORIGINS = ("CMI", "BWI", "MIA", "LAX", "IAH", "SFO")
ROUTE_ORIGINS = ("CMI", "IND", "DFW", "LAX", "JFK", "ATL")
ROUTE_DESTS = ("ORD", "CMH", "IAH", "SFO", "LAX", "PHX")


@dataclass(frozen=True)
class DelayRanking:
    """Ranks the values of `entity` by the mean of `measure`, partitioned by the `within` columns.

    Flights with a null in a `required` column are excluded. In other key columns, null forms its own group.
    """

    entity: str
    measure: str
    within: tuple[str, ...] = ()
    origins: Collection[str] | None = None
    dests: Collection[str] | None = None
    required: tuple[str, ...] = ()
    table: ServingSpec | None = None

    @property
    def flag_condition(self) -> str:
        """The SQL predicate on flight status for this measure.

        A diverted flight has a departure delay, but no arrival delay at its scheduled destination.
        """
        return DEPARTED if self.measure == "depdelay" else COMPLETED

    @property
    def keys(self) -> tuple[str, ...]:
        return (*self.within, self.entity)

    def airport_condition(self) -> Column:
        return matches_codes("origin", self.origins) & matches_codes("dest", self.dests)

    def for_airports(
        self, origins: Collection[str] | None, dests: Collection[str] | None = None
    ) -> "DelayRanking":
        """Return a copy of this ranking for the given airports. `None` means all airports."""
        return replace(self, origins=origins, dests=dests)

    def without_unknowns(self) -> "DelayRanking":
        """Return a copy of this ranking that covers all airports and excludes null keys and delays."""
        return replace(
            self, origins=None, dests=None, required=(*self.keys, self.measure)
        )

    def counted(self, flights: DataFrame) -> DataFrame:
        """Return the flights that pass this ranking's filters."""
        if self.entity == "weekday":
            flights = flights.withColumn("weekday", weekday_name())
        filtered = flights.filter(
            F.expr(self.flag_condition) & self.airport_condition()
        )
        return (
            filtered.filter(all_not_null(*self.required)) if self.required else filtered
        )

    def rank(self, flights: DataFrame, top_n: int | None = None) -> DataFrame:
        """Return the key columns with `n_flights`, `avgdelay` and `rk`, limited to `top_n` per group if given."""
        return rank_by_mean(
            self.counted(flights), self.entity, self.measure, self.within, top_n
        )


CARRIERS = DelayRanking("uniquecarrier", "arrdelay")
WEEKDAYS = DelayRanking("weekday", "arrdelay", required=("flightdate", "arrdelay"))
ORIGIN_CARRIERS = DelayRanking(
    "uniquecarrier", "depdelay", ("origin",), SERVED_ORIGINS, table=CARRIERS_FROM_ORIGIN
)
ORIGIN_DESTS = DelayRanking(
    "dest", "depdelay", ("origin",), SERVED_ORIGINS, table=DESTS_FROM_ORIGIN
)
ROUTE_CARRIERS = DelayRanking(
    "uniquecarrier",
    "arrdelay",
    ("origin", "dest"),
    ROUTE_ORIGINS,
    ROUTE_DESTS,
    table=CARRIERS_ON_ROUTE,
)
SERVED_RANKINGS = (ORIGIN_CARRIERS, ORIGIN_DESTS, ROUTE_CARRIERS)
