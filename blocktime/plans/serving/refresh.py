"""Refresh a serving table incrementally, without reprocessing earlier deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.operators.ranking import with_rank
from blocktime.plans.rankings.definitions import ORIGIN_CARRIERS, DelayRanking
from blocktime.sinks.serving import ServingTable


class IncrementalRanking:
    """A serving table that stores a running count and sum with each mean to support incremental updates.

    The sums, means, ranks and delivery name are committed atomically. Updates are idempotent: a replayed
    delivery is identified by its name and skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        serving_dir: str,
        ranking: DelayRanking = ORIGIN_CARRIERS,
    ):
        self.ranking = ranking.without_unknowns()
        self.table = ServingTable(spark, serving_dir, ranking.table, compact=True)

    def apply(self, flights: DataFrame, delivery_name: str) -> bool:
        """Merge a delivery of flights into the ranking. Return True if applied, or False if already applied."""
        if self.table.store.has_applied(delivery_name):
            return False
        ranking = self.ranking
        partial_totals = ranking.counted(flights).selectExpr(
            *ranking.keys, "1L AS n_flights", f"{ranking.measure} AS delay_sum"
        )
        if self.table.store.exists():
            existing = self.table.read()
            if not set(partial_totals.columns) <= set(existing.columns):
                raise ValueError(
                    f"{self.table.store.path} was published whole and lacks the counts behind its means, "
                    "so nothing can be added to it; keep the refreshed table in a serving folder of its own"
                )
            partial_totals = partial_totals.unionByName(
                existing.select(*partial_totals.columns)
            )
        totals = (
            partial_totals.groupBy(*ranking.keys)
            .agg(
                F.sum("n_flights").alias("n_flights"),
                F.sum("delay_sum").alias("delay_sum"),
            )
            .withColumn("avgdelay", F.expr("delay_sum / n_flights"))
        )
        self.table.write(
            with_rank(totals, ["avgdelay", ranking.entity], ranking.within),
            batch=delivery_name,
        )
        return True

    def entries(self) -> DataFrame:
        return self.table.read().select(
            *self.ranking.keys, "n_flights", "avgdelay", "rk"
        )
