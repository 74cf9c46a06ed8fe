"""Data quality rules that keep invalid typed flight records from distorting the rankings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime import files
from blocktime.functions.clock import is_valid_hhmm
from blocktime.functions.conditions import COMPLETED
from blocktime.schema import FLIGHT_KEY
from blocktime.sources.tables import read_flights
from blocktime.workspace import fresh_folder, run_concurrently

# Maps each rule name to a SQL predicate that is true on violation. A null result is not a violation.
RULES = {
    "missing_key": " OR ".join(f"{name} IS NULL" for name in FLIGHT_KEY),
    "bad_airport_code": r"origin NOT RLIKE r'^[A-Z]{3}\z' OR dest NOT RLIKE r'^[A-Z]{3}\z'",
    "bad_flag": "NOT coalesce(cancelled IN (0, 1) AND diverted IN (0, 1) AND cancelled + diverted < 2, false)",
    "bad_clock": f"NOT {is_valid_hhmm('deptime')} OR NOT {is_valid_hhmm('arrtime')}",
    "missing_delay": f"{COMPLETED} AND (depdelay IS NULL OR arrdelay IS NULL)",
    "cancelled_but_arrived": "cancelled = 1 AND (arrtime IS NOT NULL OR arrdelay IS NOT NULL)",
    "delay_mismatch": "abs(depdelay - arrdelay) > 720",
}


def validate(
    flights: DataFrame, output_dir: str, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Split the flights into `clean/` and `quarantine/` under a new directory, and return the quarantined records.

    Each record is written to exactly one of the two. Quarantined records list their violations in `broken_rules`.
    """
    spark = flights.sparkSession
    is_invalid = F.expr(
        " OR ".join(f"coalesce({condition}, false)" for condition in rules.values())
    )
    violations = F.array(
        *(F.when(F.expr(condition), name) for name, condition in rules.items())
    )
    invalid_records = flights.filter(is_invalid).withColumn(
        "broken_rules", F.array_compact(violations)
    )
    with files.published(spark, output_dir) as staging_dir:
        run_concurrently(
            spark,
            [
                lambda: flights.filter(~is_invalid).write.parquet(
                    f"{staging_dir}/clean"
                ),
                lambda: invalid_records.write.parquet(f"{staging_dir}/quarantine"),
            ],
        )
    return spark.read.schema(invalid_records.schema).parquet(f"{output_dir}/quarantine")


def flight_rule_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the flights and return one row per record and violated rule."""
    quarantined = validate(
        read_flights(spark, data_dir), fresh_folder(spark, "validated")
    )
    return quarantined.select("record_id", F.explode("broken_rules").alias("rule_name"))
