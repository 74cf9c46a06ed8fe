"""Repair the two data errors whose correct value can be inferred: malformed codes and delays that are off by a day.

A malformed code splits a ranking entry in two, and a single off-by-a-day delay outweighs a hundred flights.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime import files
from blocktime.functions.clock import MINUTES_PER_DAY
from blocktime.operators.skew import join_sized_lookup, materialize_sized
from blocktime.plans.quality.audits import find_unlisted_codes
from blocktime.sources.tables import read_flights, read_table
from blocktime.workspace import fresh_folder

_CODE_COLUMNS = ("uniquecarrier", "origin", "dest")
_OTHER_DELAY = {"depdelay": "arrdelay", "arrdelay": "depdelay"}
_REPAIRABLE_COLUMNS = (*_CODE_COLUMNS, *_OTHER_DELAY)


def repair_flights(
    flights: DataFrame,
    airports: DataFrame,
    carriers: DataFrame,
    tolerance_minutes: int = 180,
) -> DataFrame:
    """Return all flights with repairs applied, plus `repaired_columns`, which is null for unchanged records.

    A code is replaced if it is missing from its lookup table but its trimmed, upper-case form is present. The
    delay with the larger magnitude is shifted by a day if that brings it within `tolerance_minutes` of the other.
    """
    suggestions, size = materialize_sized(
        find_unlisted_codes(flights, airports, carriers).filter(
            "suggestion IS NOT NULL"
        )
    )
    with_fixes = flights.withColumns(
        {
            f"new_{name}": _correct_day_offset(name, tolerance_minutes)
            for name in _OTHER_DELAY
        }
    )
    for name in _CODE_COLUMNS:
        lookup = suggestions.filter(F.col("column_name") == name).select(
            "code", "suggestion"
        )
        with_fixes = join_sized_lookup(
            with_fixes, lookup.toDF(name, f"new_{name}"), size, [name], "left"
        )
    changed_columns_sql = ", ".join(
        f"nvl2(new_{name}, '{name}', NULL)" for name in _REPAIRABLE_COLUMNS
    )
    repaired = with_fixes.withColumns(
        {name: F.coalesce(f"new_{name}", name) for name in _REPAIRABLE_COLUMNS}
    )
    return repaired.selectExpr(
        *flights.columns,
        f"nullif(concat_ws(',', {changed_columns_sql}), '') AS repaired_columns",
    )


def _correct_day_offset(delay_column: str, tolerance_minutes: int) -> Column:
    delay = F.col(delay_column)
    other_delay = F.col(_OTHER_DELAY[delay_column])
    shifted = delay - F.signum(delay) * MINUTES_PER_DAY
    return F.when(
        (F.abs(delay) > F.abs(other_delay))
        & (F.abs(shifted - other_delay) <= tolerance_minutes),
        shifted,
    )


def write_repaired(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame, output_dir: str
) -> DataFrame:
    """Write all flights, with repairs applied, to a new directory any job can read. Return the changed records."""
    spark = flights.sparkSession
    repaired = repair_flights(flights, airports, carriers)
    with files.published(spark, output_dir) as staging_dir:
        repaired.write.parquet(staging_dir)
    changed = (
        spark.read.schema(repaired.schema)
        .parquet(output_dir)
        .filter("repaired_columns IS NOT NULL")
    )
    return changed.select("record_id", *_REPAIRABLE_COLUMNS, "repaired_columns")


def flight_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed codes and off-by-a-day delays, write the flights, and return the changed records."""
    airports = read_table(spark, data_dir, "airports")
    carriers = read_table(spark, data_dir, "carriers")
    return write_repaired(
        read_flights(spark, data_dir),
        airports,
        carriers,
        fresh_folder(spark, "repaired"),
    )
