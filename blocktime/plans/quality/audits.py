"""Feed audits: duplicate flights, column profiles, unlisted codes, reporting gaps and low-volume days."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from blocktime.functions.conditions import all_not_null
from blocktime.functions.dates import month_start
from blocktime.operators.skew import join_lookup
from blocktime.schema import FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_OUTCOME, FLIGHT_SCHEMA
from blocktime.sources.tables import read_flights, read_table

_TRIM_CHARS = " \N{NO-BREAK SPACE}"


def find_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Find duplicate flight keys, with their record count, distinct version count and differing columns.

    Most keys are unique, so counting key hashes filters those out before full records are compared.
    """
    hashed = flights.filter(all_not_null(*FLIGHT_KEY)).select(
        *FLIGHT_COLUMNS, F.xxhash64(*FLIGHT_KEY).alias("key_hash")
    )
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    versions = (
        join_lookup(hashed, duplicate_hashes, ["key_hash"], "left_semi")
        .groupBy(*FLIGHT_COLUMNS)
        .count()
    )
    diff_exprs = ", ".join(
        f"if(min({column}) < max({column}) OR count({column}) BETWEEN 1 AND count(*) - 1, '{column}', NULL)"
        for column in FLIGHT_OUTCOME
    )
    return (
        versions.groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("count").alias("n_records"),
            F.count("*").alias("n_versions"),
            F.expr(f"nullif(concat_ws(',', {diff_exprs}), '') AS differing_columns"),
        )
        .filter("n_records > 1")
    )


def profile_columns(flights: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per month and flight column in a single scan."""
    stack_rows = []
    for position, field in enumerate(FLIGHT_SCHEMA):
        value_expr = (
            f"unix_date({field.name})"
            if isinstance(field.dataType, DateType)
            else field.name
        )
        text_expr, number_expr = (
            (value_expr, "NULL")
            if isinstance(field.dataType, StringType)
            else ("NULL", value_expr)
        )
        stack_rows.append(
            f"{position}, CAST({text_expr} AS STRING), CAST({number_expr} AS DOUBLE)"
        )
    unpivoted = flights.withColumn("month_start", month_start()).selectExpr(
        "month_start",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (position, text, number)",
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .withColumn("is_null", F.expr("text IS NULL AND number IS NULL"))
        .groupBy(
            "month_start",
            F.get(F.lit(list(FLIGHT_COLUMNS)), "position").alias("column_name"),
        )
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(is_null, count, 0)) AS n_null"),
            F.expr("count_if(NOT is_null) AS n_distinct"),
        )
    )


def find_unlisted_codes(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Find codes missing from the reference tables, suggesting any code that matches after trimming and uppercasing."""
    reference_codes = airports.selectExpr(
        "explode(array('origin', 'dest')) AS column_name", "airport_code AS code"
    ).union(carriers.selectExpr("'uniquecarrier'", "carrier_code"))
    observed_codes = (
        flights.unpivot([], ["origin", "dest", "uniquecarrier"], "column_name", "code")
        .filter(all_not_null("code"))
        .groupBy("column_name", "code")
        .agg(F.count("*").alias("n_records"))
    )
    normalized_code = F.translate(
        F.btrim("code", F.lit(_TRIM_CHARS)),
        string.ascii_lowercase,
        string.ascii_uppercase,
    )
    suggestions = reference_codes.selectExpr(
        "column_name", "code AS tidied", "code AS suggestion"
    )
    return (
        observed_codes.join(reference_codes, ["column_name", "code"], "left_anti")
        .withColumn("tidied", normalized_code)
        .join(suggestions, ["column_name", "tidied"], "left")
        .select("column_name", "code", "n_records", "suggestion")
    )


def find_reporting_gaps(
    flights: DataFrame, carriers: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find gaps of at least `min_days` days between consecutive reporting dates of a listed carrier."""
    reported_dates = (
        flights.filter(all_not_null("uniquecarrier", "flightdate"))
        .select("uniquecarrier", "flightdate")
        .distinct()
    )
    prev_date = F.lag("flightdate").over(
        Window.partitionBy("uniquecarrier").orderBy("flightdate")
    )
    return (
        reported_dates.join(
            carriers.selectExpr("carrier_code AS uniquecarrier"),
            "uniquecarrier",
            "left_semi",
        )
        .withColumn("last_seen", prev_date)
        .selectExpr(
            "uniquecarrier",
            "date_add(last_seen, 1) AS gap_start",
            "date_sub(flightdate, 1) AS gap_end",
            "datediff(flightdate, last_seen) - 1 AS gap_days",
        )
        .filter(f"gap_days >= {min_days:d}")
    )


def find_volume_shortfalls(
    flights: DataFrame, carriers: DataFrame, weeks: int = 4, min_ratio: float = 0.5
) -> DataFrame:
    """Find days on which a listed carrier's record count is below `min_ratio` of its baseline, including empty days.

    The baseline is the median for the same weekday over `weeks` weeks before and after; both sides must have records.
    The shortfall must also exceed three Poisson standard deviations, to avoid false positives for small carriers.
    """
    daily_counts = (
        flights.filter(all_not_null("uniquecarrier", "flightdate"))
        .groupBy("uniquecarrier", "flightdate")
        .count()
    )
    baseline = F.col("usual_records")
    return (
        daily_counts.join(
            carriers.selectExpr("carrier_code AS uniquecarrier"),
            "uniquecarrier",
            "left_semi",
        )
        .withColumn("weeks_on", F.expr(f"explode(sequence(-{weeks:d}, {weeks:d}))"))
        .groupBy(
            "uniquecarrier", F.expr("date_add(flightdate, 7 * weeks_on) AS flightdate")
        )
        .agg(
            F.expr("sum(if(weeks_on = 0, count, 0)) AS n_records"),
            F.expr("median(count) FILTER (WHERE weeks_on != 0) AS usual_records"),
            F.expr("min(weeks_on) < 0 AND max(weeks_on) > 0 AS has_both_sides"),
        )
        .filter(
            F.col("has_both_sides")
            & (
                F.col("n_records")
                < F.least(baseline * min_ratio, baseline - 3 * F.sqrt(baseline))
            )
        )
        .drop("has_both_sides")
    )


def flight_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights reported more than once, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_flights(read_flights(spark, data_dir))


def flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each flight column per month."""
    return profile_columns(read_flights(spark, data_dir))


def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown carrier and airport codes, which would be ranked as separate entries, and suggest corrections."""
    airports = read_table(spark, data_dir, "airports")
    carriers = read_table(spark, data_dir, "carriers")
    return find_unlisted_codes(read_flights(spark, data_dir), airports, carriers)


def carrier_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a carrier has no records, a sign of missing data deliveries."""
    return find_reporting_gaps(
        read_flights(spark, data_dir), read_table(spark, data_dir, "carriers")
    )


def carrier_volume_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a carrier reported far fewer flights than usual, a sign of partial data deliveries."""
    return find_volume_shortfalls(
        read_flights(spark, data_dir), read_table(spark, data_dir, "carriers")
    )
