"""Load flight CSV files into typed tables, export them back to CSV, and quarantine malformed lines."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blocktime import files
from blocktime.functions.csv_text import (
    format_flight_line,
    unparsable_value_exprs,
    parse_flight_lines,
)
from blocktime.schema import FLIGHT_COLUMNS
from blocktime.sinks.versioned import VersionedTable
from blocktime.sources.flight_csv import mark_multiline, read_flights_csv, register_view
from blocktime.sources.restore import restore_csv_folder
from blocktime.sources.tables import read_flights, read_table
from blocktime.tuning import repartition_small_scan
from blocktime.workspace import fresh_folder, materialize


def load_csv(
    spark: SparkSession, csv_dir: str, table_path: str, multiline: bool = False
) -> DataFrame:
    """Overwrite the typed table, partitioned by `flight_year`, and register it as the SQL view `ontime`.

    Each task writes the years in its own input, so the load needs no shuffle. Records without a date have a null year.
    """
    table = VersionedTable(spark, table_path, ["flight_year"])
    table.replace(
        read_flights_csv(spark, csv_dir, multiline).withColumn(
            "flight_year", F.year("flightdate")
        )
    )
    return register_view(table.read())


def export_csv(flights: DataFrame, output_dir: str) -> None:
    """Write typed flights to a new directory in the headerless UTF-8 CSV format that the ranking jobs read."""
    _write_lines(flights.select(format_flight_line().alias("line_text")), output_dir)


def _write_lines(lines: DataFrame, output_dir: str) -> None:
    spark = lines.sparkSession
    observation = Observation()
    multiline_count = F.count_if(F.col("line_text").contains("\n")).alias("broken")
    with files.published(spark, output_dir) as staging_dir:
        lines.select("line_text").observe(observation, multiline_count).write.text(
            staging_dir
        )
        if observation.get["broken"]:
            mark_multiline(spark, staging_dir)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines with `field_count`, `bad_columns` and `bad_reason`, which is null for valid lines."""
    bad_column_exprs = (
        f"nvl2({expr}, '{name}', NULL)"
        for name, expr in unparsable_value_exprs().items()
    )
    n_columns = len(FLIGHT_COLUMNS)
    return (
        parse_flight_lines(lines, "line_text")
        .withColumn(
            "bad_columns", F.expr(f"concat_ws(',', {', '.join(bad_column_exprs)})")
        )
        .selectExpr(
            "file_name",
            "line_no",
            "size(fields) AS field_count",
            "nullif(bad_columns, '') AS bad_columns",
            f"""CASE WHEN size(fields) < {n_columns} THEN 'short' WHEN size(fields) > {n_columns} THEN 'long'
                WHEN bad_columns != '' THEN 'unparsable' END AS bad_reason""",
            "line_text",
        )
    )


def quarantine_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Sort lines into `verdict=sound` and `verdict=faulty` below a new folder in one pass; return the faulty."""
    spark = lines.sparkSession
    validated = validate_lines(lines).withColumn(
        "verdict", F.expr("if(bad_reason IS NULL, 'sound', 'faulty')")
    )
    with files.published(spark, output_dir) as staging_dir:
        validated.write.partitionBy("verdict").parquet(staging_dir)
    return (
        spark.read.schema(validated.schema)
        .parquet(output_dir)
        .filter("verdict = 'faulty'")
        .drop("verdict")
    )


def flight_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight CSV files into a typed table partitioned by year."""
    return load_csv(
        spark, restore_csv_folder(spark, data_dir), fresh_folder(spark, "flights")
    )


def flight_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed flights as CSV and return each record's line."""
    lines = materialize(
        read_flights(spark, data_dir).select(
            "record_id", format_flight_line().alias("line_text")
        )
    )
    _write_lines(lines, fresh_folder(spark, "export"))
    return lines


def flight_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV lines that a typed read would silently corrupt, and report their invalid fields."""
    lines = repartition_small_scan(
        read_table(spark, data_dir, "flight_lines"), "file_name", "line_no"
    )
    return quarantine_lines(lines, fresh_folder(spark, "lines"))
