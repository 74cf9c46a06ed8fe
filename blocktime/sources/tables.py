"""Read the Parquet tables in a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.schema import FLIGHT_SCHEMA

_FLIGHT_FIELDS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in FLIGHT_SCHEMA
)

TABLE_SCHEMAS = {
    "flights": f"record_id bigint, {_FLIGHT_FIELDS}, received_at timestamp",
    "flight_lines": "file_name string, line_no bigint, line_text string",
    "flight_archives": "file_path string, modified_at timestamp, content binary",
    "ranking_lookups": "lookup_id bigint, ranking string, origin string, dest string, max_rows int",
    "trip_requests": "request_id bigint, origin string, stopover string, dest string, start_date date",
    "airports": "airport_code string, airport_name string, state_code string, utc_offset_minutes int",
    "carriers": "carrier_code string, carrier_name string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed flight records as received, including `record_id` and `received_at`."""
    return read_table(spark, data_dir, "flights")


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored downloads, one row per file."""
    return read_table(spark, data_dir, "flight_archives")


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet files at `path` using the `flights` table schema."""
    return spark.read.schema(TABLE_SCHEMAS["flights"]).parquet(path)
