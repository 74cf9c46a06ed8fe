"""Handle redelivered records, whether in a newer delivery of the same archive or under a different file name."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.functions.csv_text import cast_flight_columns
from blocktime.operators.skew import join_lookup
from blocktime.schema import FLIGHT_COLUMNS
from blocktime.sinks.versioned import VersionedTable
from blocktime.sources.archives import FILE_ROW, FLIGHT_ROW, unpack
from blocktime.sources.tables import read_archives
from blocktime.sources.zip_archive import USABLE
from blocktime.tuning import repartition_small_scan
from blocktime.workspace import fresh_folder, materialize


def load_latest_deliveries(archives: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the table with the typed flights from each archive's latest usable delivery.

    Returns one row per usable delivery, with counts of records unchanged, added and removed since the previous one.
    """
    unpacked = materialize(unpack(archives))
    deliveries = materialize(_build_delivery_history(archives, unpacked))
    records = unpacked.filter(FLIGHT_ROW).select("file_path", *FLIGHT_COLUMNS)

    latest_records = join_lookup(
        records,
        deliveries.filter("next_path IS NULL").select("file_path"),
        ["file_path"],
    )
    flights = cast_flight_columns(latest_records).withColumn(
        "flight_year", F.year("flightdate")
    )
    VersionedTable(archives.sparkSession, table_path, ["flight_year"]).replace(flights)

    n_shared = F.coalesce("n_shared", F.lit(0))
    return deliveries.join(
        _count_shared_records(records, deliveries), "file_path", "left"
    ).select(
        "file_path",
        "previous_path",
        F.isnull("next_path").alias("is_current"),
        n_shared.alias("n_unchanged"),
        (F.col("kept") - n_shared).alias("n_added"),
        (F.col("previous_kept") - n_shared).alias("n_removed"),
    )


def _build_delivery_history(archives: DataFrame, unpacked: DataFrame) -> DataFrame:
    usable_files = unpacked.filter(f"{FILE_ROW} AND status = '{USABLE}'").select(
        "file_path", "kept"
    )
    window = Window.partitionBy(F.substring_index("file_path", "/", -1)).orderBy(
        "modified_at", "file_path"
    )
    return usable_files.join(
        archives.select("file_path", "modified_at"), "file_path"
    ).select(
        "file_path",
        "kept",
        F.lag("file_path").over(window).alias("previous_path"),
        F.lag("kept", 1, 0).over(window).alias("previous_kept"),
        F.lead("file_path").over(window).alias("next_path"),
    )


def _count_shared_records(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count the records each resend shares with the previous delivery. Archives delivered once are not shuffled."""
    resends = deliveries.filter("previous_path IS NOT NULL").selectExpr(
        "file_path", "file_path AS resend", "true AS now"
    )
    superseded = deliveries.filter("next_path IS NOT NULL").selectExpr(
        "file_path", "next_path AS resend", "false AS now"
    )
    return (
        join_lookup(records, resends.unionByName(superseded), ["file_path"])
        .groupBy("resend", *FLIGHT_COLUMNS)
        .agg(F.expr("least(count_if(now), count_if(NOT now)) AS n_shared"))
        .groupBy(F.col("resend").alias("file_path"))
        .agg(F.sum("n_shared").alias("n_shared"))
    )


def compute_record_overlap(archives: DataFrame) -> DataFrame:
    """Find archives that duplicate flight records from an earlier archive, regardless of file name.

    Returns `n_records`, `n_redelivered` and `main_source`, the archive that first delivered the most duplicates.
    Each record is matched only to its first delivery, which avoids comparing archives pairwise.
    """
    record_key = F.to_json(F.array(*FLIGHT_COLUMNS)).alias("record")
    records = materialize(
        unpack(archives).filter(FLIGHT_ROW).select("file_path", record_key)
    )
    delivery_order = F.struct("modified_at", "file_path")
    first_deliveries = (
        join_lookup(records, archives.select("file_path", "modified_at"), ["file_path"])
        .groupBy("record")
        .agg(F.min(delivery_order).alias("first"), F.max(delivery_order).alias("last"))
        .filter("first != last")
        .selectExpr("record", "first.file_path AS source")
    )
    return (
        join_lookup(records, first_deliveries, ["record"], "left")
        .groupBy("file_path", F.expr("nullif(source, file_path) AS source"))
        .count()
        .groupBy("file_path")
        .agg(
            F.expr("sum(count) AS n_records"),
            F.expr("sum(nvl2(source, count, 0)) AS n_redelivered"),
            F.expr(
                "min_by(source, struct(-count, source)) FILTER (WHERE source IS NOT NULL) AS main_source"
            ),
        )
        .filter("n_redelivered > 0")
    )


def archive_resend_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest delivery of each archive and report what each resend changed."""
    return load_latest_deliveries(
        repartition_small_scan(read_archives(spark, data_dir), "file_path"),
        fresh_folder(spark, "flights"),
    )


def archive_record_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archives that duplicate earlier records under any file name and would cause double counting."""
    return compute_record_overlap(
        repartition_small_scan(read_archives(spark, data_dir), "file_path")
    )
