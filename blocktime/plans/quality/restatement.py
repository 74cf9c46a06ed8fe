"""Late-arriving records: delivery lag and restatement of previously published monthly carrier delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.conditions import COMPLETED, all_not_null
from blocktime.functions.dates import month_start, utc_date
from blocktime.operators.quantiles import exact_percentiles
from blocktime.sinks.versioned import VersionedTable
from blocktime.sources.tables import read_flights
from blocktime.workspace import fresh_folder, materialize

_KEY = ["month_start", "uniquecarrier"]


def restate(flights: DataFrame, output_dir: str, closing_day: int = 8) -> DataFrame:
    """Store the metrics as of each monthly close in `published/`, and upsert restated metrics into `current/`.

    A month closes at 00:00 UTC on `closing_day` of the following month. Returns the metrics for each month and
    carrier with late-arriving records.
    """
    spark = flights.sparkSession
    close_date = F.date_add(F.last_day("flightdate"), closing_day)
    monthly_metrics = materialize(
        flights.filter(COMPLETED)
        .filter(all_not_null("flightdate", "uniquecarrier", "arrdelay"))
        .withColumn("late", utc_date("received_at") >= close_date)
        .groupBy(month_start(), "uniquecarrier")
        .agg(
            F.expr("count_if(NOT late) AS n_published"),
            F.expr("avg(arrdelay) FILTER (WHERE NOT late) AS published_avgdelay"),
            F.expr("count_if(late) AS n_late"),
            F.expr("avg(arrdelay) AS restated_avgdelay"),
        )
    )
    at_close = monthly_metrics.filter("n_published > 0").selectExpr(
        *_KEY, "n_published AS n_flights", "published_avgdelay AS avgdelay"
    )
    VersionedTable(spark, f"{output_dir}/published").upsert(at_close, _KEY)

    restated = monthly_metrics.filter("n_late > 0")
    current = VersionedTable(spark, f"{output_dir}/current")
    newly_closed = at_close.join(current.read(at_close.schema), _KEY, "left_anti").join(
        restated, _KEY, "left_anti"
    )
    updates = restated.selectExpr(
        *_KEY, "n_published + n_late AS n_flights", "restated_avgdelay AS avgdelay"
    )
    current.upsert(updates.unionByName(newly_closed), _KEY)
    return restated


def compute_delivery_lags(flights: DataFrame) -> DataFrame:
    """Compute the p50, p95, p99 and maximum lag in days from flight date to receipt, per month and carrier."""
    lags = flights.filter(all_not_null("flightdate", "uniquecarrier")).select(
        month_start(),
        "uniquecarrier",
        F.datediff(utc_date("received_at"), "flightdate").alias("days"),
    )
    return exact_percentiles(
        lags,
        _KEY,
        "days",
        {"p50_days": 50, "p95_days": 95, "p99_days": 99, "max_days": 100},
    )


def late_records_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published and restated values of monthly carrier delays affected by late-arriving records."""
    return restate(read_flights(spark, data_dir), fresh_folder(spark, "monthly"))


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each carrier's delivery lag, which indicates how soon a month can be closed."""
    return compute_delivery_lags(read_flights(spark, data_dir))
