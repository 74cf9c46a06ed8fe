"""End-to-end pipeline from the raw archives to all three reports and all three serving tables."""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime import files
from blocktime.operators.ranking import with_rank
from blocktime.plans.ingest.archive_csv import ingest_archives
from blocktime.plans.rankings.definitions import (
    ORIGIN_CARRIERS,
    ORIGIN_DESTS,
    ROUTE_CARRIERS,
    DelayRanking,
)
from blocktime.plans.rankings.reports import (
    AIRPORT_REPORT,
    CARRIER_REPORT,
    WEEKDAY_REPORT,
    Report,
)
from blocktime.plans.serving.totals import build_entries, compute_route_carrier_totals
from blocktime.sinks.serving import ServingTable
from blocktime.sources.flight_csv import read_flights_csv
from blocktime.sources.restore import restore_and_read_archives
from blocktime.workspace import fresh_folder, run_concurrently

REPORT_JOBS = {
    "airport_traffic_report": AIRPORT_REPORT,
    "carrier_arrival_delay_report": CARRIER_REPORT,
    "weekday_arrival_delay_report": WEEKDAY_REPORT,
}
SERVING_JOBS = {
    "origin_carrier_serving": ORIGIN_CARRIERS,
    "origin_dest_serving": ORIGIN_DESTS,
    "route_carrier_serving": ROUTE_CARRIERS,
}


def run_all(
    archives: DataFrame, output_dir: str, serving_dir: str | None = None
) -> DataFrame:
    """Ingest the archives, run the six ranking jobs on the resulting CSV, and return the union of their rankings.

    Under `output_dir`, writes `ingest/`, the typed `flights/`, their `totals/` per route and carrier, each job's
    full result in `rankings/`, `reports/` and, unless `serving_dir` is given, `serving/`. The CSV is parsed once
    for all six jobs.

    Each output is published only when complete, and a rerun on the same `output_dir` skips existing outputs.
    The run ID stored in `output_dir` is the batch ID for the serving tables, so a resumed run loads each table
    only once, while a new run always reloads them.
    """
    spark = archives.sparkSession
    if not files.exists(spark, f"{output_dir}/_RUN_ID"):
        files.write_text(spark, f"{output_dir}/_RUN_ID", uuid.uuid4().hex)
    run_id = files.read_text(spark, f"{output_dir}/_RUN_ID")
    if not files.exists(spark, f"{output_dir}/ingest"):
        ingest_archives(archives, f"{output_dir}/ingest")
    flights = _write_and_reload(
        read_flights_csv(spark, f"{output_dir}/ingest/csv"), f"{output_dir}/flights"
    )
    origins = sorted(
        {
            origin
            for definition in SERVING_JOBS.values()
            for origin in definition.origins
        }
    )
    totals = _write_and_reload(
        compute_route_carrier_totals(flights.filter(F.col("origin").isin(origins))),
        f"{output_dir}/totals",
    )

    def run_report_job(job_name: str, report: Report) -> DataFrame:
        ranking = _write_and_reload(
            report.rank(flights), f"{output_dir}/rankings/{job_name}"
        )
        if not files.exists(spark, f"{output_dir}/reports/{job_name}"):
            report.write(ranking, f"{output_dir}/reports/{job_name}")
        return _to_common_schema(job_name, ranking, (), *report.headers)

    def run_serving_job(job_name: str, definition: DelayRanking) -> DataFrame:
        entries = build_entries(
            totals.filter(definition.airport_condition()), definition
        )
        ranked = with_rank(entries, ["avgdelay", definition.entity], definition.within)
        ranking = _write_and_reload(ranked, f"{output_dir}/rankings/{job_name}")
        table = ServingTable(
            spark, serving_dir or f"{output_dir}/serving", definition.table
        )
        table.replace(ranking.drop("rk"), batch=run_id)
        return _to_common_schema(
            job_name, ranking, definition.within, definition.entity, "avgdelay"
        )

    jobs = [partial(run_report_job, *job) for job in REPORT_JOBS.items()]
    jobs += [partial(run_serving_job, *job) for job in SERVING_JOBS.items()]
    return reduce(DataFrame.unionByName, run_concurrently(spark, jobs))


def _write_and_reload(df: DataFrame, output_dir: str) -> DataFrame:
    spark = df.sparkSession
    if not files.exists(spark, output_dir):
        with files.published(spark, output_dir) as staging_dir:
            df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def _to_common_schema(
    job_name: str, ranking: DataFrame, within: tuple[str, ...], entity: str, metric: str
) -> DataFrame:
    group_exprs = [
        name if name in within else f"CAST(NULL AS STRING) AS {name}"
        for name in ("origin", "dest")
    ]
    value_exprs = [f"{entity} AS entity", f"CAST({metric} AS DOUBLE) AS metric", "rk"]
    return ranking.select(
        F.lit(job_name).alias("job"), *map(F.expr, group_exprs + value_exprs)
    )


def archives_to_all_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flight CSV, three reports and three serving tables from raw archives, and return all six rankings."""
    return run_all(
        restore_and_read_archives(spark, data_dir), fresh_folder(spark, "run")
    )
