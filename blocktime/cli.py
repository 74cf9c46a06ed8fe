"""The command line: one subcommand per job. `python -m blocktime --help` lists them."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blocktime import files
from blocktime.catalog import QUERIES
from blocktime.plans.ingest import (
    archive_audit,
    archive_csv,
    compaction,
    csv_tables,
    resends,
)
from blocktime.plans.ingest.resumable import ResumableIngest
from blocktime.plans.quality import repairs, restatement, rules
from blocktime.plans.quality.corrections import CurrentFlights
from blocktime.plans.rankings import adhoc, definitions, end_to_end, published, reports
from blocktime.plans.serving import keyed_load, lookups
from blocktime.plans.serving.refresh import IncrementalRanking
from blocktime.session import start_session
from blocktime.sinks.serving import DEFAULT_ENTRIES, SERVING_SPECS, OnTie, ServingTable
from blocktime.sinks.versioned import VersionedTable
from blocktime.sources.archives import read_archive_tree
from blocktime.sources.flight_csv import read_flights_csv, read_numbered_lines
from blocktime.sources.tables import TABLE_SCHEMAS, read_deliveries, read_table
from blocktime.streaming import departures, downloads, rankings, records, runner
from blocktime.workspace import discarding_steps

# A command does its work and may return rows to print.
Command = Callable[[SparkSession, Namespace], DataFrame | None]
CommandRegistrar = Callable[..., argparse.ArgumentParser]

_ARGUMENT_HELP = {
    "downloads": "folder tree of raw zip archives",
    "ignore": "regular expression for the paths of archives to report as ignored instead of opening them",
    "csv": "folder of headerless flight CSV files",
    "flights": "Parquet files of typed flight records",
    "lists": "folder with the code lists airports.parquet and carriers.parquet",
    "output": "folder to create; must not exist",
    "folder": "folder that the job keeps its tables in; created on first use",
    "serving": "folder of the serving tables",
}
_STREAMS = {
    "airport-traffic": (rankings.AirportTraffic, runner.watch_flights_csv),
    "delay-reports": (rankings.DelayReports, runner.watch_flights_csv),
    "serving-top-ten": (rankings.ServingTopTen, runner.watch_flights),
    "daily-origin-delay": (departures.DailyOriginDelay, runner.watch_flights),
    "delay-bursts": (departures.DelayBursts, runner.watch_flights),
    "dedup": (records.FlightDedup, runner.watch_flights),
    "corrected-carrier-delay": (records.CorrectedCarrierDelay, runner.watch_flights),
    "through-legs": (records.ThroughLegMatching, runner.watch_flights),
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Unpack raw archives to eleven-column CSV, with a manifest and the rejects."""
    archives = _read_archives(spark, args)
    if args.strict:
        archive_audit.check_headers(archives, strict=True)
    archive_csv.ingest_archives(archives, args.output, by_header=args.by_header)


def filter_archives(spark: SparkSession, args: Namespace) -> None:
    """Write one numbered CSV file per usable archive straight into a folder, over those of an earlier run."""
    archive_csv.filter_archives(_read_archives(spark, args), args.folder)


def ingest_new(spark: SparkSession, args: Namespace) -> None:
    """Add the archives that earlier runs have not seen to a table of records."""
    ResumableIngest(spark, args.folder).run(_read_archives(spark, args))


def manifest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Account for every file of the download tree without ingesting it."""
    return archive_csv.write_manifest(_read_archives(spark, args), args.output).orderBy(
        "walk_index"
    )


def members(spark: SparkSession, args: Namespace) -> DataFrame:
    """List what the archives hold."""
    return archive_audit.list_archive_members(_read_archives(spark, args))


def check_headers(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the archives whose column layout has drifted."""
    checked = archive_audit.check_headers(
        _read_archives(spark, args), strict=args.strict
    )
    return checked.filter("mismatches > 0")


def quarantine_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set aside unusable archives and raw records of the wrong width."""
    return archive_audit.quarantine_records(
        _read_archives(spark, args), args.output
    ).drop("fields")


def replace_resent(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a flight table of each archive's newest delivery, and show what the resends changed."""
    deliveries = resends.load_latest_deliveries(
        _read_archives(spark, args), args.folder
    )
    return deliveries.filter("previous_path IS NOT NULL")


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Replace a typed table, partitioned by year, with the content of the CSV files."""
    csv_tables.load_csv(spark, args.csv, args.folder, args.multiline)


def quarantine_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Separate the CSV lines that a typed read would damage from the sound ones."""
    return csv_tables.quarantine_lines(
        read_numbered_lines(spark, args.csv), args.output
    ).drop("line_text")


def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Write typed flights as headerless CSV."""
    csv_tables.export_csv(read_deliveries(spark, args.flights), args.output)


def write_report(report: reports.Report, spark: SparkSession, args: Namespace) -> None:
    reports.run_report(spark, report, args.csv, args.output, args.top, args.multiline)


def publish(
    ranking: definitions.DelayRanking, spark: SparkSession, args: Namespace
) -> None:
    ranking = (
        ranking.for_airports(None)
        if args.all_airports
        else ranking.for_airports(args.origins, args.dests)
    )
    flights = read_flights_csv(spark, args.csv, args.multiline)
    published.publish_ranking(
        flights, ranking, _get_serving_dir(spark, args), args.on_tie, args.top
    )


def run_all(spark: SparkSession, args: Namespace) -> None:
    """From raw archives to all reports and serving tables. Run it again to resume after a stop."""
    end_to_end.run_all(_read_archives(spark, args), args.folder, args.serving)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the CSV files as the view `ontime`, and save the answer as CSV."""
    adhoc.run_sql(
        spark, args.csv, args.statement, args.output, multiline=args.multiline
    )


def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the best entries for one origin or route from a serving table."""
    return _get_serving_table(spark, args).lookup(args.origin, args.dest, args.top)


def export_serving(spark: SparkSession, args: Namespace) -> None:
    """Replace a table in a key-value store with the serving table of that name, through a Spark connector."""
    _get_serving_table(spark, args).export(args.connector, dict(args.option))


def answer_lookups(spark: SparkSession, args: Namespace) -> None:
    """Answer a Parquet table of lookups from the serving tables."""
    asked = spark.read.schema(TABLE_SCHEMAS["ranking_lookups"]).parquet(args.lookups)
    _write_parquet(
        lookups.answer_lookups(asked, _get_serving_dir(spark, args)), args.output
    )


def publish_all(spark: SparkSession, args: Namespace) -> None:
    """Publish the three serving tables for all airports from typed flights."""
    load = keyed_load.upsert_rankings if args.upsert else lookups.publish_all_airports
    load(read_deliveries(spark, args.flights), _get_serving_dir(spark, args))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Add one delivery to the carriers-per-origin serving table. A delivery counts once, by its path."""
    table = IncrementalRanking(spark, _get_serving_dir(spark, args))
    table.apply(
        read_deliveries(spark, args.flights), files.qualify_path(spark, args.flights)
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery into the current flight table."""
    CurrentFlights(spark, args.folder).merge(read_deliveries(spark, args.flights))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the small files of a flight table as few large ones, ordered by origin and date."""
    compaction.compact(spark, args.table, file_rows=args.file_rows)


def restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the monthly carrier delays, and restate those that late records have changed."""
    return restatement.restate(read_deliveries(spark, args.flights), args.folder)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Split typed flights into clean and quarantined records."""
    rules.validate(read_deliveries(spark, args.flights), args.output)


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write typed flights with misspelt codes and misdated delays mended, and show the records that changed."""
    airports = read_table(spark, args.lists, "airports")
    carriers = read_table(spark, args.lists, "carriers")
    return repairs.write_repaired(
        read_deliveries(spark, args.flights), airports, carriers, args.output
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the files that arrive in a folder, resuming where it stopped, and show its result."""
    if args.job == "archives":
        job = downloads.ArchiveIngest(
            spark, args.folder, args.watched, args.max_files, args.ignore
        )
        return job.run(job.watch(), args.every)
    job_type, watch = _STREAMS[args.job]
    return job_type(spark, args.folder).run(
        watch(spark, args.watched, args.max_files), args.every
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query on a data folder, and print or save its result."""
    result = QUERIES[args.name](spark, args.data_dir)
    return _write_parquet(result, args.output) if args.output else result


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print the current rows of a table that one of the jobs keeps."""
    return VersionedTable(spark, args.table).read()


def _read_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_archive_tree(spark, args.downloads, args.ignore)


def _write_parquet(rows: DataFrame, folder: str) -> None:
    with files.published(rows.sparkSession, folder) as draft:
        rows.write.parquet(draft)


def _get_serving_dir(spark: SparkSession, args: Namespace) -> str:
    return args.serving or f"{spark.conf.get('spark.sql.warehouse.dir')}/serving"


def _get_serving_table(spark: SparkSession, args: Namespace) -> ServingTable:
    return ServingTable(spark, _get_serving_dir(spark, args), SERVING_SPECS[args.table])


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blocktime", description="Airline on-time analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit or the Spark defaults",
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *positionals: str, name: str = "", summary: str = ""
    ) -> argparse.ArgumentParser:
        summary = summary or inspect.getdoc(command)
        added = commands.add_parser(
            name or command.__name__.replace("_", "-"),
            help=summary,
            description=summary,
        )
        added.set_defaults(command=command)
        for positional in positionals:
            added.add_argument(positional, help=_ARGUMENT_HELP.get(positional))
        if "downloads" in positionals:
            added.add_argument("--ignore", help=_ARGUMENT_HELP["ignore"])
        return added

    _add_ingest_commands(add)
    _add_ranking_commands(add)
    _add_serving_commands(add)
    _add_table_commands(add)
    return parser


def _add_ingest_commands(add: CommandRegistrar) -> None:
    on_drift = add(ingest, "downloads", "output").add_mutually_exclusive_group()
    on_drift.add_argument(
        "--by-header",
        action="store_true",
        help="find the columns by name, not by position",
    )
    for command in (on_drift, add(check_headers, "downloads")):
        command.add_argument(
            "--strict",
            action="store_true",
            help="fail if any header differs from the layout",
        )
    add(filter_archives, "downloads", "folder")
    add(ingest_new, "downloads", "folder")
    add(manifest, "downloads", "output")
    add(members, "downloads")
    add(quarantine_archives, "downloads", "output")
    add(replace_resent, "downloads", "folder")
    _add_multiline_option(add(load_csv, "csv", "folder"))
    add(quarantine_csv, "csv", "output")
    add(export_csv, "flights", "output")


def _add_ranking_commands(add: CommandRegistrar) -> None:
    for name, report, summary in (
        (
            "airport-traffic",
            reports.AIRPORT_REPORT,
            "Report airports by flights in and out.",
        ),
        (
            "carrier-delay",
            reports.CARRIER_REPORT,
            "Report carriers by mean arrival delay.",
        ),
        (
            "weekday-delay",
            reports.WEEKDAY_REPORT,
            "Report the days of the week by mean arrival delay.",
        ),
    ):
        command = _add_multiline_option(
            add(
                partial(write_report, report),
                "csv",
                "output",
                name=name,
                summary=summary,
            )
        )
        command.add_argument("--top", type=int, help="keep only this many places")
    for name, ranking, summary in (
        (
            "origin-carriers",
            definitions.ORIGIN_CARRIERS,
            "Publish carriers per origin by mean departure delay.",
        ),
        (
            "origin-dests",
            definitions.ORIGIN_DESTS,
            "Publish destinations per origin by mean departure delay.",
        ),
        (
            "route-carriers",
            definitions.ROUTE_CARRIERS,
            "Publish carriers per route by mean arrival delay.",
        ),
    ):
        command = _add_serving_option(
            _add_multiline_option(
                add(partial(publish, ranking), "csv", name=name, summary=summary)
            )
        )
        command.add_argument(
            "--origins", nargs="+", default=ranking.origins, help="default: %(default)s"
        )
        command.add_argument(
            "--dests", nargs="+", default=ranking.dests, help="default: %(default)s"
        )
        command.add_argument(
            "--all-airports", action="store_true", help="ignore both airport lists"
        )
        command.add_argument(
            "--top", type=int, help="keep only this many places per origin or route"
        )
        command.add_argument(
            "--on-tie",
            type=OnTie,
            choices=list(OnTie),
            default=OnTie.KEEP,
            help="for equal means",
        )
    add(run_all, "downloads", "folder").add_argument(
        "--serving", help="default: serving/ in the job's folder"
    )
    _add_multiline_option(add(sql, "csv", "statement", "output"))


def _add_serving_commands(add: CommandRegistrar) -> None:
    command = _add_serving_option(add(lookup))
    command.add_argument("table", choices=SERVING_SPECS)
    command.add_argument("origin")
    command.add_argument("dest", nargs="?", help="for the table of routes")
    command.add_argument(
        "--top",
        type=int,
        default=DEFAULT_ENTRIES,
        help="entries to read (default: %(default)s)",
    )
    command = _add_key_value_option(
        _add_serving_option(add(export_serving)),
        "--option",
        "an option of the connector",
    )
    command.add_argument("table", choices=SERVING_SPECS)
    command.add_argument("connector", help="name of the store's Spark data source")
    _add_serving_option(add(answer_lookups, "lookups", "output"))
    command = _add_serving_option(add(publish_all, "flights"))
    command.add_argument(
        "--upsert",
        action="store_true",
        help="load by primary key instead of replacing the tables",
    )
    _add_serving_option(add(refresh, "flights"))


def _add_table_commands(add: CommandRegistrar) -> None:
    add(merge, "flights", "folder")
    command = add(compact, "table")
    command.add_argument(
        "--file-rows",
        type=int,
        default=compaction.FILE_ROWS,
        help="default: %(default)s",
    )
    add(restate, "flights", "folder")
    add(validate, "flights", "output")
    add(repair, "flights", "lists", "output")
    command = add(stream)
    command.add_argument("job", choices=["archives", *_STREAMS])
    command.add_argument("watched", help="folder in which the files arrive")
    command.add_argument("folder", help=_ARGUMENT_HELP["folder"])
    command.add_argument(
        "--every", help="keep running and look this often, e.g. '1 minute'"
    )
    command.add_argument("--max-files", type=int, help="files per batch")
    command.add_argument("--ignore", help=_ARGUMENT_HELP["ignore"])
    command = add(query)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("data_dir", help="folder of the Parquet tables")
    command.add_argument(
        "--output", help="save the result as Parquet in this new folder"
    )
    add(show, "table")


def _add_multiline_option(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    command.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
    return command


def _add_serving_option(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    command.add_argument(
        "--serving",
        help=f"{_ARGUMENT_HELP['serving']}; default: serving/ in Spark's warehouse",
    )
    return command


def _add_key_value_option(
    command: argparse.ArgumentParser, flag: str, meaning: str
) -> argparse.ArgumentParser:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    summary = f"{meaning}; repeatable"
    command.add_argument(
        flag, type=pair, action="append", default=[], metavar="NAME=VALUE", help=summary
    )
    return command


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("blocktime").setLevel(logging.INFO)
    spark = start_session(args.master, dict(args.conf))
    with discarding_steps(spark):
        rows = args.command(spark, args)
        if rows is not None:
            rows.show(args.rows, truncate=False)
