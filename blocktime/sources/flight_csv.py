"""Read directories of headerless, eleven-column flight CSV files.

Files are read as text so that batch loads, streams and the quarantine share one parser. Lines end in LF or CRLF. By
default each line is one record, which keeps files splittable across tasks. A writer that emits line breaks inside
quoted fields adds a marker file to its directory, and only the files listed in the marker are read as multiline CSV.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime import files
from blocktime.functions.csv_text import parse_flight_lines, cast_flight_columns
from blocktime.operators.skew import join_lookup
from blocktime.schema import FLIGHT_COLUMNS
from blocktime.tuning import limit_listing_parallelism

VIEW_NAME = "ontime"
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# The marker lists the multiline files. If the names are unknown or exceed the limit, it is empty and covers all files.
MULTILINE_MARKER = "_MULTILINE"
_MAX_NAMES_IN_MARKER = 1000

_LINE_TEXT_EXPR = (
    r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
)
_LINE_WITH_POSITION_EXPRS = (
    "_metadata.file_path AS file_path",
    "_metadata.file_block_start AS block",
    "_metadata.file_name AS file_name",
    "monotonically_increasing_id() AS place",
    "value",
)


def read_flights_csv(
    spark: SparkSession, folder: str, multiline: bool = False
) -> DataFrame:
    """Read all files under `folder` as typed flight records.

    Blank lines are skipped, extra fields are ignored, and missing or unparsable fields become null.
    Set `multiline` to read every file as multiline CSV, for external writers that do not create markers.
    """
    single_line_df, multiline_df = _scan(spark, folder, multiline)
    records = (
        single_line_df
        if multiline_df is None
        else single_line_df.unionByName(
            _merge_multiline_records(multiline_df).select("value")
        )
    )
    return parse_flights(records)


def parse_flights(records: DataFrame) -> DataFrame:
    """Parse the `value` column of a batch or streaming text source into typed flight records."""
    parsed_df = parse_flight_lines(records.selectExpr(_LINE_TEXT_EXPR), "line_text")
    return cast_flight_columns(parsed_df.select(*FLIGHT_COLUMNS))


def register_view(flights: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Register `flights` as the temporary view `name` and return the view."""
    flights.createOrReplaceTempView(name)
    return flights.sparkSession.table(name)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line under `folder` as `file_name`, `line_no` (1-based) and `line_text`.

    A multiline record counts as one line. Large files are still split into blocks and read in parallel:
    a first pass counts the lines in each block to compute the line number offsets for the second pass.
    """
    single_line_df, multiline_df = _scan(spark, folder)
    lines = single_line_df.selectExpr(*_LINE_WITH_POSITION_EXPRS)
    cumulative_window = Window.partitionBy("file_path").orderBy("block")
    block_offsets = (
        lines.groupBy("file_path", "block")
        .agg(F.count("*").alias("n_lines"), F.max("place").alias("last_place"))
        .select(
            "file_path",
            "block",
            (F.sum("n_lines").over(cumulative_window) - F.col("last_place")).alias(
                "shift"
            ),
        )
    )
    numbered_df = join_lookup(lines, block_offsets, ["file_path", "block"])
    numbered_df = numbered_df.selectExpr(
        "file_name", "place + shift AS line_no", "value"
    )
    if multiline_df is not None:
        numbered_df = numbered_df.unionByName(_merge_multiline_records(multiline_df))
    return numbered_df.selectExpr(
        "url_decode(replace(file_name, '+', '%2B')) AS file_name",
        "line_no",
        _LINE_TEXT_EXPR,
    )


def mark_multiline(
    spark: SparkSession, folder: str, file_names: DataFrame | None = None
) -> None:
    """Write a marker flagging `file_names` (default: all files in `folder`) as containing quoted line breaks."""
    names = (
        []
        if file_names is None
        else [name for (name,) in file_names.take(_MAX_NAMES_IN_MARKER + 1)]
    )
    if names or file_names is None:
        marker_text = "\n".join(names) if len(names) <= _MAX_NAMES_IN_MARKER else ""
        files.write_text(
            spark, files.new_temp_path(f"{folder}/{MULTILINE_MARKER}."), marker_text
        )


def read_multiline_markers(spark: SparkSession, path: str) -> list[str]:
    """Read the markers in a directory and its immediate subdirectories, or in a single file's parent directory."""
    is_file = files.exists(spark, path) and files.is_file(spark, path)
    folders = (
        [posixpath.dirname(files.qualify_path(spark, path))]
        if is_file
        else [path, f"{path}/*"]
    )
    marker_paths = (
        marker_path
        for folder in folders
        for marker_path in files.glob(spark, f"{folder}/{MULTILINE_MARKER}.*")
    )
    return [files.read_text(spark, marker_path) for marker_path in marker_paths]


def _scan(
    spark: SparkSession, folder: str, multiline: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Return the lines of the single-line files and of the multiline files (or None). No file is scanned for both."""
    limit_listing_parallelism(spark)
    lines = spark.read.options(**TEXT_OPTIONS).text(folder)
    markers = [""] if multiline else read_multiline_markers(spark, folder)
    if not markers:
        return lines, None
    is_multiline = (
        F.col("_metadata.file_name").isin("\n".join(markers).split("\n"))
        if all(markers)
        else F.lit(True)
    )
    return lines.filter(~is_multiline), lines.filter(is_multiline)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge physical lines into CSV records.

    A line starts a new record if an even number of quotes precedes it. Each file is sorted by a single task.
    """
    file_window = Window.partitionBy("file_path").orderBy("block", "place")
    quote_count = F.expr("""octet_length(value) - octet_length(replace(value, '"'))""")
    return (
        lines.selectExpr(*_LINE_WITH_POSITION_EXPRS)
        .withColumn(
            "starts", (F.sum(quote_count).over(file_window) - quote_count) % 2 == 0
        )
        .withColumn("line_no", F.count_if("starts").over(file_window))
        .groupBy("file_path", "file_name", "line_no")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(block, place, value))).value, '\n') AS value"
            )
        )
        .drop("file_path")
    )
