"""CSV writers for human-readable reports and ranking job inputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime import files

# Escape quotes by doubling them and preserve whitespace, so that codes round-trip unchanged.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame of any size as CSV with a header. `output_dir` must not already exist."""
    with files.published(df.sparkSession, output_dir) as staging_dir:
        df.write.options(**CSV_WRITE_OPTIONS).csv(staging_dir, header=True)


def write_report(
    ranking: DataFrame, output_dir: str, headers: Mapping[str, str]
) -> None:
    """Write a ranking as a single CSV file sorted by `rk`. `output_dir` must not already exist.

    `headers` maps the output columns to their header names. A ranking has one row per code, so it fits in one file.
    Materialize the ranking first: any remaining computation runs in the single write task.
    """
    write_csv(_format_report(ranking, headers), output_dir)


def replace_report(ranking: DataFrame, path: str, headers: Mapping[str, str]) -> None:
    """Like `write_report`, but atomically replace the file at `path` so that readers can poll it safely."""
    with files.swapped_in(ranking.sparkSession, path) as staging_dir:
        _format_report(ranking, headers).write.options(**CSV_WRITE_OPTIONS).csv(
            staging_dir, header=True
        )


def _format_report(ranking: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    sorted_ranking = ranking.coalesce(1).sortWithinPartitions("rk")
    return sorted_ranking.select(
        *(F.col(name).alias(header) for name, header in headers.items())
    )
