"""Operators that write files or number rows within tasks return the same results after a task retry.

The shared SparkSession never retries tasks, so the comparison runs in a subprocess with its own session.
"""

import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext

from blocktime.llm import packing, warc
from blocktime.session import start_session
from blocktime.workspace import fresh_folder
from tests.comparing import collect_sorted_rows

FAILURE_MESSAGE = "the first attempt fails on purpose"


def fail_first_attempt(df):
    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError(FAILURE_MESSAGE)

    return df.mapInArrow(yield_then_fail_once, df.schema)


def archived(docs):
    folder = fresh_folder(docs.sparkSession, "warc")
    pages = docs.selectExpr(
        "doc_id AS page_id", "string(doc_id) AS url", "text AS html"
    )
    return warc.read_warc(warc.write_warc(pages, folder, file_bytes=4000), folder)


def packed(docs):
    return packing.explode_pieces(
        packing.pack_documents(docs, sequence_tokens=256, open_windows=4)
    )


def compare_with_retries(checkpoint_dir: str) -> None:
    settings = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    spark = start_session("local[2,2]", settings)
    docs = spark.range(0, 600, 1, 2).selectExpr(
        "id AS doc_id", "repeat('some words ', int(id % 170)) AS text"
    )
    for job in (archived, packed):
        assert (
            collect_sorted_rows(job(fail_first_attempt(docs)))
            == collect_sorted_rows(job(docs))
            != []
        )


def test_task_retries_do_not_change_results(tmp_path):
    command = [sys.executable, "-m", __name__, str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[2],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0 and FAILURE_MESSAGE in result.stderr, result.stderr[
        -2000:
    ]


if __name__ == "__main__":
    compare_with_retries(sys.argv[1])
