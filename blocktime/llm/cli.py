"""The command line for the corpus operators. `python -m blocktime.llm --help` lists the commands.

A command reads Parquet, or for `read-warc` an archive folder, and writes its result to a folder that must not exist.
"""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blocktime import files
from blocktime.llm import (
    bpe,
    chat,
    cross_polytope,
    language,
    licenses,
    packing,
    quality,
    secret_scan,
    simhash,
    warc,
)
from blocktime.session import start_session
from blocktime.workspace import discarding_steps


def identify_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label the language spans of documents, learning from labelled rows of text and lang."""
    model = language.fit_language_model(spark.read.parquet(args.labelled or args.input))
    return language.identify_languages(spark.read.parquet(args.input), model)


def judge_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Judge documents by rules that are calibrated on rows of doc_id and quality."""
    docs = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels)
    return quality.evaluate_quality(
        docs, quality.calibrate(docs, labels, args.stratum, args.max_false_rejection)
    )


def dedup_texts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each SimHash group."""
    return simhash.deduplicate_by_simhash(
        spark.read.parquet(args.input), max_distance=args.max_distance
    )


def group_embeddings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Group near-duplicate vectors."""
    return cross_polytope.cluster_embeddings(
        spark.read.parquet(args.input), args.min_cosine
    )


def scan_licenses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the licence notices in documents."""
    return licenses.scan_licenses(spark.read.parquet(args.input))


def redact_secrets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the secrets in documents by a placeholder."""
    return secret_scan.redact_secrets(
        spark.read.parquet(args.input), secret_scan.SecretScanner(args.tokenizer)
    )


def encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn documents into BPE ids."""
    return bpe.encode_documents(spark.read.parquet(args.input), args.tokenizer)


def decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn BPE ids back into text."""
    return bpe.decode_documents(spark.read.parquet(args.input), args.tokenizer)


def pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pack documents into padded training sequences."""
    return packing.pack_documents(
        spark.read.parquet(args.input),
        args.tokenizer,
        args.sequence_tokens,
        args.end_id,
    )


def format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Render an event log, or a table of finished turns, as training text with a loss mask."""
    rows = spark.read.parquet(args.input)
    return chat.format_conversations(
        chat.turns_to_events(rows) if args.finished_turns else rows
    )


def write_warc(spark: SparkSession, args: Namespace) -> None:
    """Archive pages as indexed WARC files."""
    warc.write_warc(spark.read.parquet(args.input), args.output)


def read_warc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the records that a condition on the index selects."""
    return warc.read_warc(
        warc.read_index(spark, args.input).filter(args.where), args.input
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m blocktime.llm", description="Prepare text corpora on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit or the Spark defaults",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, **defaults) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        added.set_defaults(command=command)
        added.add_argument("input")
        added.add_argument("output", help="folder to create; must not exist")
        for name, default in defaults.items():
            flag = f"--{name.replace('_', '-')}"
            added.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        return added

    add(identify_languages).add_argument(
        "--labelled", help="rows to learn from; default: the input"
    )
    judge = add(
        judge_quality, stratum="lang", max_false_rejection=quality.MAX_FALSE_REJECTION
    )
    judge.add_argument("--labels", required=True)
    add(dedup_texts, max_distance=simhash.MAX_DISTANCE)
    add(group_embeddings, min_cosine=cross_polytope.MIN_COSINE)
    add(scan_licenses)
    packer = add(
        pack, sequence_tokens=packing.SEQUENCE_TOKENS, end_id=packing.END_OF_DOCUMENT
    )
    for command in (packer, add(encode), add(decode), add(redact_secrets)):
        command.add_argument(
            "--tokenizer",
            help="vocabulary file; default: the command's usual one in $TOKENIZER_DIR",
        )
    add(format_chats).add_argument(
        "--finished-turns",
        action="store_true",
        help="the input holds turns, not events",
    )
    add(write_warc)
    add(read_warc, where="true")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = start_session(args.master)
    files.require_absent(spark, args.output)
    with discarding_steps(spark):
        if (rows := args.command(spark, args)) is not None:
            with files.published(spark, args.output) as draft:
                rows.write.parquet(draft)
