"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are materialized as Parquet in the cluster's shared
directory, so executor loss never recomputes an earlier stage. The first stage drops null, empty and letterless texts,
and the third drops duplicate rows. Extra columns are passed through until the documents are packed.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime import files
from blocktime.llm import language, packing, quality, secret_scan, simhash
from blocktime.llm.tables import read_corpus_table, read_partitioned_documents
from blocktime.session import start_session
from blocktime.workspace import drop_materialized, discarding_steps, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the documents' own labels, and drop texts it cannot classify confidently."""
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, which are calibrated per language on the labelled documents."""
    return quality.filter_by_quality(
        docs, quality.calibrate(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster."""
    return simhash.deduplicate_by_simhash(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. No documents are dropped."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences, and return the token IDs and position of each piece."""
    return packing.explode_pieces(packing.pack_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, dropping each output once the next is materialized."""
    docs = read_partitioned_documents(spark, sf_dir)
    previous_tables = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(*previous_tables)
        previous_tables = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder to create; must not exist")
    args, spark = parser.parse_args(), start_session()
    with discarding_steps(spark), files.published(spark, args.output) as staging_path:
        run(spark, args.data_dir).write.parquet(staging_path)


if __name__ == "__main__":
    main()
