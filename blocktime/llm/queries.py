"""Queries that run each operator with its default settings on a full table from a data directory.

Results are flat reports. Text, token id and file outputs are summarised as counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.llm import (
    bpe,
    cross_polytope,
    language,
    licenses,
    packing,
    quality,
    secret_scan,
    simhash,
    warc,
)
from blocktime.llm.license_templates import PHRASES
from blocktime.llm.tables import read_corpus_table, read_partitioned_documents
from blocktime.llm.tokens import ID_TYPE
from blocktime.workspace import fresh_folder


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches within its label (cosine similarity >= 0.93), its cluster and whether it is kept."""
    return cross_polytope.cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and report the position of each piece."""
    return packing.explode_pieces(
        packing.pack_documents(read_partitioned_documents(spark, data_dir))
    ).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training to measure accuracy."""
    docs = read_partitioned_documents(spark, data_dir)
    is_held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out))
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the license matches in each document.

    Reports the positions and labels of the three base phrases, all matched labels and the highest similarity.
    """

    def format_labels(spans_column: str) -> Column:
        return F.array_join(
            F.array_sort(F.array_distinct(F.col(f"{spans_column}.label"))), ","
        )

    base_spans = F.filter(
        "spans", lambda span: span.label.isin([phrase.label for phrase in PHRASES])
    )
    scan_results = licenses.scan_licenses(read_partitioned_documents(spark, data_dir))
    return scan_results.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back through the index and report each page's record metadata."""
    warc_dir = fresh_folder(spark, "warc")
    index = warc.write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(index, warc_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_documents(
        read_partitioned_documents(spark, data_dir), with_decoded=True
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the quality rules per language on the labels, and report each document's counts and rule results."""
    docs = read_partitioned_documents(spark, data_dir)
    quality_results = quality.evaluate_quality(
        docs, quality.calibrate(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_results.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and its near-duplicate cluster (Hamming distance <= 4)."""
    clusters = simhash.cluster_by_simhash(read_partitioned_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's regex match counts, a digest of those matches, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )
