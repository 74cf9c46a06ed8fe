"""Read the corpus tables in a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from blocktime import files
from blocktime.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, ignoring columns that are not in its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_partitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is a single file too small to have one row group per core.

    Spark plans several tasks for such a file, but each row group is read by only one of them. Rows are sorted within
    partitions so that a retried task sees them in the same order. A directory of files is never shuffled.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    file_size = files.get_single_file_size(spark, table_path(data_dir, "documents"))
    if file_size is None or file_size >= parallelism * _ROW_GROUP_BYTES:
        return docs
    return docs.repartition(parallelism, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
