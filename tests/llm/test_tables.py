from pyspark.sql import functions as F

from blocktime.llm.tables import read_corpus_table, read_partitioned_documents
from blocktime.tuning import session_settings


def test_single_row_group_is_repartitioned_across_cores_regardless_of_split_count(
    spark, sample_dir
):
    with session_settings(spark, {"spark.sql.files.openCostInBytes": 1}):
        partition_sizes = [
            n
            for _, n in read_partitioned_documents(spark, sample_dir)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism
    assert (
        sum(partition_sizes)
        == read_corpus_table(spark, sample_dir, "documents").count()
    )


def test_multi_file_table_is_not_repartitioned(spark, odd_corpus):
    assert read_partitioned_documents(spark, odd_corpus).sameSemantics(
        read_corpus_table(spark, odd_corpus, "documents")
    )
