import corpus_pipeline
from blocktime.llm.tables import read_corpus_table
from blocktime.sources.tables import table_path
from blocktime.workspace import materialize
from tests.llm.corpus import read_table_rows
from tests.llm.test_packing import assert_packed
from tests.llm.test_quality import reference_counts
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_simhash import reference_fingerprint, reference_groups


def collect_stage_outputs(spark, docs_df, data_dir: str) -> list[list]:
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        stage_outputs.append((docs_df := result_df).collect())
    return stage_outputs


def test_each_stage_produces_expected_output(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    identified, high_quality, deduped, redacted = collect_stage_outputs(
        spark, docs_df, sample_dir
    )
    assert len(identified) >= 0.99 * docs_df.count()

    labelled_good_ids = {
        doc_id
        for doc_id, label in read_table_rows(sample_dir, "labels", "doc_id", "quality")
        if label
    }
    clean_ids = {
        row.doc_id
        for row in identified
        if row.doc_id in labelled_good_ids and not reference_counts(row.text)[-1]
    }
    retained_ids = [row.doc_id for row in high_quality]
    assert len(clean_ids - set(retained_ids)) <= 0.02 * len(clean_ids) and not any(
        reference_counts(row.text)[-1] for row in high_quality
    )

    component_ids = reference_groups(
        retained_ids, [reference_fingerprint(row.text) for row in high_quality], 4
    )
    assert sorted(row.doc_id for row in deduped) == sorted(set(component_ids)) and len(
        deduped
    ) < len(high_quality)

    assert any(reference_spans(row.text) for row in deduped) and not any(
        reference_spans(row.text) for row in redacted
    )
    assert {row for row in deduped if not reference_spans(row.text)} < set(
        redacted
    ) and len(redacted) == len(deduped)
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert_packed(
        corpus_pipeline.run(spark, sample_dir).collect(),
        [(row.doc_id, row.text) for row in redacted],
    )


def test_handles_edge_case_rows_and_extra_columns(spark, odd_corpus):
    stage_outputs = collect_stage_outputs(
        spark, spark.read.parquet(table_path(odd_corpus, "documents")), odd_corpus
    )
    assert [len(rows) for rows in stage_outputs] == [12, 6, 4, 4]
    assert sorted(row.doc_id or 0 for row in stage_outputs[-1]) == [0, 9, 11, 11]


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
