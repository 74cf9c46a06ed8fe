"""Tests for large-corpus joins, where lookup tables are too big to broadcast and repeated keys cause skew."""

import pytest

from blocktime.llm import cross_polytope, quality, screening, simhash, warc
from blocktime.operators import skew
from blocktime.tuning import session_settings
from blocktime.workspace import fresh_folder, materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents
from tests.llm.test_cross_polytope import SCHEMA
from tests.llm.test_quality import DOCS, LABELS, make_text_with_symbols
from tests.llm.test_warc import EDGE_CASE_PAGES, PAGE_SCHEMA


def distinct_texts(spark):
    return simhash.deduplicate_by_simhash(make_documents(spark, EDGE_CASE_DOCS))


def good_texts(spark):
    docs_df = make_documents(
        spark,
        [(n, make_text_with_symbols(n, 400 * (n % 10 == 0)), "en") for n in range(200)],
        DOCS,
    )
    labels_df = spark.createDataFrame(
        [(n, int(n % 10 > 0)) for n in range(180)], LABELS
    )
    return quality.filter_by_quality(docs_df, quality.calibrate(docs_df, labels_df))


def vector_groups(spark):
    rows = [(n, [1.0, n % 4 / 10, n % 3 * 5.0], 1) for n in range(40)]
    return cross_polytope.cluster_embeddings(make_documents(spark, rows, SCHEMA))


def archived_pages(spark):
    warc_dir = fresh_folder(spark, "warc")
    return warc.read_warc(
        warc.write_warc(make_documents(spark, EDGE_CASE_PAGES, PAGE_SCHEMA), warc_dir),
        warc_dir,
    )


@pytest.mark.parametrize(
    "job", [distinct_texts, good_texts, vector_groups, archived_pages]
)
def test_salted_joins_preserve_results(spark, monkeypatch, job):
    expected = collect_sorted_rows(job(spark))
    original_hot_key_condition = skew.hot_key_condition
    conditions = []

    def treat_repeated_keys_as_hot(df, keys, _):
        conditions.append(original_hot_key_condition(df, keys, 2))
        return conditions[-1]

    monkeypatch.setattr(skew, "hot_key_condition", treat_repeated_keys_as_hot)
    for module in (skew, simhash, quality, screening):
        monkeypatch.setattr(
            module, "materialize_sized", lambda df: (materialize(df), 2**40)
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(job(spark)) == expected
    assert any(condition is not None for condition in conditions)


def test_texts_are_shuffled_once_with_many_near_duplicates(spark, monkeypatch):
    expected = collect_sorted_rows(distinct_texts(spark))
    original_salted_join = skew.salted_join
    shuffled_columns = []

    def spy_salted_join(fact_df, *args):
        shuffled_columns.append(fact_df.columns)
        return original_salted_join(fact_df, *args)

    monkeypatch.setattr(skew, "salted_join", spy_salted_join)
    monkeypatch.setattr(
        simhash, "materialize_sized", lambda df: (materialize(df), 2**40)
    )
    assert collect_sorted_rows(distinct_texts(spark)) == expected
    assert sum("row" in columns for columns in shuffled_columns) == 1
