"""Tests that every query with a plain SQL equivalent matches DuckDB's result for that SQL."""

import pytest

from blocktime.catalog import QUERIES
from blocktime.plain_sql import load_plain_sql
from tests.comparing import assert_matches_sql
from tests.datasets import write_dataset

QUERIES_WITH_PLAIN_SQL = [
    name for name, query in QUERIES.items() if load_plain_sql(query)
]
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", QUERIES_WITH_PLAIN_SQL)
def test_matches_duckdb_on_edge_cases(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), QUERIES[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_PLAIN_SQL)
def test_matches_duckdb_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), QUERIES[name], sample_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_and_row_count_on_empty_tables(spark, tmp_path, capsys, name):
    result = QUERIES[name](spark, write_dataset(tmp_path))
    result.explain()
    plan = capsys.readouterr().out
    assert [operator for operator in NON_SCALABLE_OPERATORS if operator in plan] == []
    assert len(result.collect()) == (5 if name == "ranking_filter_funnel" else 0)
