import pytest

from blocktime.llm.tables import CORPUS_SCHEMAS
from blocktime.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents


def _write_corpus(spark, folder, **tables) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        make_documents(spark, tables.get(name, []), schema).write.parquet(
            table_path(folder, name)
        )
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Edge-case corpus with null, empty and very long texts, null and duplicate IDs, duplicate rows and extra columns."""
    docs = [
        (doc_id, text, "xx" if doc_id == 9 else None, None, None)
        for doc_id, text in EDGE_CASE_DOCS
    ]
    labels = [
        (9, 1, 0),
        (9, 1, 0),
        (11, 0, None),
        (11, 1, None),
        (None, 1, 0),
        (4, None, None),
    ]
    return _write_corpus(
        spark, tmp_path_factory.mktemp("odd-corpus"), documents=docs, labels=labels
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
