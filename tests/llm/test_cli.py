import pyarrow.parquet as pq
import pytest

from blocktime.llm.cli import main
from blocktime.sources.tables import table_path


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("blocktime.llm.cli.start_session", lambda master: spark)

    def run_command(command: str, input_path: str, *options: str) -> str:
        main([command, input_path, output_path := str(tmp_path / command), *options])
        return output_path

    return run_command


@pytest.mark.parametrize(
    "command, table, options, column",
    [
        ("identify-languages", "documents", [], "spans"),
        (
            "judge-quality",
            "documents",
            ["--labels", "{labels}", "--stratum", "source"],
            "kept",
        ),
        ("dedup-texts", "documents", ["--max-distance", "3"], "text"),
        ("group-embeddings", "embeddings", ["--min-cosine", "0.9"], "component_id"),
        ("scan-licenses", "documents", [], "spans"),
        ("redact-secrets", "documents", [], "text"),
        ("pack", "documents", ["--sequence-tokens", "64"], "ids"),
        ("format-chats", "conversations", ["--finished-turns"], "loss_spans"),
    ],
)
def test_commands_write_expected_columns(
    run, empty_corpus, command, table, options, column
):
    options = [
        option.format(labels=table_path(empty_corpus, "labels")) for option in options
    ]
    assert (
        column
        in pq.read_table(
            run(command, table_path(empty_corpus, table), *options)
        ).column_names
    )
    with pytest.raises(FileExistsError):
        run(command, table_path(empty_corpus, table), *options)


def test_warc_and_tokenizer_commands_round_trip(run, sample_dir, odd_corpus):
    archive_path = run("write-warc", table_path(sample_dir, "pages"))
    assert pq.read_table(run("read-warc", archive_path, "--where", "page_id = 3"))[
        "page_id"
    ].to_pylist() == [3]
    decoded = pq.read_table(
        run("decode", run("encode", table_path(odd_corpus, "documents")))
    )
    assert {"doc_id": 5, "decoded": "two</w> words</w>"} in decoded.to_pylist()
