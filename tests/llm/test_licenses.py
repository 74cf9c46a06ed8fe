import re

import pytest

from blocktime.llm.license_templates import NOTICES, PHRASES, Template
from blocktime.llm.licenses import MAX_TEMPLATE_CHARS, scan_licenses
from blocktime.llm.queries import document_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, generate_text, read_table_rows

BASE = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# A synthetic license of 40 distinct words.
UNIQUE_WORDS = [f"term{number}" for number in range(40)]


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_phrase_matches(words: list[str]) -> list[tuple[int, str]]:
    phrases = [(phrase.split(), label) for phrase, label in BASE.items()]
    return [
        (pos, label)
        for pos in range(len(words))
        for ngram, label in phrases
        if words[pos : pos + len(ngram)] == ngram
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    expected = []
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        matches = reference_phrase_matches(words := words_of(text))
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    actual = document_licenses(spark, corpus_dir).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert all(
        0.8 <= row.score <= 1 if row.labels else row.score == 0 for row in actual
    )


def test_matches_every_phrase_occurrence(spark):
    texts = [
        "CC-BY cc by\ncc_by",
        "cc",
        "x cc",
        "All, RIGHTS... reserved",
        "all rights reserved",
        "cc by " * 3000,
    ]
    actual = (
        scan_licenses(make_documents(spark, list(enumerate(texts))), PHRASES)
        .orderBy("doc_id")
        .collect()
    )
    matches = [[(span.start, span.label) for span in row.spans] for row in actual]
    assert matches == [reference_phrase_matches(words_of(text)) for text in texts]


def test_detects_every_notice_embedded_in_text(spark):
    docs = [
        (n, f"{generate_text(n, 20)}\n{notice.text}\n{generate_text(n, 9)}")
        for n, notice in enumerate(NOTICES)
    ]
    for row in scan_licenses(make_documents(spark, docs)).collect():
        notice = NOTICES[row.doc_id]
        assert (20, 20 + len(words_of(notice.text)), notice.label, 1.0) in map(
            tuple, row.spans
        )


def test_fuzzy_matching_merges_nearby_alignments_and_verifies_spans(spark):
    terms, filler = UNIQUE_WORDS, ["x"] * 50
    cases = [
        (terms[:15] + ["two", "more"] + terms[15:28] + terms[29:], [(0, 41, 39 / 41)]),
        (terms + terms, [(0, 40, 1.0), (40, 80, 1.0)]),
        (filler + terms[:20] + ["changed"] + terms[21:], [(50, 90, 39 / 40)]),
        (terms[:20] + filler + terms[20:], []),
        (terms[20:] + terms[:20], []),
        (terms[:31], []),
        (terms[:32], [(0, 32, 0.8)]),
    ]
    docs_df = make_documents(
        spark, [(doc_id, " ".join(words)) for doc_id, (words, _) in enumerate(cases)]
    )
    actual = (
        scan_licenses(docs_df, [Template("own", " ".join(terms))])
        .orderBy("doc_id")
        .collect()
    )
    assert [[(s.start, s.end, s.similarity) for s in row.spans] for row in actual] == [
        spans for _, spans in cases
    ]


def test_plan_has_single_file_scan_and_no_python_udfs(spark, sample_dir, capsys):
    document_licenses(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "BroadcastHashJoin" in plan
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", plan)


def test_filters_words_before_building_ngrams(spark, capsys):
    scan_licenses(make_documents(spark, [(1, "cc by")])).explain()
    probe_side_plan = (
        capsys.readouterr()
        .out.partition("BroadcastHashJoin")[2]
        .partition("BroadcastExchange")[0]
    )
    assert "lambdafunction" not in probe_side_plan
    assert "Filter" in probe_side_plan.rpartition("concat(")[2]


@pytest.mark.parametrize("gram_words", [1, 3, 5])
def test_matches_templates_of_any_length_in_edge_case_rows(spark, gram_words):
    # Synthetic templates with zero, one, two and four words.
    templates = [
        Template(text, text, exact=True)
        for text in ("...", "solo", "one two", "one two three four")
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "solo"),
        (4, "solo"),
        (4, "x one"),
        (None, "x one two three four solo"),
    ]
    actual = scan_licenses(make_documents(spark, docs), templates, gram_words).collect()
    spans = [
        (1, 3, "one two", 1.0),
        (1, 5, "one two three four", 1.0),
        (5, 6, "solo", 1.0),
    ]
    expected = [
        (1, 0, []),
        (2, 0, []),
        (3, 0, []),
        *[(4, 1, [(0, 1, "solo", 1.0)])] * 2,
        (4, 2, []),
        (None, 6, spans),
    ]
    assert_same_rows(
        [(row.doc_id, row.n_words, list(map(tuple, row.spans))) for row in actual],
        expected,
    )


def test_texts_are_split_at_ascii_separators_only(spark, capsys):
    texts = [
        f"{char}cc{char}by{char * 2}"
        for char in map(chr, [*range(256), 0x2028, 0x3000, 0x1F600])
    ]
    actual_df = scan_licenses(make_documents(spark, list(enumerate(texts))), PHRASES)
    expected = [
        (n, len(words), reference_phrase_matches(words))
        for n, words in enumerate(map(words_of, texts))
    ]
    assert_same_rows(
        [
            (*row[:2], [(s.start, s.label) for s in row.spans])
            for row in actual_df.collect()
        ],
        expected,
    )
    actual_df.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out


def test_lowercases_only_ascii_letters(spark, capsys):
    # Synthetic templates.
    templates = [Template(text, text, exact=True) for text in ("keep it", "été libre")]
    texts = [
        "KEEP It",
        "É KEEP IT",
        "\N{KELVIN SIGN}EEP IT",
        "KEEP İT",
        "éTé LIBRE",
        "ÉTÉ LIBRE",
    ]
    actual_df = scan_licenses(
        make_documents(spark, list(enumerate(texts))), templates
    ).orderBy("doc_id")
    labels = [[span.label for span in row.spans] for row in actual_df.collect()]
    assert labels == [["keep it"], ["keep it"], [], [], ["été libre"], []]
    actual_df.explain()
    assert "THEN lower(" in capsys.readouterr().out


def test_batches_py4j_calls_for_template_words_with_special_characters(
    spark, monkeypatch
):
    # A synthetic template whose words are surrounded by SQL metacharacters.
    text = " ".join(
        f"'w{n}\\ ${{é😀{n}}} /*’\N{LINE SEPARATOR} --" for n in range(2000)
    )
    docs_df = make_documents(spark, [(1, "w7 é😀7")])
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send_command = client.send_command

    def spy_send_command(command, *args, **kwargs):
        calls.append(command)
        return original_send_command(command, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(client, "send_command", spy_send_command)
        actual_df = scan_licenses(
            docs_df, [Template("odd", text), Template("short", "W7'é😀7", exact=True)]
        )
    assert 0 < sum("é😀" in command for command in calls) < 10
    assert [span.label for span in actual_df.first().spans] == ["short"]


def test_templates_without_words_match_nothing(spark):
    assert_same_rows(
        scan_licenses(
            make_documents(spark, [(1, "cc by ...")]), [Template("dots", "...")]
        ),
        [(1, 2, [])],
    )


def test_rejects_templates_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="characters"):
        scan_licenses(
            make_documents(spark, []), [Template("huge", "x " * MAX_TEMPLATE_CHARS)]
        )
