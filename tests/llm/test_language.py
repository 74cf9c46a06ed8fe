import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from blocktime.llm import language
from blocktime.llm.queries import document_languages
from blocktime.llm.tables import read_corpus_table
from blocktime.llm.viterbi import best_paths
from blocktime.sources.tables import table_path
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    generate_text,
    read_table_rows,
)

# Three synthetic languages, two of which share a script.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "sch ung ber eit ach pf",
    "cc": "да не ко ми ло ть",
}


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        (generate_text(seed, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    rows += [(None, "aa"), ("123", "dd"), ("unlabelled", None)]
    return language.fit_language_model(
        make_documents(spark, rows, "text string, lang string")
    )


@pytest.mark.parametrize("lane_words", [1, 2, 100])
def test_viterbi_matches_brute_force(lane_words):
    offsets = np.cumsum([0, 3, 0, 6, 1, 6, 5])
    scores = np.random.default_rng(0).normal(0, 2, (offsets[-1], 3))
    scores[::4, 1] = -np.inf
    path = best_paths(scores, offsets, 1.5, lane_words)

    def score_path(start: int, states) -> float:
        switches = sum(a != b for a, b in pairwise(states))
        return (
            sum(scores[word, state] for word, state in enumerate(states, start))
            - 1.5 * switches
        )

    for start, stop in pairwise(offsets):
        best_score = max(
            score_path(start, states)
            for states in product(range(3), repeat=stop - start)
        )
        assert score_path(start, path[start:stop]) == pytest.approx(best_score)


@pytest.mark.parametrize("penalty", [0, 3, 1000])
def test_chunking_long_texts_preserves_viterbi_paths(penalty):
    offsets = np.cumsum([0, 0, 700, 16, 17, 0, 300, 0])
    scores = (
        np.random.default_rng(1).integers(-2, 1, (offsets[-1], 4)).astype(np.float32)
    )
    scores[100:400] = 0
    assert (
        best_paths(scores, offsets, penalty, 16).tolist()
        == best_paths(scores, offsets, penalty, 10**6).tolist()
    )


def test_every_row_gets_a_prediction(spark, corpus_dir):
    predictions = document_languages(spark, corpus_dir).collect()
    expected = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 3 == 1,
            not any(map(str.isalpha, text or "")),
        )
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        [(row.doc_id, row.held_out, row.lang_pred == "und") for row in predictions],
        expected,
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions_df = document_languages(spark, sample_dir)
    true_labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions_df.filter("held_out").collect()
            ]
        )
        >= 0.98
    )
    corrupted_lang_expr = "if(crc32(string(doc_id)) % 3 = 1, 'zz', lang) AS lang"
    docs_df = read_corpus_table(spark, sample_dir, "documents").selectExpr(
        "doc_id", "text", corrupted_lang_expr
    )
    docs_df.write.parquet(table_path(tmp_path, "documents"))
    assert_same_rows(
        document_languages(spark, str(tmp_path)), collect_sorted_rows(predictions_df)
    )


def test_spans_align_with_language_switches(spark, model):
    segments = [
        ("aa", generate_text(20, 30, SYLLABLES["aa"])),
        ("bb", generate_text(21, 60, SYLLABLES["bb"]).upper()),
    ]
    segments += [
        ("und", "世界"),
        ("cc", "да"),
        ("aa", generate_text(22, 10, SYLLABLES["aa"])),
    ]
    text = "İ😀 " + ". ".join(segment for _, segment in segments) + "!"
    prediction = language.identify_languages(
        make_documents(spark, [(1, "x"), (2, text)]).coalesce(1), model
    ).collect()[1]
    segments[0] = "aa", "İ😀 " + segments[0][1]
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang_pred == "bb" and 0.5 < prediction.score < 0.8


def test_switch_penalty_suppresses_single_word_spans(spark, model):
    docs_df = make_documents(spark, [(1, "kalo mine suta schungberach kalo mine")])
    spans_per_penalty = [
        language.identify_languages(docs_df, model, penalty).first().spans
        for penalty in (10, 0.5)
    ]
    assert [[span.lang for span in spans] for spans in spans_per_penalty] == [
        ["aa"],
        ["aa", "bb", "aa"],
    ]


def test_filter_keeps_only_languages_seen_in_training(spark, model):
    rows = [
        (1, "kalo mine suta"),
        (2, "Ж"),
        (3, None),
        (4, ""),
        (5, "12 ́"),
        (6, "世界 世界 世界 ka"),
        (7, "ελα"),
    ]
    assert sorted(model.languages) == ["aa", "bb", "cc"]
    filtered_df = language.filter_by_language_score(make_documents(spark, rows), model)
    assert_same_rows(filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in rows[:2]])
    unknown_script = language.identify_languages(
        make_documents(spark, rows[-1:]), model
    ).first()
    assert unknown_script.lang_pred == model.languages[0] and unknown_script.score == 0


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs_df = make_documents(
        spark, [(1, "some words", None)], "doc_id long, text string, lang string"
    )
    assert language.identify_languages(
        docs_df, language.fit_language_model(docs_df)
    ).first()[:3] == (1, "und", 0.0)


def test_rejects_too_many_languages(spark):
    docs_df = make_documents(
        spark, [("word", f"l{n}") for n in range(4)], "text string, lang string"
    )
    with pytest.raises(Exception, match="more than 3 languages"):
        language.fit_language_model(docs_df, max_languages=3)
