import math
import random
import re

import numpy as np
import pytest

from blocktime.llm import quality
from blocktime.llm.queries import document_quality
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    generate_text,
    read_table_rows,
)

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigram_starts = {}
    for pos in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[pos : pos + 3]), []).append(pos)
    n_repeated_words = len(
        {
            pos + i
            for starts in trigram_starts.values()
            if len(starts) > 1
            for pos in starts
            for i in range(3)
        }
    )
    n_duplicate_lines = sum(
        line in lines[:line_index] for line_index, line in enumerate(lines)
    )
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        n_duplicate_lines,
        n_repeated_words,
        base_failed,
    )


def make_text_with_symbols(seed: int, n_symbols: int) -> str:
    return generate_text(seed, 100) + "#" * n_symbols


def test_counts_match_reference(spark, corpus_dir):
    actual = document_quality(spark, corpus_dir).collect()
    docs = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:7] for row in actual],
        [(doc_id, *reference_counts(text or "")) for doc_id, text in docs],
    )
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in actual
    )


def test_quality_predictions_agree_with_labels(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in document_quality(spark, sample_dir).collect()
    }
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    labels = [
        (doc_id, is_good)
        for doc_id, is_good in labels
        if not predictions[doc_id].base_failed
    ]
    assert (
        np.mean([predictions[doc_id].kept for doc_id, is_good in labels if is_good])
        >= 0.98
    )
    assert (
        np.mean([predictions[doc_id].kept for doc_id, is_good in labels if not is_good])
        <= 0.2
    )


@pytest.mark.parametrize("failures, trials", [(0, 1), (0, 100), (3, 100), (40, 900)])
def test_binomial_tail_at_clopper_pearson_bound_equals_alpha(failures, trials):
    rate = quality.clopper_pearson_upper_bound(failures, trials, 0.01)
    tail_probability = sum(
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(failures + 1)
    )
    assert tail_probability == pytest.approx(0.01, rel=1e-5)


def test_false_rejection_rate_is_bounded_per_stratum(spark):
    """Bad documents outnumber and overlap the good ones, so the minimum-error cutoff would exceed the limit."""
    rng = random.Random(0)
    baseline_symbols = {"prose": 10, None: 30}
    cases = [
        (n, lang, n % 3 == 0) for n, lang in enumerate(list(baseline_symbols) * 3000)
    ]
    rows = [
        (
            n,
            make_text_with_symbols(
                n,
                round(
                    baseline_symbols[lang]
                    * rng.uniform(*(0.5, 3) if is_good else (2, 4))
                ),
            ),
            lang,
        )
        for n, lang, is_good in cases
    ]
    docs_df = make_documents(spark, rows, DOCS)
    labels_df = spark.createDataFrame(
        [(n, int(is_good)) for n, _, is_good in cases[:4000]], LABELS
    )
    calibration = quality.calibrate(docs_df, labels_df, max_false_rejection=0.2)
    retained_ids = {
        row.doc_id
        for row in quality.filter_by_quality(docs_df, calibration)
        .select("doc_id")
        .collect()
    }
    for stratum in baseline_symbols:
        held_out_rejections = [
            n not in retained_ids
            for n, lang, is_good in cases[4000:]
            if is_good and lang == stratum
        ]
        assert np.mean(held_out_rejections) <= 0.2
    cutoffs = {row.stratum: row for row in calibration.cutoffs.collect()}
    assert cutoffs["=prose"].factor < cutoffs["null"].factor < math.inf
    assert all(
        row.risk_bound <= 0.2 and row.bad_rejected > 0 for row in cutoffs.values()
    )
    expected_bound = quality.clopper_pearson_upper_bound(
        cutoffs["null"].good_rejected, cutoffs["null"].n_good, 0.05 / 2
    )
    assert cutoffs["null"].risk_bound == pytest.approx(expected_bound)


def test_duplicate_texts_do_not_count_as_independent_samples(spark):
    rows = [(n, make_text_with_symbols(0, 0), "en") for n in range(500)] + [
        (n, make_text_with_symbols(n, 400), "en") for n in range(-9, 0)
    ]
    docs_df = make_documents(spark, rows, DOCS)
    labels_df = spark.createDataFrame([(n, int(n >= 0)) for n, _, _ in rows], LABELS)
    filtered_df = quality.filter_by_quality(
        docs_df, quality.calibrate(docs_df, labels_df)
    )
    assert_same_rows(filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in rows])


def test_small_and_unseen_strata_use_pooled_cutoffs(spark):
    rows = [
        (n, make_text_with_symbols(n, 400 * (n % 10 == 0)), f"l{n % 9}")
        for n in range(360)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 10 > 0)) for n, _, _ in rows], LABELS
    )
    calibration = quality.calibrate(make_documents(spark, rows, DOCS), labels_df)
    assert [row.stratum for row in calibration.cutoffs.collect()] == ["pool"]
    unseen_df = make_documents(
        spark,
        [
            (1, make_text_with_symbols(1000, 0), "new"),
            (2, make_text_with_symbols(1001, 400), "new"),
        ],
        DOCS,
    )
    assert_same_rows(
        quality.evaluate_quality(unseen_df, calibration).select("doc_id", "kept"),
        [(1, True), (2, False)],
    )
