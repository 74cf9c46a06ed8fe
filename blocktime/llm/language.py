"""Span-level language identification for mixed-language texts.

A word is a sequence of letters and marks in a single script. Languages that do not use that script are excluded, and
the rest are scored on the word's character n-grams. Viterbi decoding then assigns a language to each word, with a
penalty for each language switch. Neither training nor inference shuffles any text.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.llm.arrays import (
    blocks,
    flatten_bytes,
    sizes_to_offsets,
    configure_arrow_batch_size,
    concat_ranges,
    text_slices,
)
from blocktime.llm.viterbi import best_paths
from blocktime.workspace import materialize

UNDETERMINED = "und"
SWITCH_PENALTY = 10.0
MIN_SCORE = 0.4
MAX_LANGUAGES = 256

# Unicode blocks per script, as inclusive code point ranges. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x36F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_CODE_POINTS = 0x34000
_LETTER_FLAG = 0x80
_NGRAM_ORDERS = 4
_BUCKET_BITS = 17
_N_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_LETTERS_PER_BATCH = 2**15
_MIN_SCRIPT_SHARE = 0.02
_POOLED_SHARE = 0.01
# Cap on how much a single word, such as a foreign name, can penalize a language that uses its script.
_MAX_WORD_EVIDENCE = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities and script usage, one column per language, by descending training letter count."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    script_table: np.ndarray


class _WordBatch:
    """Tokenized texts: `starts`, `sizes` and `scripts` per word; `first` word index and `origin` offset per text."""

    def __init__(self, texts: pa.Array, script_table: np.ndarray):
        texts = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        texts = pc.binary_join_element_wise(texts, "", " ")
        self._code_points = np.frombuffer(
            flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.origin = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        char_classes = script_table[np.minimum(self._code_points, _CODE_POINTS - 1)]
        scripts = char_classes & (_LETTER_FLAG - 1)
        boundaries = np.flatnonzero(np.diff(scripts, prepend=np.uint8(0)))
        has_letter = np.maximum.reduceat(char_classes, boundaries)[:-1] >= _LETTER_FLAG
        self.starts = boundaries[:-1][has_letter]
        self.sizes = np.diff(boundaries)[has_letter]
        self.scripts = scripts[self.starts]
        self.first = np.searchsorted(self.starts, self.origin)

    def grams(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice, n-gram hash buckets and word start offsets for each block of words.
        The buckets have one row per n-gram order and one column per end position (a letter or word terminator).
        """
        for block in blocks(self.sizes, _MAX_LETTERS_PER_BATCH):
            offsets = sizes_to_offsets(self.sizes[block] + 1)
            letters = self._code_points[
                concat_ranges(self.starts[block], self.sizes[block] + 1)
            ]
            letters[offsets[1:] - 1] = 0
            hashes = np.empty((_NGRAM_ORDERS, len(letters)), np.uint32)
            hashes[0] = letters * _HASH_MULTIPLIER
            for order in range(1, _NGRAM_ORDERS):
                prefix_hashes = np.roll(hashes[order - 1], 1)
                prefix_hashes[offsets[:-1]] = order << 24
                hashes[order] = (prefix_hashes + letters) * _HASH_MULTIPLIER
            yield block, hashes >> (32 - _BUCKET_BITS), offsets[:-1]


def fit_language_model(
    labelled_docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model by counting scripts and hashed n-grams in `text` for each `lang`.

    Rows with a null language or no letters are ignored, and duplicates are counted each time. The model uses 0.5 MB
    per language regardless of corpus size. Fitting fails if there are more than `max_languages` languages.
    """
    configure_arrow_batch_size(labelled_docs.sparkSession)
    script_table = _build_script_table()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(_N_BUCKETS + _N_SCRIPTS, np.int64))
        for batch in batches:
            for chunk in (batch[rows] for rows in text_slices(batch["text"])):
                for lang in chunk["lang"].unique():
                    words = _WordBatch(
                        chunk["text"].filter(pc.equal(chunk["lang"], lang)),
                        script_table,
                    )
                    np.add.at(
                        counts[lang.as_py()][_N_BUCKETS:], words.scripts, words.sizes
                    )
                    for _, buckets, _ in words.grams():
                        np.add.at(counts[lang.as_py()], buckets.ravel(), 1)
                    _check_language_count(len(counts), max_languages)
        for lang, lang_counts in counts.items():
            features = np.flatnonzero(lang_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(features)),
                    "feature": features,
                    "n": lang_counts[features],
                }
            )

    partial_counts = (
        labelled_docs.select("text", "lang")
        .dropna()
        .mapInArrow(count_features, "lang string, feature long, n long")
    )
    totals = partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    profiles = materialize(
        totals.groupBy("lang").agg(
            F.collect_list(F.struct("feature", "n")).alias("counts")
        )
    )
    _check_language_count(profiles.count(), max_languages)
    return _build_model(profiles.toArrow().sort_by("lang"), script_table)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and the language `spans` of `text` for each row of `docs`.

    Each span has a `lang`, a `start` and an exclusive `end` in code points. `lang_pred` is the language with the most
    letters, with ties broken by letter count in the training data. `score` is its fraction of the letters times the
    model's confidence in it. Words in a script that no language uses form `und` spans; a text with only such words
    scores 0. `lang_pred` is `und` if the text is null or has no letters, or if the model learned no languages.

    Texts are labelled independently and never truncated. Null ids and duplicate rows are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    prediction = _predict_language(docs.sparkSession, model, switch_penalty)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose language score is at least `min_score`, preserving all columns."""
    return docs.filter(
        _predict_language(docs.sparkSession, model, SWITCH_PENALTY)["score"]
        >= min_score
    )


def _check_language_count(n_languages: int, max_languages: int) -> None:
    if n_languages > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")


def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, with a flag bit for letters and 0 for non-word characters."""
    scripts = np.full(_CODE_POINTS, _N_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for low, high in ranges:
            scripts[low : high + 1] = script_id
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in range(_CODE_POINTS)]
    )
    return np.select(
        [categories == "L", categories == "M"], [scripts | _LETTER_FLAG, scripts]
    ).astype(np.uint8)


def _build_model(profiles: pa.Table, script_table: np.ndarray) -> LanguageModel:
    if not profiles.num_rows:
        zero_scores = np.zeros((_N_BUCKETS, 1), np.float32)
        no_scripts = np.zeros((_N_SCRIPTS, 1), bool)
        return LanguageModel([UNDETERMINED], zero_scores, no_scripts, script_table)
    counts = np.zeros((_N_BUCKETS + _N_SCRIPTS, profiles.num_rows))
    for column, profile in enumerate(profiles["counts"]):
        counts[profile.values.field("feature").to_numpy(), column] = (
            profile.values.field("n").to_numpy()
        )
    order = np.argsort(-counts[_N_BUCKETS:].sum(axis=0), kind="stable")
    ngram_freqs, script_freqs = (
        part / part.sum(axis=0) for part in np.split(counts[:, order], [_N_BUCKETS])
    )
    pooled_freqs = ngram_freqs.mean(axis=1, keepdims=True) + 1 / _N_BUCKETS
    log_probabilities = np.ascontiguousarray(
        np.log(ngram_freqs + _POOLED_SHARE * pooled_freqs), np.float32
    )
    languages = profiles["lang"].take(order).to_pylist()
    return LanguageModel(
        languages, log_probabilities, script_freqs >= _MIN_SCRIPT_SHARE, script_table
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, switch_penalty: float
) -> Column:
    configure_arrow_batch_size(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(
        "lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"
    )
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_batch(texts[rows], broadcast_model.value, switch_penalty)
                for rows in text_slices(texts)
            ]
        )

    return predict("text")


def _score_words(words: _WordBatch, model: LanguageModel) -> np.ndarray:
    """Return each word's log-odds per language relative to its best language, or zeros if its script is unknown."""
    is_known_script = model.uses_script.any(axis=1, keepdims=True)
    script_penalties = np.where(
        is_known_script & ~model.uses_script, -np.inf, 0
    ).astype(np.float32)
    min_scores = np.where(is_known_script, script_penalties - _MAX_WORD_EVIDENCE, 0)
    scores = np.empty((len(words.starts), len(model.languages)), np.float32)
    for block, buckets, offsets in words.grams():
        letter_scores = sum(
            model.log_probabilities.take(order_buckets, axis=0)
            for order_buckets in buckets
        )
        word_scores = np.add.reduceat(
            letter_scores, offsets
        ) / _NGRAM_ORDERS + script_penalties.take(words.scripts[block], axis=0)
        word_scores -= np.take_along_axis(
            word_scores, word_scores.argmax(axis=1, keepdims=True), 1
        )
        scores[block] = np.maximum(
            word_scores, min_scores.take(words.scripts[block], axis=0)
        )
    return scores


def _predict_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    words = _WordBatch(texts, model.script_table)
    labels = pa.array([*model.languages, UNDETERMINED])
    scores = _score_words(words, model)
    path = best_paths(scores, words.first, switch_penalty)
    path[~model.uses_script.any(axis=1)[words.scripts]] = len(model.languages)

    text_ids = np.repeat(np.arange(len(texts)), np.diff(words.first))
    letter_counts = np.bincount(
        text_ids * len(labels) + path, words.sizes, len(texts) * len(labels)
    ).reshape(len(texts), -1)
    top_lang = letter_counts[:, :-1].argmax(axis=1)
    letter_share = letter_counts[:, :-1].max(axis=1) / np.maximum(
        letter_counts.sum(axis=1), 1
    )
    scores[path != top_lang[text_ids]] = 0
    logits = np.column_stack(
        [np.bincount(text_ids, column, len(texts)) for column in scores.T]
    ).astype(float)
    confidence = np.exp(
        logits[np.arange(len(texts)), top_lang] - np.logaddexp.reduce(logits, axis=1)
    )

    span_bounds = np.flatnonzero(
        np.diff(text_ids * len(labels) + path, prepend=-1, append=-1)
    )
    first_words = span_bounds[:-1]
    last_words = span_bounds[1:] - 1
    text_offsets = words.origin[text_ids[first_words]]
    starts = words.starts[first_words] - text_offsets
    ends = words.starts[last_words] + words.sizes[last_words] - text_offsets
    spans = pa.StructArray.from_arrays(
        [labels.take(path[first_words]), starts, ends], ["lang", "start", "end"]
    )
    spans = pa.ListArray.from_arrays(np.searchsorted(first_words, words.first), spans)
    predicted = labels.take(
        np.where(np.diff(words.first) > 0, top_lang, len(model.languages))
    )
    return pa.StructArray.from_arrays(
        [predicted, letter_share * confidence, spans], ["lang_pred", "score", "spans"]
    )
