"""Rule-based quality filtering, with cutoffs calibrated to bound the false rejection rate in each stratum.

This follows "Learn then Test" (Angelopoulos et al., 2021). A quarter of the labelled texts is used to fit the rules'
limits relative to each other. This reduces the search to one sequence of increasingly strict cutoffs, which is tested
per stratum on the holdout set using exact binomial bounds. Fixed-sequence testing and a Bonferroni correction across
strata make all bounds hold simultaneously.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.llm.arrays import iter_utf8, configure_arrow_batch_size
from blocktime.operators.skew import (
    BROADCAST_BYTES,
    join_lookup,
    join_sized_lookup,
    materialize_sized,
)
from blocktime.workspace import materialize, materialize_with_metrics

MAX_FALSE_REJECTION = 0.05
ERROR_RATE = 0.05
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"

# Rule name -> (SQL expression for the quality signal, minimum base limit).
RULES = {
    "symbols": ("counts.n_symbols / greatest(counts.n_words, 1)", 0.1),
    "duplicate_lines": ("counts.n_dup_lines / greatest(counts.n_lines, 1)", 0.3),
    "repeated_words": ("counts.n_repeat_words / greatest(counts.n_words, 1)", 0.2),
    "long_words": ("counts.word_chars / greatest(counts.n_words, 1)", 10.0),
    "capitals": ("counts.n_capitals / greatest(counts.word_chars, 1)", 0.2),
    "punctuation": ("counts.n_punctuation / greatest(counts.word_chars, 1)", 0.15),
}
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
)

_BASE_FAILED_SQL = (
    f"counts.n_words < {MIN_WORDS} OR 2 * counts.n_repeat_words > counts.n_words"
)
# Candidate scale factors for the rule limits, ordered from strict to lenient.
_CANDIDATE_FACTORS = [2 ** (step / 8) for step in range(-32, 41)]
_CUTOFFS_SCHEMA = "stratum string, factor double, risk_bound double, n_good long, good_rejected long, bad_rejected long"
# Regular stratum keys are prefixed with "=", so they cannot collide with these two reserved keys.
_NULL_STRATUM = "null"
_POOLED_STRATUM = "pool"


@dataclass(frozen=True)
class Calibration:
    """Calibrated thresholds for the quality rules.

    A rule rejects a document whose signal exceeds the rule's entry in `limits` times the stratum's `factor`.
    `cutoffs` holds the factor per `stratum`, the `risk_bound` on its false rejection rate and the holdout counts.
    """

    stratum_column: str
    limits: dict[str, float]
    cutoffs: DataFrame
    pool_factor: float


def text_counts(text: Column) -> Column:
    """Compute a struct of `COUNT_FIELDS` over the full text.

    Words are split on ASCII whitespace; null text has no words. `word_chars` counts code points in words. `n_lines`
    counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts the
    words covered by trigrams that occur more than once.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_FIELDS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            np.array(
                [_compute_text_counts(text) for text in iter_utf8(texts)], np.int64
            ).T,
            COUNT_FIELDS,
        )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each pushed-down filter.
    return compute_counts.asNondeterministic()(text)


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_rate: float = ERROR_RATE,
) -> Calibration:
    """Calibrate cutoffs on all documents whose `quality` in `labels` is 1 (good) or 0 (bad).

    With probability at least `1 - error_rate`, the false rejection rate among good texts that pass the base checks is
    at most `max_false_rejection` in every stratum. Of the cutoffs that satisfy this bound, the one with the fewest
    holdout errors is selected. Strata with too few labels to establish the bound are pooled, and the guarantee then
    applies to the pool as a whole. If no cutoff satisfies the bound (e.g. without labels), the rules reject nothing.

    Null is treated as its own stratum. Null or conflicting labels are ignored, and duplicate texts count once.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_rate < 1):
        raise ValueError("max_false_rejection and error_rate must lie between 0 and 1")
    configure_arrow_batch_size(docs.sparkSession)
    examples = materialize(_build_labelled_examples(docs, labels, stratum_column))
    limits = _fit_rule_limits(examples.filter("good AND NOT held_out"))
    first_passing_step = F.size(
        F.filter(F.lit(_CANDIDATE_FACTORS), lambda factor: F.col("severity") > factor)
    )
    step_counts = materialize(
        examples.filter("held_out")
        .withColumn("severity", F.greatest(*_severities(limits).values()))
        .groupBy("stratum", first_passing_step.alias("step"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    stratum_sizes, metrics = materialize_with_metrics(
        step_counts.groupBy("stratum").agg(F.sum("good").alias("n")), n=F.count("*")
    )
    alpha = error_rate / max(1, metrics["n"])
    min_samples = math.log(alpha) / math.log(1 - max_false_rejection)
    cutoffs = materialize(
        step_counts.join(stratum_sizes, "stratum")
        .groupBy(
            F.when(F.col("n") >= min_samples, F.col("stratum"))
            .otherwise(_POOLED_STRATUM)
            .alias("stratum"),
            "step",
        )
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .groupBy("stratum")
        .applyInArrow(
            _make_cutoff_selector(max_false_rejection, alpha), _CUTOFFS_SCHEMA
        )
    )
    pooled_cutoff = cutoffs.filter(F.col("stratum") == _POOLED_STRATUM).first()
    return Calibration(
        stratum_column,
        limits,
        cutoffs,
        pooled_cutoff.factor if pooled_cutoff else math.inf,
    )


def evaluate_quality(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Return `doc_id`, the `COUNT_FIELDS`, `base_failed`, `kept` and `failed_rules` for each row of `docs`.

    `base_failed` is true if the text has fewer than 50 words (including null and empty text), or if over half of its
    words are in repeated trigrams. A document is kept if it passes the base checks and every rule. Strata not seen
    during calibration use the pooled cutoffs. Null ids and duplicate rows pass through, extra columns are ignored,
    and empty input returns no rows.
    """
    return _apply_quality_rules(docs, calibration).select(
        "row.doc_id", "counts.*", "base_failed", "kept", "failed_rules"
    )


def filter_by_quality(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all input columns."""
    return _apply_quality_rules(docs, calibration).filter("kept").select("row.*")


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the binomial failure rate at which `P(X <= failures) = alpha`."""
    if failures >= trials:
        return 1.0
    k = np.arange(failures + 1)
    log_binom = np.concatenate([[0], np.cumsum(np.log((trials - k[:-1]) / k[1:]))])
    low, high = 0.0, 1.0
    while high - low > 1e-10:
        rate = (low + high) / 2
        log_cdf = np.logaddexp.reduce(
            log_binom + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > math.log(alpha) else (low, rate)
    return high


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_spaces, n_symbols, n_capitals, n_punctuation = (
        len(text) - len(text.translate(None, charset))
        for charset in (
            string.whitespace.encode(),
            SYMBOLS,
            string.ascii_uppercase.encode(),
            string.punctuation.encode(),
        )
    )
    word_chars = len(text.decode(errors="replace")) - n_spaces
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        len(lines),
        n_capitals,
        n_punctuation,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, islice(words, 1, None), islice(words, 2, None)))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))


def _stratum_key(column: str) -> Column:
    return F.coalesce(
        F.concat(F.lit("="), F.col(column).cast("string")), F.lit(_NULL_STRATUM)
    ).alias("stratum")


def _build_labelled_examples(
    docs: DataFrame, labels: DataFrame, stratum_column: str
) -> DataFrame:
    """Return the deduplicated labelled examples that pass the base checks.

    The holdout split is by text hash, so duplicates always land in the same split. A label table small enough to
    broadcast filters the texts before counting. A larger one is only joined to the counts, to avoid shuffling text.
    """
    valid_labels, size_bytes = materialize_sized(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .filter("worst = best")
        .selectExpr("doc_id", "best = 1 AS good")
    )
    texts = docs.select("doc_id", "text", _stratum_key(stratum_column))
    if size_bytes <= BROADCAST_BYTES:
        texts = join_sized_lookup(
            texts, valid_labels, size_bytes, ["doc_id"], "left_semi"
        )
    feature_cols = F.xxhash64("text").alias("text_hash"), text_counts(
        F.col("text")
    ).alias("counts")
    return (
        join_sized_lookup(
            texts.select("doc_id", "stratum", *feature_cols),
            valid_labels,
            size_bytes,
            ["doc_id"],
        )
        .groupBy("stratum", "text_hash")
        .agg(
            F.first("counts").alias("counts"),
            (F.avg(F.col("good").cast("int")) >= 0.5).alias("good"),
        )
        .filter(f"NOT ({_BASE_FAILED_SQL})")
        .selectExpr("stratum", "good", "counts", "pmod(text_hash, 4) > 0 AS held_out")
    )


def _fit_rule_limits(good_examples: DataFrame) -> dict[str, float]:
    """Set each rule's limit to the 99th percentile of its signal over good texts, or the rule's minimum if higher.

    Signals are rounded to keep the percentile histograms small.
    """
    p99_row = good_examples.selectExpr(
        *(f"percentile(round({signal}, 2), 0.99)" for signal, _ in RULES.values())
    ).first()
    return {
        rule: max(min_limit, p99 or 0.0)
        for (rule, (_, min_limit)), p99 in zip(RULES.items(), p99_row)
    }


def _severities(limits: dict[str, float]) -> dict[str, Column]:
    return {rule: F.expr(RULES[rule][0]) / limit for rule, limit in limits.items()}


def _make_cutoff_selector(
    max_false_rejection: float, alpha: float
) -> Callable[[pa.Table], pa.Table]:
    def select_cutoff(step_counts: pa.Table) -> pa.Table:
        good_hist, bad_hist = (
            np.bincount(
                step_counts["step"], step_counts[label], len(_CANDIDATE_FACTORS) + 1
            ).astype(int)
            for label in ("good", "bad")
        )
        good_rejected = good_hist.sum() - good_hist.cumsum()
        bad_rejected = bad_hist.sum() - bad_hist.cumsum()
        risk_bounds = {len(_CANDIDATE_FACTORS): 0.0}
        for step in reversed(range(len(_CANDIDATE_FACTORS))):
            if (
                bound := clopper_pearson_upper_bound(
                    good_rejected[step], good_hist.sum(), alpha
                )
            ) > max_false_rejection:
                break
            risk_bounds[step] = bound
        gains = {step: bad_rejected[step] - good_rejected[step] for step in risk_bounds}
        best_steps = [
            step for step, gain in gains.items() if gain == max(gains.values())
        ]
        # Break ties with the median cutoff to leave a margin from both good and bad texts.
        step = (
            best_steps[len(best_steps) // 2]
            if gains[best_steps[0]] > 0
            else len(_CANDIDATE_FACTORS)
        )
        return pa.table(
            {
                "stratum": step_counts["stratum"][:1],
                "factor": [[*_CANDIDATE_FACTORS, math.inf][step]],
                "risk_bound": [risk_bounds[step]],
                "n_good": [good_hist.sum()],
                "good_rejected": [good_rejected[step]],
                "bad_rejected": [bad_rejected[step]],
            }
        )

    return select_cutoff


def _apply_quality_rules(docs: DataFrame, calibration: Calibration) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _stratum_key(calibration.stratum_column)
    )
    factor = F.coalesce("factor", F.lit(calibration.pool_factor))
    failed_rules = [
        F.when(severity > factor, rule)
        for rule, severity in _severities(calibration.limits).items()
    ]
    return (
        join_lookup(
            keyed_docs,
            calibration.cutoffs.select("stratum", "factor"),
            ["stratum"],
            "left",
        )
        .withColumn("counts", text_counts(F.col("row.text")))
        .withColumns(
            {
                "base_failed": F.expr(_BASE_FAILED_SQL),
                "failed_rules": F.concat_ws(",", *failed_rules),
            }
        )
        .withColumn("kept", F.expr("NOT base_failed AND failed_rules = ''"))
    )
