"""Licence notice detection by diagonal voting, using only built-in Spark functions.

Document word n-grams are joined to template n-grams by hash. A match at word i of a text and word j of a template
votes for diagonal i - j. An exact copy of a template puts all its votes on one diagonal, and each inserted or deleted
word shifts the remaining votes to an adjacent one. Nearby diagonals are therefore merged into a span, which is then
verified against the actual words. N-grams that start with words outside the template vocabulary cannot match and are
filtered out before hashing. Only the votes are shuffled.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.llm.license_templates import TEMPLATES, Template

NGRAM_WORDS = 3
MIN_SIMILARITY = 0.8
MAX_TEMPLATE_CHARS = 2_000_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_DOCUMENT_COLUMNS = ["row", "doc_id", "n_words"]
_TEMPLATE_COLUMNS = ["template", "label", "exact", "template_words", "gram_words"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_words: int = NGRAM_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the sorted `spans` of template matches in `text` for each row of `docs`.

    Each span has a `start` and an exclusive `end` (zero-based word offsets), a `label` and a `similarity`: the matched
    fraction of the template's words or of the span's words, whichever is lower. Words are sequences of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased.

    Texts are never truncated, and a null text has zero words. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows. The templates are broadcast, so their total length is
    limited to `MAX_TEMPLATE_CHARS`.
    """
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must hold 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, ngram_words)
    words = template_ngrams.select(
        "gram_words", F.explode(F.split("template_gram", " ")).alias("word")
    )
    lengths, vocabulary = words.agg(
        F.collect_set("gram_words"), F.collect_set("word")
    ).first()
    votes = _count_diagonal_votes(
        docs, template_ngrams, lengths or [ngram_words], vocabulary
    )
    spans = _score_spans(_merge_nearby_diagonals(votes, min_similarity))
    is_match = F.col("similarity") >= F.when(F.col("exact"), 1.0).otherwise(
        min_similarity
    )
    span = F.when(is_match, F.struct("start", "end", "label", "similarity"))
    return (
        spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        .drop("row")
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster than `translate`, but would also change non-ASCII letters."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _words(text: Column) -> Column:
    """Tokenize by splitting on separators, which is much faster in Java than matching a negated character class."""
    lowercased = _ascii_lower(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(lowercased, SEPARATORS), "")


def _sliding_word_windows(length: int) -> Column:
    """Return sliding windows of `length` over `words` as structs of `word0`, `word1`, etc., null-padded at the end."""
    return F.arrays_zip(
        *(
            F.slice("words", n + 1, F.size("words")).alias(f"word{n}")
            for n in range(length)
        )
    )


def _leading_ngram(length: int) -> Column:
    """Concatenate the first `length` words of `ahead` with spaces, or return null if too few words remain."""
    return F.expr(" || ' ' || ".join(f"ahead.word{n}" for n in range(length)))


def _prefix_in_vocabulary(vocabulary: Sequence[str], length: int) -> Column:
    """Return whether the first `length` words of `ahead` are all in `vocabulary`.

    Uses SQL because `isin` sends its values to the JVM one at a time. Words contain no quotes or backslashes to escape.
    """
    in_list = "', '".join(vocabulary)
    return F.expr(
        " AND ".join(f"ahead.word{n} IN ('{in_list}')" for n in range(length))
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], ngram_words: int
) -> DataFrame:
    """Return one row per template n-gram. A template shorter than `ngram_words` becomes a single n-gram."""
    entries = [
        F.struct(*map(F.lit, (template_id, *template)))
        for template_id, template in enumerate(templates)
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*entries)).alias("template", "label", "text", "exact"))
        .withColumn("words", _words(F.col("text")))
        .selectExpr(
            "*",
            "size(words) AS template_words",
            f"least(size(words), {ngram_words:d}) AS gram_words",
        )
        .filter("template_words > 0")
        .selectExpr("*", "explode(sequence(0, template_words - gram_words)) AS place")
        .selectExpr(
            *_TEMPLATE_COLUMNS,
            "place",
            "array_join(slice(words, place + 1, gram_words), ' ') AS template_gram",
        )
        .withColumn("gram_hash", F.xxhash64("template_gram"))
    )


def _count_diagonal_votes(
    docs: DataFrame,
    template_ngrams: DataFrame,
    lengths: Sequence[int],
    vocabulary: Sequence[str],
) -> DataFrame:
    """Count `votes` per document, template and diagonal, collecting verified template positions in `places`.

    N-grams are only built at positions where the shortest one consists entirely of words in `vocabulary`.
    Each document's first n-grams are kept even if unmatched, so a single scan also returns documents with no matches.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    is_first = F.expr("coalesce(at, 0) = 0")
    return (
        docs.select(row_id, "doc_id", _words(F.col("text")).alias("words"))
        .select("*", F.size("words").cast("long").alias("n_words"))
        .select(
            *_DOCUMENT_COLUMNS,
            F.posexplode_outer(_sliding_word_windows(max(lengths))).alias(
                "at", "ahead"
            ),
        )
        .filter(_prefix_in_vocabulary(vocabulary, min(lengths)) | is_first)
        .select(
            *_DOCUMENT_COLUMNS,
            "at",
            F.explode(F.array(*map(_leading_ngram, lengths))).alias("gram"),
        )
        .withColumn("gram_hash", F.xxhash64("gram"))
        .join(F.broadcast(template_ngrams), "gram_hash", "left")
        .filter(F.col("template").isNotNull() | is_first)
        .groupBy(
            *_DOCUMENT_COLUMNS,
            *_TEMPLATE_COLUMNS,
            F.expr("bigint(at) - place").alias("diagonal"),
        )
        .agg(
            F.count("*").alias("votes"),
            F.expr("collect_list(if(gram = template_gram, place, NULL))").alias(
                "places"
            ),
        )
    )


def _merge_nearby_diagonals(diagonals: DataFrame, min_similarity: float) -> DataFrame:
    """Assign the same `run` id to consecutive diagonals whose gap is at most the number of words a match may omit.

    A single vote for a longer template is treated as a common phrase and is not merged with other diagonals.
    """
    max_gap = F.when(F.col("exact") | F.col("lone"), 0).otherwise(
        F.col("template_words") * (1 - min_similarity)
    )
    window = Window.partitionBy("row", "template", "lone").orderBy("diagonal")
    is_run_start = F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
    return (
        diagonals.repartition("row")
        .withColumn("lone", F.expr("votes = 1 AND template_words > 3 * gram_words"))
        .withColumn("opens_run", is_run_start)
        .withColumn("run", F.count_if("opens_run").over(window))
    )


def _score_spans(diagonals: DataFrame) -> DataFrame:
    """Compute the text span covered by each run's verified matches and its similarity to the template."""
    covered_positions_sql = "array_distinct(flatten(transform(places, place -> sequence(place, place + gram_words - 1))))"
    agg_exprs = [
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        for name in ("in_template", "in_text")
    ]
    return (
        diagonals.withColumn("in_template", F.expr(covered_positions_sql))
        .withColumn(
            "in_text", F.expr("transform(in_template, place -> place + diagonal)")
        )
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "lone", "run")
        .agg(*agg_exprs)
        .selectExpr("*", "array_min(in_text) AS start", "array_max(in_text) + 1 AS end")
        .withColumn(
            "similarity",
            F.expr(
                "least(size(in_template) / template_words, size(in_text) / (end - start))"
            ),
        )
    )
