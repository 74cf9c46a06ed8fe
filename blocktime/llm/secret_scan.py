"""Detect and redact secrets.

Three fixed regex patterns match the common formats. Other secrets are detected by their poor compression ratio: BPE
encodes several characters per token for natural language or code, but little more than one for a random string.
"""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.llm.arrays import configure_arrow_batch_size
from blocktime.llm.tokens import read_vocabulary

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
MAX_CHARS_PER_TOKEN = 1.7
MIN_CHARS = 20
PLACEHOLDER = "[SECRET]"
RANDOM_KIND = "random"

_KEYWORDS = "(?i:password|passwd|secret|token|api_?key)"
_CANDIDATE_CHAR = "[A-Za-z0-9+/_=-]"

# Secret kind -> (regex whose capture group is the secret, minimum secret length).
PATTERNS = {
    "assign": (f"""(?a){_KEYWORDS}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# Allowlist of formats that look random or compress poorly but are not secrets.
NON_SECRET_FORMATS = {
    "MD5, SHA-1 or SHA-2 digest": r"(?:0x)?(?:[0-9A-Fa-f]{32}){1,4}|(?:0x)?[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}",
    "named digest": r"(?i:md5|sha-?(?:1|224|256|384|512))[-=][A-Za-z0-9+/_-]+=*",
    "UUID": r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    "ULID": r"0[0-9A-HJKMNP-TV-Z]{25}",
    "object id": r"[0-9a-f]{24}",
    "content id": r"Qm[1-9A-HJ-NP-Za-km-z]{44}",
    "number or date": r"[0-9+/_TZ-]+",
    "name or path of words and numbers": r"/*(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)[0-9]*+(?:[/_+=-]++|$)){3,}+",
}

_NON_SECRET_PATTERN = re.compile(
    "|".join(f"(?:{pattern})" for pattern in NON_SECRET_FORMATS.values())
)
_DIGEST_CONTEXT_PATTERN = re.compile(
    r"""(?i)(?:md5|sha-?\d+|digest|checksum|etag)["']? *[:=] *["']?$"""
)
_NAME_PREFIX_PATTERN = re.compile(r"/?(?:[A-Za-z][a-z_-]*+[/=](?!=|$))*+")
_CONTEXT_CHARS = 16
_MAX_CHARS_PER_CHUNK = 1024
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class SecretScanner:
    """Secret detector based on regex patterns and BPE compression ratio.

    A string of at least `min_chars` characters is flagged as random if it averages fewer than `max_chars_per_token`
    characters per token when encoded with a tiktoken rank file.
    """

    def __init__(
        self,
        ranks_path: str | None = None,
        max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
        min_chars: int = MIN_CHARS,
    ):
        self._ranks = read_vocabulary(ranks_path, DEFAULT_RANKS)
        self._max_chars_per_token = max_chars_per_token
        self._min_chars = min_chars
        self._candidates = re.compile(f"{_CANDIDATE_CHAR}{{{min_chars:d},}}")

    def suspects(self, texts: pa.Array) -> Iterator[str | None]:
        """Yield each text, or `None` if a fast regex prefilter rules out every kind of secret."""
        prefilter = f"{_KEYWORDS}|AKIA|{_CANDIDATE_CHAR}{{{min(self._min_chars, PATTERNS['hex'][1])}}}"
        for text, is_candidate in zip(
            texts, pc.match_substring_regex(texts, prefilter).to_pylist()
        ):
            yield text.as_py() if is_candidate else None

    def spans(self, text: str, values_only: bool = False) -> list[Span]:
        """Return secret spans sorted by start, then kind, omitting random strings fully covered by a regex match.

        An assignment's span starts at its keyword, or at the assigned value if `values_only` is set.
        """
        pattern_spans = [
            Span(kind, *match.span(1 if values_only else 0))
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        spans, max_end = [], 0
        for span in sorted(
            [*pattern_spans, *self._random_strings(text)], key=lambda span: span.start
        ):
            if span.kind != RANDOM_KIND or span.end > max_end:
                spans.append(span)
                max_end = max(max_end, span.end)
        return spans

    def redact(self, text: str, placeholder: str) -> str:
        parts, cursor = [], 0
        for span in self.spans(text, values_only=True):
            if span.start >= cursor:
                parts += [text[cursor : span.start], placeholder]
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]

    def _random_strings(self, text: str) -> Iterator[Span]:
        """Yield the spans of random-looking strings.

        Prefixes such as `key=` or `items/` are not scored, since they compress well and would mask a secret after them.
        """
        for match in self._candidates.finditer(text):
            value = match[0][_NAME_PREFIX_PATTERN.match(match[0]).end() :]
            value = value if len(value) >= self._min_chars else match[0]
            digest_context = _DIGEST_CONTEXT_PATTERN.search(
                text, max(0, match.start() - _CONTEXT_CHARS), match.end() - len(value)
            )
            if digest_context or _NON_SECRET_PATTERN.fullmatch(value):
                continue
            chunks = (
                value[start : start + _MAX_CHARS_PER_CHUNK]
                for start in range(0, len(value), _MAX_CHARS_PER_CHUNK)
            )
            if len(value) < self._max_chars_per_token * sum(
                map(len, map(self._encoding.encode_ordinary, chunks))
            ):
                yield Span(RANDOM_KIND, match.end() - len(value), match.end())

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = (line.rpartition(" ") for line in self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        return tiktoken.Encoding(
            "secrets", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Return `doc_id` and the secret `spans` (`kind`, `start`, exclusive `end`) for each row of `docs`.

    Offsets are in code points. `kind` is a key of `PATTERNS` or "random"; spans of different kinds may overlap.
    A regex span covers the full match. Texts are scanned in full regardless of length, and null text has no spans.
    Null ids and duplicate rows pass through, extra columns are ignored, and empty input returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    scanner_bc = docs.sparkSession.sparkContext.broadcast(scanner or SecretScanner())

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                scanner_bc.value.spans(text) if text else []
                for text in scanner_bc.value.suspects(texts)
            ],
            _SPANS_TYPE,
        )

    return docs.select("doc_id", scan_secrets("text").alias("spans"))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret or run of overlapping secrets in `text` with `placeholder`, keeping all rows and columns."""
    configure_arrow_batch_size(docs.sparkSession)
    scanner_bc = docs.sparkSession.sparkContext.broadcast(scanner or SecretScanner())

    @F.arrow_udf("string")
    def redact_candidates(texts: pa.Array) -> pa.Array:
        candidates = scanner_bc.value.suspects(texts)
        return pa.array(
            [
                text and scanner_bc.value.redact(text, placeholder)
                for text in candidates
            ],
            pa.string(),
        )

    return docs.withColumn("text", F.coalesce(redact_candidates("text"), "text"))
