"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import string
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blocktime.llm import secret_scan
from blocktime.llm.queries import document_secrets
from blocktime.sources.tables import table_path
from blocktime.tuning import session_settings
from tests.comparing import assert_same_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents, read_table_rows

KINDS = ("assign", "access", "hex")
FRAGMENTS = [
    "token",
    "ToKen",
    "API_KEY",
    "secret",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "ABCDEF",
    "0123456789abcdef",
    "é",
]


@pytest.fixture(scope="module")
def scanner() -> secret_scan.SecretScanner:
    return secret_scan.SecretScanner()


def reference_spans(text: str) -> list[tuple]:
    assign_re = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_re, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def test_query_matches_regex_reference(spark, corpus_dir):
    expected = []
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(document_secrets(spark, corpus_dir), expected)


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_assignment_span_starts_at_keyword(spark, tmp_path, batch_rows):
    cases = [
        (None, (0, 0, 0), ""),
        ("😀 Password: 'hunter.22'", (1, 0, 0), "assign:2:22"),
        ("secret: token: abcdefgh", (0, 0, 0), ""),
        ("api_key=AKIAAAAAAAAAAAAA", (1, 1, 0), "assign:0:24,access:8:24"),
        (f'token = "{"0f" * 16}"', (1, 0, 1), "assign:0:41,hex:9:41"),
    ]
    docs = make_documents(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    docs.coalesce(1).write.parquet(table_path(tmp_path, "documents"))
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for doc_id, (_, counts, serialized_spans) in enumerate(cases)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert_same_rows(document_secrets(spark, str(tmp_path)), expected)


@settings(max_examples=300, deadline=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_scanner_preserves_regex_spans(scanner, text):
    assert [
        span for span in scanner.spans(text) if span.kind in KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
        string.ascii_letters,
    ],
)
@pytest.mark.parametrize(
    "before",
    ["use ", "Authorization: Bearer key_", "https://example.org/hooks/services/"],
)
def test_detects_random_strings(scanner, alphabet, before):
    rng, detected_count = random.Random(0), 0
    for _ in range(300):
        text = before + "".join(rng.choices(alphabet, k=rng.randint(24, 60))) + " now"
        detected_count += len(scanner.redact(text, "")) <= len(before) + 8
    assert detected_count >= 285


def test_digests_identifiers_and_words_are_not_flagged_as_random(scanner):
    digest = hashlib.sha256(b"x").hexdigest()
    non_secrets = [
        digest,
        digest.upper()[:40],
        f"https://example.org/project/commit/{digest[:40]}",
        str(uuid.uuid5(uuid.NAMESPACE_DNS, "example.org")),
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQlGYl1kPzQho1wx4JwY8wC",
        "sha1:PGTYYNCAZ66KXZHW2372KHIMQKFU3RCN",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "2024-01-01/2024-12-31",
        "x86_64-pc-linux-gnu/v2",
        "AbstractSingletonProxyFactoryBean",
        "Donaudampfschifffahrtsgesellschaft",
        "=" * 80,
    ]
    assert [
        text
        for text in non_secrets
        if any(span.kind == "random" for span in scanner.spans(text))
    ] == []


def test_redaction_replaces_overlapping_spans_once(spark):
    rows = [
        (1, f'é token = "{"0f" * 20}" and Zq8xV2mK9pLw4RtY7uBn3HcD5s.'),
        (2, None),
        (3, "nothing here"),
    ]
    expected = [(1, 'é token = "[SECRET]" and [SECRET].'), *rows[1:]]
    assert_same_rows(
        secret_scan.redact_secrets(make_documents(spark, rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )
