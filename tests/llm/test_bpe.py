import hashlib
import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blocktime.llm import bpe, tokens
from blocktime.llm.queries import encoded_documents
from blocktime.llm.tokens import ID_TYPE, load_tokenizer, read_vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents, read_table_rows

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aabe .!-'\n éΣя1",
    "  ",
    "in",
    "the",
    "ing",
    "'s",
    "<|endoftext|>",
    "<|",
    "́",
    "世",
]
TEXTS = st.text(max_size=40) | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map(
    "".join
)


@cache
def codec_and_library(name: str) -> tuple[bpe.BpeCodec, Tokenizer]:
    definition = read_vocabulary(None, name)
    return bpe.BpeCodec(definition), Tokenizer.from_str(definition)


def test_query_matches_reference_tokenizer(spark, corpus_dir):
    _, tokenizer = codec_and_library(WORD_LEVEL)
    expected = []
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, ID_TYPE).tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(encoded_documents(spark, corpus_dir), expected)


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_matches_reference_tokenizer(name, texts):
    codec, tokenizer = codec_and_library(name)
    actual = [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in codec.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.integers(0, 300) | st.integers(49_400, 50_300), max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_decode_matches_reference_tokenizer(name, texts):
    codec, tokenizer = codec_and_library(name)
    decoded = codec.decode(
        pa.array([np.array(ids, ID_TYPE).tobytes() for ids in texts], pa.binary())
    )
    assert decoded.to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in texts
    ]


def test_byte_level_round_trip(spark, tmp_path):
    path = tmp_path / "own.json"
    path.write_text(read_vocabulary(None, BYTE_LEVEL), encoding="utf-8")
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(make_documents(spark, EDGE_CASE_DOCS), str(path)),
        str(path),
    )
    assert_same_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCS]
    )


def test_shared_prefix_is_encoded_once(monkeypatch):
    model = bpe.BpeModel(json.loads(read_vocabulary(None, BYTE_LEVEL))["model"])
    original_extend, symbol_counts = model._extend, []
    monkeypatch.setattr(
        model,
        "_extend",
        lambda last, symbols: (
            symbol_counts.append(len(symbols)),
            original_extend(last, symbols),
        ),
    )
    assert (
        len(
            model.encode(
                map(model.spell, ["internal", "internet", "intern", "interval"])
            )
        )
        == 4
    )
    assert sum(symbol_counts) == len("intern") + len("al") + len("et") + len("val")


def test_chunk_cache_eviction_preserves_output(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 0)
    encoder = tokens.ChunkEncoder(lambda chunks: [chunk.encode() for chunk in chunks])
    for text in ("one two one", "two three"):
        assert encoder.encode(pa.array([text, None])).to_pylist() == [
            text.encode(),
            b"",
        ]


def test_rejects_unsupported_tokenizers():
    spec = json.loads(read_vocabulary(None, BYTE_LEVEL))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeCodec(json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}}))
    with pytest.raises(ValueError, match="before the space"):
        load_tokenizer(
            json.dumps(spec | {"normalizer": {"type": "Prepend", "prepend": "_"}})
        )
