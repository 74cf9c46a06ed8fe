import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blocktime.llm import packing
from blocktime.llm.queries import packed_pieces
from blocktime.llm.tokens import ID_TYPE, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents,
    generate_text,
    read_table_rows,
)


def reference_token_ids(docs: list[tuple]) -> list[tuple[int | None, list[int]]]:
    tokenizer = Tokenizer.from_str(read_vocabulary(None, packing.DEFAULT_TOKENIZER))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in docs
    ]


def assert_packed(pieces: list, docs: list[tuple]) -> None:
    """Assert that every token is packed exactly once and at most one sequence has more than MAX_GAP unused slots."""
    ids_by_doc = defaultdict(list)
    unpacked_counts = Counter()
    for doc_id, ids in reference_token_ids(docs):
        ids_by_doc[doc_id, len(ids)].append(np.array(ids, ID_TYPE))
        unpacked_counts.update((doc_id, len(ids), pos) for pos in range(len(ids)))
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        doc_key, positions = (piece.doc_id, piece.doc_tokens), range(
            piece.start, piece.start + piece.length
        )
        assert piece.length > 0 and piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.ids_crc32 in [
            zlib.crc32(ids[positions].tobytes()) for ids in ids_by_doc[doc_key]
        ]
        sequence_lengths[piece.sequence_id] += piece.length
        unpacked_counts.subtract((*doc_key, pos) for pos in positions)
    assert not any(unpacked_counts.values())
    assert all(
        2048 - packing.MAX_GAP <= length <= 2048
        for length in sorted(sequence_lengths.values())[1:]
    )


def test_query_packs_every_token_once(spark, corpus_dir):
    assert_packed(
        packed_pieces(spark, corpus_dir).collect(),
        read_table_rows(corpus_dir, "documents", "doc_id", "text"),
    )


def test_sequences_preserve_document_token_ids(spark):
    docs = EDGE_CASE_DOCS + [(100 + n, generate_text(n, n)) for n in range(60)]
    sequences_df = packing.pack_documents(
        make_documents(spark, docs).repartition(5), sequence_tokens=128, open_windows=4
    )
    actual = Counter(
        (piece.doc_id, piece.start + offset, token)
        for row in sequences_df.collect()
        for piece in row.pieces
        for offset, token in enumerate(
            np.frombuffer(row.ids, ID_TYPE)[piece.offset :][: piece.length].tolist()
        )
    )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, ids in reference_token_ids(docs)
        for token in enumerate(ids)
    )


def test_pads_sequence_unless_length_is_power_of_two(spark):
    def pack_text(text: str) -> list[int]:
        sequences_df = packing.pack_documents(
            make_documents(spark, [(1, text)]), sequence_tokens=8, pad_id=9
        )
        return np.frombuffer(sequences_df.first().ids, ID_TYPE).tolist()

    assert pack_text("a b c")[3:] == [1]
    assert pack_text("a b")[2:] == [1, 9, 9, 9, 9, 9]


def make_piece(length: int, doc_id: int = 0) -> packing.Piece:
    return packing.Piece(
        doc_id, 0, length, memoryview(bytes(ID_TYPE.itemsize * length))
    )


def test_packer_selects_best_fit_window_and_emits_fullest():
    packer = packing.BestFitPacker(capacity=10, open_windows=2, max_gap=10)
    emitted = [
        window for length in (5, 7, 2, 6) for window in packer.place(make_piece(length))
    ]
    assert [[piece.length for piece in window.pieces] for window in emitted] == [[7, 2]]
    assert [window.room for window in packer.open] == [4, 5]


@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 32))
def test_packer_respects_limits_and_preserves_all_tokens(
    lengths, open_windows, max_gap
):
    packer, windows = packing.BestFitPacker(32, open_windows, max_gap), []
    for doc_id, length in enumerate(lengths):
        windows += packer.place(make_piece(length, doc_id))
        assert len(packer.open) <= open_windows
    windows += packer.drain()
    positions = sorted(
        (p.doc_id, p.start + offset)
        for window in windows
        for p in window.pieces
        for offset in range(p.length)
    )
    assert positions == [
        (doc_id, offset)
        for doc_id, length in enumerate(lengths)
        for offset in range(length)
    ]
    assert all(0 <= window.room <= max_gap for window in windows[:-1])
