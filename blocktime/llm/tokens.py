"""Tokenizer loading and cached text encoding that tokenizes each distinct chunk only once.

Token ids are serialized as one binary value per text, in little-endian unsigned 32-bit integers. This is the format
that trainers memory-map, and it can be read with `numpy.frombuffer(ids, ID_TYPE)`.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blocktime.llm.arrays import unflatten_bytes, flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")
MAX_FILE_BYTES = 64 * 2**20

_REMEMBERED_BYTES = 40 * 2**20
_SAMPLE_TEXT = "It's 42  words, \n\nor so.\nÉté\nend "


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read the tokenizer file at `path`, falling back to `default_name` in `$TOKENIZER_DIR`.

    The size is limited because the contents are broadcast; executors do not need a local copy of the file.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {default_name}"
        )
    file = Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is larger than {MAX_FILE_BYTES} bytes")
    return file.read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Reject it if its tokens span word boundaries."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_token_texts = (
        f"a {token.content} b\n{token.content}"
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    for text in (_SAMPLE_TEXT, *added_token_texts):
        chunks, _ = _chunks(pa.array([text]))
        text_ids, *chunk_ids = (
            tokenizer.encode(part, add_special_tokens=False).ids
            for part in [text, *chunks.to_pylist()]
        )
        if text_ids != [token for part in chunk_ids for token in part]:
            raise ValueError(
                "the tokenizer must split its input before the space or punctuation that follows a word"
            )
    return tokenizer


class ChunkEncoder:
    """Caching encoder that splits texts at word boundaries and calls `encode_fn` only on uncached chunks.

    When the cache exceeds its size limit, the newer half is evicted, because frequent chunks tend to appear early.
    """

    def __init__(self, encode_fn: Callable[[list[str]], list[bytes]]):
        self._encode_new = encode_fn
        self._known = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as one binary value. A null text produces no tokens."""
        while (
            len(self._known)
            and self._known.nbytes + self._ids.nbytes > _REMEMBERED_BYTES
        ):
            self._known, self._ids = (
                column[: len(column) // 2] for column in (self._known, self._ids)
            )
        chunks, text_offsets = _chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        ids, offsets = flatten_bytes(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        # Otherwise Arrow's memory pool retains the pages of discarded arrays for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return unflatten_bytes(ids, offsets[text_offsets], pa.large_binary()).cast(
            pa.binary()
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, encoding and caching any misses.

        Cached chunks are looked up in `distinct_chunks` to avoid building a hash table over the whole cache.
        """
        matches = pc.index_in(self._known, distinct_chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_chunks = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_chunks))
        new_ids = pa.array(
            self._encode_new(new_chunks.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        self._known, self._ids = pa.concat_arrays(
            [self._known, new_chunks]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, and return all chunks with the index of each text's first chunk.

    Texts are split before a space that follows a visible character, before a comma or period that follows a letter,
    and after a single line feed between a visible character and a letter. "Visible" means printable ASCII or
    U+00C0 to U+07FF, and "letter" means an ASCII letter; other characters only result in longer chunks.
    """
    data, offsets = flatten_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == ord(" "))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries, pa.large_string()), np.searchsorted(
        boundaries, offsets
    )
