"""Byte-level BPE encoding and decoding, with shared word prefixes encoded only once.

Removing the last token from a word's encoding leaves the encoding of the remaining prefix. Every encoding can
therefore be reconstructed from the last token of each prefix, which in turn is computed from the last tokens of the
shorter prefixes. Each task inserts its new distinct words into a trie and computes these tokens depth first.

The `tokenizers` library is used only for normalisation and pre-tokenization, not for applying merges.
"""

import json
import math
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType
from tokenizers import Tokenizer

from blocktime.llm.arrays import flatten_bytes, configure_arrow_batch_size, text_slices
from blocktime.llm.tokens import ID_TYPE, ChunkEncoder, load_tokenizer, read_vocabulary

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Byte-level vocabularies map these bytes to the same code point, and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}
_BYTE_TO_CHAR = {byte: char for char, byte in _CHAR_TO_BYTE.items()}
_END_OF_WORD = ""

# Fast path: most chunks are a space followed by lower-case Latin-1 letters, which few tokenizers modify or split.
_PLAIN_LETTERS = "".join(
    filter(str.islower, map(chr, [*range(0x80), *range(0xDF, 0x100)]))
)
_PLAIN_CHUNK = re.compile(f" [{_PLAIN_LETTERS}]+")


def encode_documents(
    docs: DataFrame, tokenizer_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's `text`, matching `tokenizers` with no special tokens added.

    `with_decoded` adds the output of `decode_documents` in the same pass. Null text is treated as empty, and texts
    and words may have any length. Rows are encoded independently without a shuffle, so null document ids and
    duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    codec_bc = _broadcast_codec(docs, tokenizer_path)
    schema = docs.select("doc_id").schema.add("ids", BinaryType())
    if with_decoded:
        schema.add("decoded", StringType())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                ids = codec_bc.value.encode(batch["text"][row_slice])
                decoded = [codec_bc.value.decode(ids)] if with_decoded else []
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], ids, *decoded], schema.names
                )

    return docs.select("doc_id", "text").mapInArrow(encode_batches, schema)


def decode_documents(
    encoded_docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return `doc_id` and the `decoded` text of each row's `ids`, matching `tokenizers` with special tokens included.

    If the tokenizer file defines no decoder, tokens are joined with spaces. Unknown ids are skipped, and null `ids`
    decode to "".
    """
    codec_bc = _broadcast_codec(encoded_docs, tokenizer_path)
    schema = encoded_docs.select("doc_id").schema.add("decoded", StringType())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["ids"]):
                yield pa.record_batch(
                    [
                        batch["doc_id"][row_slice],
                        codec_bc.value.decode(batch["ids"][row_slice]),
                    ],
                    schema.names,
                )

    return encoded_docs.select("doc_id", "ids").mapInArrow(decode_batches, schema)


class BpeModel:
    """A BPE model over symbol strings, which have one character per byte with that byte's token id as code point."""

    def __init__(self, model_config: dict):
        vocab = model_config["vocab"]
        suffix = model_config.get("end_of_word_suffix") or ""
        self._inner = {ord(char): vocab[char] for char in _CHAR_TO_BYTE}
        self._final = {char: chr(vocab[char + suffix]) for char in _CHAR_TO_BYTE}
        base_tokens = {*self._inner.values(), *map(ord, self._final.values())}
        self._length = dict.fromkeys(base_tokens, 1)
        self._packed = {
            token: token.to_bytes(ID_TYPE.itemsize, "little")
            for token in vocab.values()
        }
        # Merge lookup: right token -> left token -> (merge rank, merged token).
        self._after: dict[int, dict[int, tuple[int, int]]] = {
            token: {} for token in vocab.values()
        }
        # The right spine of each token's merge tree, leaf first, as (token, rank of the merge that consumed it).
        self._edge = {token: [(token, math.inf)] for token in base_tokens}
        for rank, pair in enumerate(model_config["merges"]):
            left_text, right_text = pair.split(" ") if isinstance(pair, str) else pair
            left = vocab[left_text]
            right = vocab[right_text]
            merged = vocab[left_text + right_text]
            if (
                merged in self._length
                or left not in self._length
                or right not in self._length
            ):
                raise ValueError(
                    "each merge must make a new token from tokens that were made before"
                )
            self._length[merged] = self._length[left] + self._length[right]
            self._after[right][left] = rank, merged
            self._edge[merged] = [
                *self._edge[right][:-1],
                (right, rank),
                (merged, math.inf),
            ]

    def spell(self, word: str) -> str:
        return word[:-1].translate(self._inner) + self._final[word[-1]]

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Map each symbol string to its packed token ids.

        `last_tokens[n]` is the last token of the first n symbols on the current trie path.
        """
        encodings, last_tokens = {}, [None]
        stack = [(0, "", _build_trie(words))]
        while stack:
            depth, label, node = stack.pop()
            del last_tokens[depth + 1 :]
            self._extend(last_tokens, label)
            if (word := node.pop(_END_OF_WORD, None)) is not None:
                encodings[word] = self._read_back(last_tokens)
            depth = len(last_tokens) - 1
            for label, child in node.values():
                stack.append((depth, label, child))
        return encodings

    def _extend(self, last_tokens: list, symbols: str) -> None:
        """Extend the current prefix by `symbols`, appending the last token of each new prefix to `last_tokens`.

        Each new token repeatedly merges with the first token on the preceding token's right spine for which the
        merge has a lower rank than the merge that would otherwise consume that token.
        """
        merges_by_right = self._after
        right_spines = self._edge
        token_lengths = self._length
        for token in map(ord, symbols):
            depth = len(last_tokens)
            while start := depth - token_lengths[token]:
                merges_by_left = merges_by_right[token]
                for left, consumed_rank in right_spines[last_tokens[start]]:
                    if (
                        left in merges_by_left
                        and merges_by_left[left][0] < consumed_rank
                    ):
                        token = merges_by_left[left][1]
                        break
                else:
                    break
            last_tokens.append(token)

    def _read_back(self, last_tokens: list) -> bytes:
        ids, depth = [], len(last_tokens) - 1
        while depth:
            ids.append(self._packed[last_tokens[depth]])
            depth -= self._length[last_tokens[depth]]
        return b"".join(reversed(ids))


def _build_trie(words: Iterable[str]) -> dict:
    """Build a radix trie in which each node maps an edge's first symbol to its (label, child node) pair."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while depth < len(word):
            symbol = word[depth]
            if symbol not in node:
                node[symbol] = word[depth:], {}
            label, child = node[symbol]
            if not word.startswith(label, depth):
                prefix_len = 1
                while word.startswith(label[prefix_len], depth + prefix_len):
                    prefix_len += 1
                label, child = node[symbol] = label[:prefix_len], {
                    label[prefix_len]: (label[prefix_len:], child)
                }
            node, depth = child, depth + len(label)
        node[_END_OF_WORD] = word
    return root


class BpeCodec:
    """Encoder and decoder for one tokenizer file. Lookup tables are built lazily, once per worker."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        model_config = config["model"]
        added_tokens = config["added_tokens"]
        self._specials = {
            token["content"]: token["id"].to_bytes(ID_TYPE.itemsize, "little")
            for token in added_tokens
        }
        self._decoder = (config["decoder"] or {}).get("type")
        if (
            model_config["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or self._decoder not in (None, "ByteLevel")
            or any(
                model_config.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._chunks.encode(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(ids)
        token_bytes = self._spellings.take(
            np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
        )
        offsets //= ID_TYPE.itemsize
        offsets -= np.searchsorted(
            pc.indices_nonzero(token_bytes.is_null()).to_numpy(), offsets
        )
        separator = pa.scalar(b"" if self._decoder else b" ")
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, token_bytes.drop_null()), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_new(self, chunks: list[str]) -> list[bytes]:
        space_prefix = self._plain_space
        words_per_chunk = [
            (
                [self._plain_word(chunk, space_prefix)]
                if space_prefix is not None and is_plain
                else list(self._words(chunk))
            )
            for chunk, is_plain in zip(chunks, map(_PLAIN_CHUNK.fullmatch, chunks))
        ]
        ids_by_word = self._merges.encode(
            {
                word
                for words in words_per_chunk
                for word in words
                if isinstance(word, str)
            }
        )
        return [
            b"".join([ids_by_word.get(word, word) for word in words])
            for words in words_per_chunk
        ]

    def _plain_word(self, chunk: str, space_prefix: str) -> str:
        return self._merges.spell(
            (space_prefix + chunk[1:])
            .encode()
            .decode("latin-1")
            .translate(_BYTE_TO_CHAR)
        )

    def _words(self, chunk: str) -> Iterator[str | bytes]:
        """Pre-tokenize a chunk, yielding symbol strings for words and packed ids for special tokens, in order."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for part in self._special_pattern.split(chunk) if self._specials else [chunk]:
            if part in self._specials:
                yield self._specials[part]
            elif part:
                normalized = (
                    part if normalizer is None else normalizer.normalize_str(part)
                )
                for word, _ in pre_tokenizer.pre_tokenize_str(normalized):
                    yield self._merges.spell(word)

    @cached_property
    def _plain_space(self) -> str | None:
        """The fast-path prefix: " " if the tokenizer keeps a plain chunk's leading space, or "" if it strips it.

        `None` disables the fast path when the tokenizer splits or otherwise modifies plain chunks.
        """
        sample = f" {_PLAIN_LETTERS}"
        words = list(self._words(sample))
        return next(
            (
                prefix
                for prefix in ("", " ")
                if [self._plain_word(sample, prefix)] == words
            ),
            None,
        )

    @cached_property
    def _chunks(self) -> ChunkEncoder:
        return ChunkEncoder(self._encode_new)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._definition)

    @cached_property
    def _merges(self) -> BpeModel:
        return BpeModel(json.loads(self._definition)["model"])

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        return re.compile(
            f"({'|'.join(map(re.escape, sorted(self._specials, key=len, reverse=True)))})"
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """Decoded bytes indexed by token id. Unassigned ids and a sentinel entry after the highest id are null."""

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = self._decoder and all(
                char in _CHAR_TO_BYTE for char in token
            )
            return (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )

        bytes_by_id = {
            token_id: token_to_bytes(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        return pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
            pa.binary(),
        )


def _broadcast_codec(df: DataFrame, tokenizer_path: str | None):
    configure_arrow_batch_size(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(
        BpeCodec(read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER))
    )
