"""Pack tokenised documents into training sequences with bounded-space best fit (Csirik and Johnson, 2001).

Each partition streams its documents into a bounded number of open bins. A piece goes to the fullest bin that can hold
it; if none can, the fullest bin is emitted and a new one is opened. Only the bins still open at the end of each
partition are shuffled, to be merged into full sequences.
"""

import os
import struct
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blocktime.llm.arrays import (
    iter_rows,
    to_record_batches,
    configure_arrow_batch_size,
    text_slices,
)
from blocktime.llm.tokens import ID_TYPE, ChunkEncoder, load_tokenizer, read_vocabulary
from blocktime.workspace import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
OPEN_WINDOWS = 64
MAX_GAP = 16

_PARTITIONS_PER_MERGE = 8
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])),
        "leftover": pa.bool_(),
    }
)
# Sequence id layout, from high to low bits: partition id or merge group, merged flag, 32-bit counter.
_PARTITION_SHIFT = 33
_MERGED_ID_FLAG = 1 << 32


class Piece(NamedTuple):
    """A contiguous slice of a document's tokens, beginning at token offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        n_bytes = length * ID_TYPE.itemsize
        return self._replace(ids=self.ids[:n_bytes]), self._replace(
            start=self.start + length, ids=self.ids[n_bytes:]
        )


@dataclass
class SequenceBin:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Add as much of the piece as fits and return the remainder."""
        head, remainder = piece.cut(min(self.room, piece.length))
        self.pieces.append(head)
        self.room -= head.length
        return remainder


class BestFitPacker:
    """Best-fit packer with at most `open_windows` bins of `capacity` tokens, stored in `open` with the fullest first."""

    def __init__(self, capacity: int, open_windows: int, max_gap: int):
        self.open: list[SequenceBin] = []
        self._capacity = capacity
        self._open_windows = open_windows
        self._max_gap = max_gap

    def place(self, piece: Piece) -> Iterator[SequenceBin]:
        """Pack the piece and yield any bins that are closed as a result."""
        while piece.length:
            best_index = bisect_left(self.open, piece.length, key=attrgetter("room"))
            if best_index < len(self.open):
                seq_bin = self.open.pop(best_index)
            elif piece.length >= self._capacity or len(self.open) < self._open_windows:
                seq_bin = SequenceBin(self._capacity)
            elif (seq_bin := self.open.pop(0)).room <= self._max_gap:
                yield seq_bin
                continue
            piece = seq_bin.take(piece)
            if seq_bin.room:
                insort(self.open, seq_bin, key=attrgetter("room"))
            else:
                yield seq_bin

    def drain(self) -> Iterator[SequenceBin]:
        """Flush all open bins, repacking the emptiest into the others until at most one remains."""
        while len(self.open) > 1:
            emptiest_bin = self.open.pop()
            self._open_windows = len(self.open)
            for piece in emptiest_bin.pieces:
                yield from self.place(piece)
        if self.open:
            yield self.open.pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = END_OF_DOCUMENT,
    open_windows: int = OPEN_WINDOWS,
    max_gap: int = MAX_GAP,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenise and pack documents, returning `sequence_id`, `n_tokens`, padded `ids` and `pieces` for each sequence.

    A document is encoded as the token ids of its `text` followed by `eos_id`. Each token belongs to exactly one piece,
    which records its `doc_id`, its `start` and `length` in the document, the document's token count (`doc_tokens`)
    and its `offset` in the sequence. A document is split if it is longer than a sequence, or if a bin would otherwise
    be emitted with more than `max_gap` unused tokens; at most one sequence per eight partitions exceeds that gap.
    Sequences are padded to `sequence_tokens` unless their length is a power of two. Sequence ids are unique but not
    consecutive.

    Null or empty text is encoded as `eos_id` alone. Duplicate rows and rows with null ids are packed normally, extra
    columns are ignored, and empty input returns no sequences.
    """
    if min(sequence_tokens, open_windows) < 1:
        raise ValueError("sequence_tokens and open_windows must be positive")
    configure_arrow_batch_size(docs.sparkSession)
    encoder = _LibraryEncoder(read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER))
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)
    eos_bytes = struct.pack("<I", eos_id)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                encoded = encoder_bc.value.chunks.encode(batch["text"][row_slice])
                for doc_id, ids in zip(
                    batch["doc_id"][row_slice].to_pylist(), encoded.to_pylist()
                ):
                    yield Piece(
                        doc_id,
                        0,
                        len(ids) // ID_TYPE.itemsize + 1,
                        memoryview(ids + eos_bytes),
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(sequence_tokens, open_windows, max_gap)
        closed_bins = (
            (seq_bin, False)
            for piece in tokenize(batches)
            for seq_bin in packer.place(piece)
        )
        bins = chain(closed_bins, ((seq_bin, True) for seq_bin in packer.open))
        return _to_sequence_batches(
            bins, TaskContext.get().partitionId() << _PARTITION_SHIFT
        )

    def merge_bins(leftovers: pa.Table) -> pa.Table:
        packer = BestFitPacker(sequence_tokens, leftovers.num_rows, max_gap)
        sorted_pieces = sorted(
            _iter_pieces(leftovers.sort_by("sequence_id")),
            key=attrgetter("length"),
            reverse=True,
        )
        bins = chain(
            chain.from_iterable(map(packer.place, sorted_pieces)), packer.drain()
        )
        first_id = (
            leftovers["merge_group"][0].as_py() << _PARTITION_SHIFT | _MERGED_ID_FLAG
        )
        return pa.Table.from_batches(
            _to_sequence_batches(((seq_bin, False) for seq_bin in bins), first_id),
            _SEQUENCES_SCHEMA,
        )

    schema = from_arrow_schema(_SEQUENCES_SCHEMA)
    packed = materialize(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
            pack_partition, schema
        )
    )
    merge_group = F.expr(
        f"shiftright(sequence_id, {_PARTITION_SHIFT}) DIV {_PARTITIONS_PER_MERGE}"
    )
    leftovers = packed.where("leftover").withColumn("merge_group", merge_group)
    sequences = packed.where("NOT leftover").unionByName(
        leftovers.groupBy("merge_group").applyInArrow(merge_bins, schema)
    )
    padded_ids = F.rpad(
        "ids", sequence_tokens * ID_TYPE.itemsize, F.lit(struct.pack("<I", pad_id))
    )
    ids = F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    return sequences.select("sequence_id", "n_tokens", ids.alias("ids"), "pieces")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed `sequences` into one row per piece, with the piece's token `ids` and their CRC-32 checksum."""
    ids_sql = f"substr(ids, int(p.offset) * {ID_TYPE.itemsize} + 1, int(p.length) * {ID_TYPE.itemsize})"
    pieces = sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, p -> struct(p, {ids_sql}))) AS (p, ids)",
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "p.doc_id",
        "p.start",
        "p.length",
        checksum,
        "p.doc_tokens",
        "sequence_id",
        "p.offset",
        "ids",
    )


def _to_sequence_batches(
    bins: Iterable[tuple[SequenceBin, bool]], first_id: int
) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[tuple]:
        for sequence_id, (seq_bin, is_leftover) in enumerate(bins, first_id):
            piece_metadata, offset = [], 0
            for piece in seq_bin.pieces:
                piece_metadata.append(
                    (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
                )
                offset += piece.length
            yield sequence_id, offset, b"".join(
                piece.ids for piece in seq_bin.pieces
            ), piece_metadata, is_leftover

    return to_record_batches(generate_rows(), _SEQUENCES_SCHEMA)


def _iter_pieces(sequences: pa.Table) -> Iterator[Piece]:
    for ids, pieces in iter_rows(sequences.select(["ids", "pieces"]).to_batches()):
        for piece in pieces:
            offset = piece["offset"] * ID_TYPE.itemsize
            size = piece["length"] * ID_TYPE.itemsize
            yield Piece(
                piece["doc_id"],
                piece["start"],
                piece["doc_tokens"],
                memoryview(ids)[offset : offset + size],
            )


class _LibraryEncoder:
    """Encoder backed by the `tokenizers` library. Each worker reuses it and its chunk cache across tasks."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def chunks(self) -> ChunkEncoder:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = load_tokenizer(self._definition)

        def encode_uncached(chunks: list[str]) -> list[bytes]:
            encodings = (
                encoding.ids
                for start in range(0, len(chunks), 1024)
                for encoding in tokenizer.encode_batch_fast(
                    chunks[start : start + 1024], add_special_tokens=False
                )
            )
            return [struct.pack(f"<{len(ids)}I", *ids) for ids in encodings]

        return ChunkEncoder(encode_uncached)
