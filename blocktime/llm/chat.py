"""Reconstruct conversations from event logs and render them as training text with a loss mask.

Each event has a `conv_id`, the `turn` and `message_id` of its message, a sequence number `seq`, a `kind`, a `role`
and a `text`. Events are replayed in `seq` order, and each kind updates its message as follows:

    message      sets the text
    delta        appends streamed text
    edit         replaces the text
    regenerate   discards the current response and restarts it with the event's text, if any
    delete       removes the message until a later message, edit or regenerate event

The log is partitioned by conversation and sorted, and each task replays and renders its partition as a stream. Long
conversations are split into blocks of turns, so no single task or row has to hold one in full. Events superseded by
an edit or regeneration in the same Arrow batch are dropped before the shuffle.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property
from itertools import chain, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blocktime.llm.arrays import iter_rows, to_record_batches

TURNS_PER_BLOCK = 1024
PART_CHARS = 2**20
TRAINED_ROLE = "assistant"

_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        "whole": pa.bool_(),
    }
)
_DIGEST_TYPE = pa.struct(
    [
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.binary()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.binary()),
        ("formatted_chars", pa.int64()),
    ]
)
_DIGESTS_SCHEMA = pa.schema({"conv_id": pa.int64(), "digest": _DIGEST_TYPE})
_DIGESTS_OR_PARTS_SCHEMA = pa.schema(
    [
        *_DIGESTS_SCHEMA,
        *map(_PARTS_SCHEMA.field, ["block", "part", "text", "loss_spans"]),
    ]
)

# Listed alphabetically, which is the tie-break order for events with the same seq.
_Kind = IntEnum("_Kind", "delete delta edit message regenerate")
_MESSAGE_KEY = ("conv_id", "turn", "message_id")


class _Event(NamedTuple):
    conv_id: int | None
    block: int | None
    turn: int | None
    message_id: Any
    seq: int | None
    kind: int | None
    role: str | None
    text: str | None


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders each turn as `### role: text</turn>` followed by a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of every
    marker, as in `<\/turn>`. This prevents marker injection, and `unescape` restores the original text.
    """

    turn_start: str = "###"
    role_end: str = ": "
    turn_end: str = "</turn>"

    def __post_init__(self):
        if any(
            len(marker) < 2 or "\\" in marker
            for marker in (self.turn_start, self.role_end, self.turn_end)
        ):
            raise ValueError("a marker needs two characters or more, and no backslash")
        if any(
            marker.startswith(marker[i:])
            for marker in (self.role_end, self.turn_end)
            for i in range(1, len(marker))
        ):
            raise ValueError("a closing marker must not begin as it ends")

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return a turn's prefix, escaped text and suffix."""
        role = self._role_escapes.sub(r"\\\g<0>", role)
        text = self._text_escapes.sub(r"\\\g<0>", text)
        return f"{self.turn_start} {role}{self.role_end}", text, f"{self.turn_end}\n"

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each rendered turn."""
        for turn in rendered.split(f"{self.turn_end}\n")[:-1]:
            role, _, text = turn.removeprefix(f"{self.turn_start} ").partition(
                self.role_end
            )
            yield self.unescape(role), self.unescape(text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    @cached_property
    def _text_escapes(self) -> re.Pattern:
        return _compile_escape_pattern(self.turn_start, self.turn_end)

    @cached_property
    def _role_escapes(self) -> re.Pattern:
        return _compile_escape_pattern(self.turn_start, self.turn_end, self.role_end)


def _compile_escape_pattern(*markers: str) -> re.Pattern:
    marker_patterns = (
        f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})" for marker in markers
    )
    return re.compile("|".join([r"\\", *marker_patterns]))


TEMPLATE = ChatTemplate()


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (`conv_id`, `turn`, `role`, `text`) to one message event per row, keeping duplicates.

    Rows with the same turn are ordered by a content hash, so their order does not depend on the input row order.
    """
    message_id = F.concat_ws(
        ":", F.hex(F.xxhash64("role", "text")), F.monotonically_increasing_id()
    )
    events = turns.select(
        "conv_id", "turn", "role", "text", message_id.alias("message_id")
    )
    return events.withColumns({"seq": F.lit(0), "kind": F.lit("message")})


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = TEMPLATE,
    turns_per_block: int = TURNS_PER_BLOCK,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render the final messages as rows of `conv_id`, `block`, `part`, `text` and the assistant's `loss_spans`.

    Concatenating `text` in block and part order gives the full conversation. Most conversations fit in a single row
    in block 0, which is flagged as `whole`. Turns are never split across rows, regardless of length, and spans are
    code point offsets within their row. Messages are ordered by turn, then by id.

    A null id, turn or seq is treated as a distinct value that sorts first. A message keeps its latest non-empty
    role, and null roles and texts are treated as empty. Events with a null or unknown kind are ignored, duplicate
    events are applied once, and ties on seq are broken by kind, role and text. Other columns are ignored. Empty
    input and conversations with no remaining messages produce no rows.
    """

    def render_block(
        conv_id: int | None, block: int | None, block_events: Iterator[_Event]
    ) -> Iterator[tuple]:
        first_event = next(block_events)
        is_only_block = block == 0 and first_event.kind is not None
        parts = _render_parts(
            _replay_message_events(chain([first_event], block_events)),
            template,
            part_chars,
        )
        for part_index, (part, next_part) in enumerate(pairwise(chain(parts, [None]))):
            yield conv_id, block, part_index, *part, is_only_block and part_index == 0 and next_part is None

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = groupby(
            map(_Event._make, iter_rows(batches)), attrgetter("conv_id", "block")
        )
        return to_record_batches(
            (
                row
                for key, block_events in blocks
                for row in render_block(*key, block_events)
            ),
            _PARTS_SCHEMA,
        )

    event_log = _assign_event_blocks(events, turns_per_block)
    sorted_events = event_log.repartition("conv_id", "block").sortWithinPartitions(
        *_Event._fields
    )
    return sorted_events.mapInArrow(render_partition, from_arrow_schema(_PARTS_SCHEMA))


def digest_conversations(
    parts: DataFrame, template: ChatTemplate = TEMPLATE
) -> DataFrame:
    """Compute counts and checksums of formatted conversations for comparison with the source or another run.

    Returns one row per `conv_id` with `n_turns`, `turns_sha256` (over each parsed turn's newline-terminated role and
    text), `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans), and `formatted_chars`.
    Conversations flagged as `whole` are hashed before the shuffle. SHA-256 must be computed sequentially, so the
    rows of any other conversation are streamed in order through a single task.
    """

    def compute_digest(conv_parts: Iterable[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for *_, rendered, spans in conv_parts:
            for role, text in template.parse(rendered):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                template.unescape(rendered[span["start"] : span["end"]])
                for span in spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(rendered)
        return (
            n_turns,
            turns_hash.digest(),
            loss_chars,
            loss_hash.digest(),
            formatted_chars,
        )

    def digest_whole_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                (conv_id, compute_digest([part]), *[None] * len(part))
                if is_whole
                else (conv_id, None, *part)
            )
            for conv_id, *part, is_whole in iter_rows(batches)
        )
        return to_record_batches(rows, _DIGESTS_OR_PARTS_SCHEMA)

    def digest_split_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches), itemgetter(0, 1))
        rows = (
            (conv_id, tuple(digest.values()) if digest else compute_digest(conv_parts))
            for (conv_id, digest), conv_parts in conversations
        )
        return to_record_batches(rows, _DIGESTS_SCHEMA)

    return (
        parts.select(*_PARTS_SCHEMA.names)
        .mapInArrow(
            digest_whole_conversations, from_arrow_schema(_DIGESTS_OR_PARTS_SCHEMA)
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", "part")
        .mapInArrow(digest_split_conversations, from_arrow_schema(_DIGESTS_SCHEMA))
        .select("conv_id", "digest.*")
        .withColumns(
            {name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
        )
    )


def _assign_event_blocks(events: DataFrame, turns_per_block: int) -> DataFrame:
    """Filter to known event kinds, encode `kind` as an integer and assign each event to a block.

    Conversations with turns outside block 0 also get a sentinel event in block 0, with a null kind so that it sorts
    first. Finding those conversations does not read the text column.
    """
    kind_code = F.array_position(F.lit(list(_Kind.__members__)), F.col("kind"))
    event_log = (
        events.where(F.col("kind").isin(*_Kind.__members__))
        .withColumns(
            {"block": F.expr(f"turn DIV {turns_per_block:d}"), "kind": kind_code}
        )
        .select(*_Event._fields)
    )
    other_block_events = event_log.where(
        F.col("turn").isNull()
        | ~F.col("turn").between(1 - turns_per_block, turns_per_block - 1)
    )
    compacted_events = event_log.mapInArrow(
        lambda batches: map(_drop_superseded_events, batches), event_log.schema
    )
    return compacted_events.unionByName(
        other_block_events.selectExpr("conv_id", "0L AS block").distinct(),
        allowMissingColumns=True,
    )


def _drop_superseded_events(events: pa.RecordBatch) -> pa.RecordBatch:
    """Drop events that cannot affect the result, regardless of the contents of other batches.

    Every kind except delta discards the preceding text, so earlier events matter only for the latest role they set.
    Arrow cannot rank nested or null-typed columns, so batches with such columns are returned unchanged.
    """
    if any(
        pa.types.is_nested(dtype) or pa.types.is_null(dtype)
        for dtype in events.schema.types
    ):
        return events
    key_ranks = [
        pc.rank(events[name], tiebreaker="dense").to_numpy() for name in _MESSAGE_KEY
    ]
    _, message_indices = np.unique(
        np.column_stack(key_ranks), axis=0, return_inverse=True
    )
    seq_ranks = pc.rank(
        events["seq"], null_placement="at_start", tiebreaker="dense"
    ).to_numpy()

    def is_at_or_after_latest(mask: np.ndarray) -> np.ndarray:
        latest_ranks = np.zeros_like(seq_ranks)
        np.maximum.at(latest_ranks, message_indices[mask], seq_ranks[mask])
        return seq_ranks >= latest_ranks[message_indices]

    resets_text = events["kind"].to_numpy() != _Kind.delta
    has_role = pc.binary_length(events["role"]).fill_null(0).to_numpy() > 0
    return events.filter(
        is_at_or_after_latest(resets_text) | has_role & is_at_or_after_latest(has_role)
    )


def _replay_message_events(events: Iterable[_Event]) -> Iterator[tuple[str, str]]:
    for _, message_events in groupby(events, attrgetter("turn", "message_id")):
        role, chunks, is_deleted = "", [], False
        for event, _ in groupby(message_events):
            match event.kind:
                case _Kind.message | _Kind.edit | _Kind.regenerate:
                    chunks, is_deleted = [event.text or ""], False
                case _Kind.delta:
                    chunks.append(event.text or "")
                case _Kind.delete:
                    is_deleted = True
                case _:
                    continue
            role = event.role or role
        if chunks and not is_deleted:
            yield role, "".join(chunks)


def _render_parts(
    messages: Iterable[tuple[str, str]], template: ChatTemplate, part_chars: int
) -> Iterator[tuple[str, list]]:
    buffer, loss_spans, n_chars = [], [], 0
    for role, text in messages:
        prefix, body, suffix = template.render(role, text)
        if role == TRAINED_ROLE:
            loss_spans.append(
                (n_chars + len(prefix), n_chars + len(prefix) + len(body))
            )
        buffer += [prefix, body, suffix]
        n_chars += len(prefix) + len(body) + len(suffix)
        if n_chars >= part_chars:
            yield "".join(buffer), loss_spans
            buffer, loss_spans, n_chars = [], [], 0
    if buffer:
        yield "".join(buffer), loss_spans
