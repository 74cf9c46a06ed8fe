"""All conversations in this file are synthetic test data."""

import hashlib
import random
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blocktime.llm import chat
from blocktime.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, read_table_rows

EVENT_SCHEMA = "conv_id long, turn long, message_id string, seq long, kind string, role string, text string"
FRAGMENTS = ["#", "###", " ", ":", "\n", "\\", "</turn>", "<", "/turn>", "user", "é"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
COLLIDING_EVENTS = st.builds(
    chat._Event,
    conv_id=st.just(1),
    block=st.just(0),
    turn=st.sampled_from([None, 0]),
    message_id=st.sampled_from([None, "a"]),
    seq=st.sampled_from([None, -1, 0, 1, 2]),
    kind=st.sampled_from(chat._Kind).map(int),
    role=st.sampled_from([None, "", "user", "assistant"]),
    text=st.sampled_from([None, "x", "y"]),
)


def reference_digests(turns: list[tuple]) -> list[tuple]:
    """Compute the expected digest of each conversation from (conv_id, turn, role, text) rows."""
    digests = []
    for conv_id, conv_turns in groupby(
        sorted(turns, key=lambda row: row[:2]), lambda row: row[0]
    ):
        conv_turns = [(role or "", text or "") for *_, role, text in conv_turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        digests.append((conv_id, len(conv_turns), hashes[0], len(loss_text), hashes[1]))
    return digests


@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=4))
def test_escaping_prevents_turn_injection(turns):
    rendered = "".join("".join(chat.TEMPLATE.render(*turn)) for turn in turns)
    assert list(chat.TEMPLATE.parse(rendered)) == turns
    assert rendered.count("###") == rendered.count("</turn>") == len(turns)


@pytest.mark.parametrize(
    "markers", [{"turn_end": "##"}, {"role_end": ":"}, {"turn_start": "a\\"}]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError, match="marker"):
        chat.ChatTemplate(**markers)


def test_event_replay_produces_final_messages(spark):
    event_log = [
        (0, "q", "message", "user", "Helo"),
        (1, "a", "delta", "assistant", "Wrong "),
        (0, "q", "edit", None, "Hello"),
        (1, "a", "delta", None, "answer"),
        (1, "a", "regenerate", None, None),
        (1, "a", "delta", None, "Hi "),
        (2, "oops", "message", "user", "never mind"),
        (1, "a", "delta", None, "</tu"),
        (1, "a", "delta", None, "rn>"),
        (2, "oops", "delete", None, None),
        (2, "oops", "delta", None, "late"),
        (1, "a", "typing", "nobody", "ignored"),
        (3, "b", None, "user", "ignored"),
    ]
    events = [
        (1, turn, message_id, seq, *rest)
        for seq, (turn, message_id, *rest) in enumerate(event_log)
    ]
    events += [
        events[5],
        (None, None, None, None, "message", None, None),
        (2, 0, "x", 0, "delete", None, None),
    ]
    random.Random(0).shuffle(events)
    actual = {
        row.conv_id: row
        for row in chat.format_conversations(
            make_documents(spark, events, EVENT_SCHEMA)
        ).collect()
    }
    assert actual.keys() == {1, None} and actual[None].text == "### : </turn>\n"
    assert (
        actual[1].text == "### user: Hello</turn>\n### assistant: Hi <\\/turn></turn>\n"
    )
    assert [actual[1].text[span.start : span.end] for span in actual[1].loss_spans] == [
        "Hi <\\/turn>"
    ]


def drop_superseded_events(events: list) -> list:
    types = [
        pa.string() if name in ("message_id", "role", "text") else pa.int64()
        for name in chat._Event._fields
    ]
    schema = pa.schema(zip(chat._Event._fields, types))
    batch = pa.RecordBatch.from_pylist([event._asdict() for event in events], schema)
    return [
        chat._Event(**row) for row in chat._drop_superseded_events(batch).to_pylist()
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(COLLIDING_EVENTS, max_size=12), st.lists(COLLIDING_EVENTS, max_size=12))
def test_dropping_superseded_events_per_batch_preserves_messages(
    first_batch, second_batch
):
    def replay(events: list) -> list:
        nulls_first = sorted(
            events, key=lambda event: [(value is not None, value) for value in event]
        )
        return list(chat._replay_message_events(nulls_first))

    assert replay(
        drop_superseded_events(first_batch) + drop_superseded_events(second_batch)
    ) == replay(first_batch + second_batch)


def test_drops_superseded_draft_but_keeps_role_event():
    event_log = [
        ("message", "assistant", ""),
        ("delta", None, "draft"),
        ("regenerate", None, ""),
        ("delta", None, "final"),
    ]
    events = [
        chat._Event(1, 0, 0, "a", seq, chat._Kind[kind], *rest)
        for seq, (kind, *rest) in enumerate(event_log)
    ]
    assert [event.seq for event in drop_superseded_events(events)] == [0, 2, 3]


@pytest.mark.parametrize(
    "message_id, seq", [("NULL", "id"), ("struct(1, 'a')", "struct(id)")]
)
def test_supports_untyped_or_nested_message_id_and_seq(spark, message_id, seq):
    message_exprs = (
        "1L AS conv_id",
        "0 AS turn",
        f"{message_id} AS message_id",
        "'user' AS role",
    )
    edits_df = spark.range(3, numPartitions=1).selectExpr(
        *message_exprs, f"{seq} AS seq", "'edit' AS kind", "hex(id) AS text"
    )
    assert_same_rows(
        chat.format_conversations(edits_df).select("text"), [("### user: 2</turn>\n",)]
    )


def test_finished_conversations_round_trip(spark, corpus_dir):
    events_df = chat.turns_to_events(
        read_corpus_table(spark, corpus_dir, "conversations")
    )
    actual_df = chat.digest_conversations(chat.format_conversations(events_df)).drop(
        "formatted_chars"
    )
    assert_same_rows(
        actual_df,
        reference_digests(
            read_table_rows(
                corpus_dir, "conversations", "conv_id", "turn", "role", "text"
            )
        ),
    )


def test_long_conversation_is_split_and_round_trips(spark):
    turns = [
        (1, turn, ("user", "assistant", None)[turn % 3], f"😀 ### {turn}")
        for turn in range(-20, 400)
    ]
    turns += [
        turns[30],
        (1, 400, "assistant", None),
        (1, 401, "assistant", "long " * 100_000),
        (2, 0, "user", ""),
    ]
    events_df = chat.turns_to_events(
        make_documents(spark, turns, CORPUS_SCHEMAS["conversations"])
    )
    parts_df = chat.format_conversations(events_df, turns_per_block=16, part_chars=200)
    assert parts_df.filter("conv_id = 1").count() > 50
    assert_same_rows(
        chat.digest_conversations(parts_df).drop("formatted_chars"),
        reference_digests(turns),
    )


def test_whole_flag_is_set_only_for_single_part_conversations(spark):
    turns_by_conv = {
        1: [0, 1],
        2: [0, 16],
        3: [-16, 0],
        4: [None, 0],
        5: [-15, 15],
        6: range(12),
        None: [0, 99],
    }
    turns = [
        (conv_id, turn, "assistant", f"turn {turn}")
        for conv_id, conv_turns in turns_by_conv.items()
        for turn in conv_turns
    ]
    events_df = chat.turns_to_events(
        make_documents(spark, turns, CORPUS_SCHEMAS["conversations"])
    )
    parts_df = chat.format_conversations(events_df, turns_per_block=16, part_chars=200)
    assert_same_rows(parts_df.filter("whole").select("conv_id"), [(1,), (5,)])
    expected = [
        (
            conv_id,
            *reference_digests(
                [
                    (0, pos, "assistant", f"turn {turn}")
                    for pos, turn in enumerate(conv_turns)
                ]
            )[0][1:],
        )
        for conv_id, conv_turns in turns_by_conv.items()
    ]
    assert_same_rows(
        chat.digest_conversations(parts_df.repartition(5)).drop("formatted_chars"),
        expected,
    )
