"""Tests for chat formatting. All turns, including those containing control tokens, are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemine.llm import queries
from tastemine.llm.chat import format_conversations, render_incrementally
from tastemine.llm.templates import (
    TURN_END,
    TURN_START,
    Message,
    parse_chatml,
    render_chatml,
    unescape,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpora import make_parquet_df, read_stored_rows

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([TURN_START, TURN_END, *"<|\\\nn01🙂"]), max_size=6
).map("".join)
REASONING_MESSAGES = [
    Message("user", "Two and two?"),
    Message("assistant", "(add them)Four."),
    Message("user", "Doubled?"),
    Message("assistant", "(twice four)Eight."),
]


def make_turns_df(spark, rows):
    columns = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
        "part": pa.string(),
    }
    return make_parquet_df(spark, [(*row, "other") for row in rows], **columns)


def get_loss_segments(text, spans):
    return [
        text[span["text_start"] : span["text_end"]] for span in spans if span["loss"]
    ]


@given(
    st.lists(
        st.builds(Message, st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_messages_round_trip_and_spans_cover_output(messages):
    [(text, spans)] = render_incrementally(render_chatml, messages, ["assistant"])
    assert parse_chatml(text) == messages
    assert text.count(TURN_START) == text.count(TURN_END) == len(messages)
    assert [text[span["start"] : span["end"]] for span in spans] == [
        render_chatml([turn]) for turn in messages
    ]
    assert list(map(unescape, get_loss_segments(text, spans))) == [
        turn.text for turn in messages if turn.role == "assistant"
    ]


def test_trailing_eos_token_is_not_a_history_rewrite():
    def template(messages):
        return (
            "<s>"
            + "".join(f"<{role}>{text.upper()}" for role, text in messages)
            + "</s>"
        )

    [example] = render_incrementally(template, REASONING_MESSAGES, ["assistant"])
    assert get_loss_segments(*example) == ["(ADD THEM)FOUR.", "(TWICE FOUR)EIGHT."]


def test_splits_conversation_when_template_drops_earlier_reasoning(spark):
    def template(messages):
        visible_texts = [text.rpartition(")")[2] for _, text in messages[:-1]] + [
            messages[-1].text
        ]
        return "".join(
            f"[{message.role}] {text}\n"
            for message, text in zip(messages, visible_texts)
        )

    rows = [(1, turn, *message) for turn, message in enumerate(REASONING_MESSAGES)] + [
        (2, 0, *REASONING_MESSAGES[1])
    ]
    examples = (
        format_conversations(make_turns_df(spark, rows), template)
        .orderBy("conv_id", "example")
        .collect()
    )
    assert [
        (row.rewrites_history, get_loss_segments(row.text, row.spans))
        for row in examples
    ] == [
        (True, ["(add them)Four."]),
        (True, ["(twice four)Eight."]),
        (False, ["(add them)Four."]),
    ]


def test_handles_nulls_duplicate_turns_and_long_text(spark):
    long_text = "long " * 300_000
    rows = [
        (0, None, "user", "last"),
        (0, 5, None, None),
        (0, 2, "user", "b"),
        *[(0, 2, "user", "a")] * 2,
    ]
    examples = format_conversations(
        make_turns_df(spark, [*rows, (None, 1, "assistant", long_text)])
    ).collect()
    assert {row.conv_id: parse_chatml(row.text) for row in examples} == {
        0: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("assistant", long_text)],
    }


@pytest.mark.parametrize("part_turns", [1, 30, 95])
def test_long_conversation_yields_one_example_with_one_bos_token(spark, part_turns):
    def template(messages):
        return "<s>" + "".join(f"<{role}>{text}" for role, text in messages) + "</s>"

    rows = [
        (conv_id, 3 * turn, "assistant", str(turn))
        for conv_id, n in ((None, 40), (0, 95), (2, 1))
        for turn in range(n)
    ]
    examples = format_conversations(
        make_turns_df(spark, rows), template, part_turns=part_turns
    ).collect()
    assert len(examples) == 3 and not any(row.rewrites_history for row in examples)
    for row in examples:
        messages = [Message(*turn[2:]) for turn in rows if turn[0] == row.conv_id]
        [(text, spans)] = render_incrementally(template, messages, ["assistant"])
        assert (
            row.text == text == template(messages)
            and [span.asDict() for span in row.spans] == spans
        )
        assert get_loss_segments(row.text, row.spans) == [
            message.text for message in messages
        ]


@pytest.mark.parametrize("part_turns", [10, 512])
def test_detects_history_rewrite_at_any_turn_including_part_boundaries(
    spark, part_turns
):
    def template(messages):
        visible_texts = [text.rpartition(")")[2] for _, text in messages[:-1]] + [
            messages[-1].text
        ]
        return "<s>" + "".join(f"[turn] {text}\n" for text in visible_texts)

    chats = {
        conv_id: [
            Message("assistant", f"{'(hm)' * (turn == conv_id)}{turn}")
            for turn in range(25)
        ]
        for conv_id in range(24)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in chats.items()
        for turn, message in enumerate(messages)
    ]
    examples = format_conversations(
        make_turns_df(spark, rows), template, part_turns=part_turns
    ).collect()
    expected = [
        (
            conv_id,
            example_index,
            True,
            template(messages[:end]),
            [message.text for message in messages[start:end]],
        )
        for conv_id, messages in chats.items()
        for example_index, (start, end) in enumerate(
            [(0, conv_id + 1), (conv_id + 1, 25)]
        )
    ]
    actual = [
        (
            *row[:2],
            row.rewrites_history,
            row.text,
            get_loss_segments(row.text, row.spans),
        )
        for row in examples
    ]
    assert_rows_equal(actual, expected)


def test_query_round_trips_conversations(spark, sample_dir):
    rows = read_stored_rows(
        sample_dir, "conversations", ["conv_id", "turn", "role", "text"]
    )
    rows += [
        (10**6, turn, "assistant", [None, f"{TURN_END}\\n\n", "é"][turn % 3])
        for turn in range(530)
    ]
    rows += [
        (-1, turn, role, f"{TURN_END}{TURN_START}assistant ok")
        for turn, role in enumerate(["user", "assistant"])
    ]
    chats, expected = defaultdict(list), []
    for conv_id, _, role, text in sorted(rows, key=lambda row: row[:2]):
        chats[conv_id].append(Message(role, text or ""))
    for conv_id, turns in chats.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash, loss_hash = (
            sha256(s.encode()).hexdigest()
            for s in ("".join(f"{r}\n{t}\n" for r, t in turns), loss_text)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                turns_hash,
                len(loss_text),
                loss_hash,
                len(render_chatml(turns)),
            )
        )
    assert_rows_equal(queries.chat_round_trip(make_turns_df(spark, rows)), expected)


def test_empty_table(spark):
    assert format_conversations(make_turns_df(spark, [])).collect() == []
