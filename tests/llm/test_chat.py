"""Tests for applying chat events and round-tripping through the chat template. All chats are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from erario.llm import chat
from erario.llm.tables import CONVERSATIONS_SCHEMA
from tests.llm.corpus import create_corpus_df
from tests.support.compare import get_physical_plan, collect_rows

EVENTS_SCHEMA = (
    "conv_id long, seq long, message_id string, kind string, role string, text string"
)


def parse_formatted_chats(formatted):
    text = col("formatted")
    rows = formatted.select(
        "conv_id",
        chat.parse_turns(text),
        chat.extract_loss_text(text, col("loss_spans")),
    ).collect()
    return {
        conv_id: ([tuple(turn) for turn in turns], loss_text)
        for conv_id, turns, loss_text in rows
    }


@pytest.mark.parametrize("task_events", [chat.MAX_EVENTS_PER_TASK, 0])
def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(
    spark, task_events
):
    event_log = [
        (1, 0, "q", "message", "user", "Helo"),
        (1, 1, "a", "message", "assistant", ""),
        (1, 2, "a", "delta", None, "Wrong"),
        (1, 3, "q", "edit", None, "Hello"),
        (1, 4, "a", "regenerate", None, None),
        (1, 4, "a", "delta", None, "ha"),
        (1, 5, "a", "delta", None, "ha"),
        (1, 6, "a", "delta", None, " é!"),
        (1, 7, "x", "message", "user", "withdrawn"),
        (1, 8, "x", "delete", None, None),
        (1, 9, "x", "delta", None, "too late"),
        (1, 10, "a", "typing", None, "ignored"),
        (1, 11, "a", None, None, "ignored"),
        (2, 0, "q", "delete", None, None),
        (None, None, None, "delta", None, "orphan"),
    ]
    events = event_log * 2
    random.Random(1).shuffle(events)
    formatted = chat.format_conversations(
        create_corpus_df(spark, events, EVENTS_SCHEMA), task_events=task_events
    )
    assert collect_rows(formatted.orderBy("conv_id")) == [
        (None, "<turn><text>orphan</turn>", []),
        (
            1,
            "<turn>user<text>Hello</turn><turn>assistant<text>haha é!</turn>",
            [{"start": 49, "end": 57}],
        ),
    ]
    assert "Python" not in get_physical_plan(formatted)


@pytest.mark.parametrize("task_events", [chat.MAX_EVENTS_PER_TASK, 1000, 0])
def test_turns_round_trip_and_loss_spans_cover_only_assistant_text(spark, task_events):
    rng = random.Random(2)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<|endoftext|>",
        "\\",
        "\\1",
        "0",
        "3",
        "<",
        "turn>",
        "\n",
        "😀",
        "### ",
    ]

    def generate_content():
        return (
            "".join(rng.choices(fragments, k=rng.randint(0, 6)))
            if rng.random() < 0.9
            else None
        )

    roles = ["user", "assistant", "assistant", None, "<text>\\"]
    conv_ids = rng.choices([1, 1, 1, 2, None], k=3000)
    turns = [
        (conv_id, rng.randint(-600, 900), rng.choice(roles), generate_content())
        for conv_id in conv_ids
    ]
    turns += [(2, None, "assistant", "last")] * 2 + [
        (3, 2**63 - 1, "assistant", "é" * 300_000)
    ]

    expected = {}
    for conv_id, _, role, content in sorted(
        turns, key=lambda t: (t[1] is None, t[1] or 0, t[2] or "", t[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", content or ""))
    events = chat.turns_as_events(create_corpus_df(spark, turns, CONVERSATIONS_SCHEMA))
    actual = parse_formatted_chats(
        chat.format_conversations(events, task_events=task_events)
    )
    assert actual == {
        conv_id: (
            messages,
            "".join(text for role, text in messages if role == "assistant"),
        )
        for conv_id, messages in expected.items()
    }


def test_short_conversations_need_only_one_shuffle(spark):
    turns = create_corpus_df(
        spark,
        [(1, 0, "user", "Hi"), (2, 0, "assistant", "Hello")],
        CONVERSATIONS_SCHEMA,
    )
    assert (
        get_physical_plan(chat.format_conversations(chat.turns_as_events(turns))).count(
            "Exchange"
        )
        == 1
    )


def test_empty_event_log_returns_no_conversations(spark):
    assert chat.format_conversations(
        create_corpus_df(spark, [], EVENTS_SCHEMA)
    ).isEmpty()


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="control strings"):
        chat.ChatTemplate(turn_end="##")
