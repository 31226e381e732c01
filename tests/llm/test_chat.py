"""Tests for conversation formatting and parsing. All turns are synthetic."""

import random
from hashlib import sha256

import pytest

from lookalike.llm.chat import format_conversations, parse_turns
from lookalike.llm.chat_audit import compute_conversation_digests
from lookalike.session import session_settings
from tests.comparison import executed_plan, collect_sorted_tuples
from tests.llm.samples import with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</turn>\n",
    "<text>",
    "<",
    "\\",
    "\\\\",
    "<\\text>",
    "text>",
    "$1",
    "\n",
    "é😀",
    "a",
]


def make_adversarial_turns() -> list[tuple]:
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "tool<text>\\", ""]
    turn_counts = {
        conv_id: 300 if conv_id == 0 else rng.randint(1, 7) for conv_id in range(60)
    }
    turn_keys = [
        (conv_id, turn)
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    return [
        (
            *key,
            rng.choice(roles),
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 6))),
        )
        for key in turn_keys
    ]


def test_consecutive_turns_with_same_role_share_a_header(spark):
    rows = [
        (1, 3, "assistant", "é</turn>"),
        (1, 0, "user", "a"),
        (1, 2, "assistant", "c"),
        (1, 1, "user", "b\\"),
    ]
    formatted = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    ((_, _, text, spans, is_split),) = collect_sorted_tuples(formatted)
    assert not is_split
    assert (
        text
        == "<turn>user<text>a<text>b\\\\</turn>\n<turn>assistant<text>c<text>é<\\/turn></turn>\n"
    )
    assert [text[start:end] for start, end in spans] == ["c", "é<\\/turn>"]
    for plan in map(
        executed_plan, (formatted, compute_conversation_digests(formatted))
    ):
        assert (
            "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") == 1
        )


@pytest.mark.parametrize("segment_bytes", [1 << 20, 10 << 10])
def test_adversarial_texts_round_trip(spark, segment_bytes):
    rows = make_adversarial_turns()
    formatted = format_conversations(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), segment_bytes=segment_bytes
    )
    segments = collect_sorted_tuples(
        formatted.select("conv_id", "segment", parse_turns("formatted"), "formatted")
    )
    assert [tuple(turn) for _, _, turns, _ in segments for turn in turns] == [
        row[2:] for row in rows
    ]
    assert max(len(turns) for _, _, turns, _ in segments) == min(
        300, segment_bytes >> 10
    )
    expected = []
    for conv_id in range(60):
        conv_turns = [row[2:] for row in rows if row[0] == conv_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        n_chars = sum(len(segment[3]) for segment in segments if segment[0] == conv_id)
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1], n_chars)
        )
    assert collect_sorted_tuples(compute_conversation_digests(formatted)) == expected


def test_digests_long_conversations_with_duplicate_turns_across_batches(spark):
    turn_counts = {None: 40, 1: 900, 2: 1}
    rows = [
        (conv_id, 0, "assistant", "é</turn>")
        for conv_id, n_turns in turn_counts.items()
        for _ in range(n_turns)
    ]
    formatted = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), segment_bytes=10 << 10
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collect_sorted_tuples(
            compute_conversation_digests(formatted).select(
                "conv_id", "n_turns", "loss_sha256"
            )
        )
    assert actual == [
        (conv_id, n, sha256("é</turn>".encode() * n).hexdigest())
        for conv_id, n in turn_counts.items()
    ]


def test_handles_edge_cases_and_empty_input(spark):
    long_text = "y" * 2_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
    ]
    rows += [
        (1, 0, None, None),
        (None, 0, "user", long_text),
        (None, 1, "user", "next"),
    ]
    formatted = format_conversations(
        with_clashing_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    assert collect_sorted_tuples(
        formatted.select("conv_id", "segment", parse_turns("formatted")["text"])
    ) == [
        (None, 0, [long_text]),
        (None, 1, ["next"]),
        (1, 0, ["", "a", "a", "b", "last"]),
    ]
    assert (
        compute_conversation_digests(
            format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
        ).count()
        == 0
    )
