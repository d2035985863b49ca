"""Tests for chat event resolution and formatting. All chat turns are synthetic."""

import random

from pyspark.sql import functions as F

from gaugehouse.llm import chat
from tests.llm.corpora import table, sort_rows

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"


def test_events_are_applied_in_sequence_order(spark):
    events = [
        (1, 0, 0, 2, "edit", None, "What is a lake?"),
        (1, 0, 0, 1, "message", "user", "What is a lkae?"),
        (1, 1, 0, 7, "delta", None, "water."),
        (1, 1, 0, 3, "message", "assistant", None),
        (1, 1, 0, 4, "delta", None, "No idea."),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "Still "),
        (1, 1, 0, 6, "delta", None, "Still "),
        (1, 1, 0, 8, "rating", None, "good"),
        (1, 1, 0, 9, None, None, "noise"),
        (1, 2, 0, 10, "message", "user", "Oops"),
        (1, 2, 0, 11, "delete", None, None),
        (1, 2, 0, 12, "delta", None, "late"),
        (None, None, None, 1, "delta", None, "c"),
        (None, None, None, 1, "delta", None, "b"),
        (None, None, None, None, "delta", None, "a"),
    ]
    events_df = table(spark, events, EVENTS_SCHEMA).withColumns(
        {"part": F.lit("x"), "history": F.lit("x")}
    )
    assert sort_rows(
        chat.resolve_final_messages(events_df).select("conv_id", "turn", "role", "text")
    ) == [
        (1, 0, "user", "What is a lake?"),
        (1, 1, "assistant", "Still water."),
        (None, None, "", "abc"),
    ]
    row = chat.format_chats(events_df).filter("conv_id = 1").first()
    assert (
        row.formatted
        == "### user: What is a lake?</turn>\n### assistant: Still water.</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Still water."
    ]


def test_adversarial_turns_round_trip_across_parts(spark):
    rng = random.Random(1)
    fragments = [
        "#",
        "### ",
        "</turn>",
        "</turn>\n",
        "<",
        "\\",
        ": ",
        ":",
        "\n",
        "\U0001f600",
        "a",
    ]

    def make_adversarial_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    turns = [
        (
            rng.choice(["assistant", "user", make_adversarial_text(3)]),
            make_adversarial_text(12),
        )
        for _ in range(500)
    ]
    turns.append(("assistant", "#\\" * 200_000))
    events_df = table(
        spark,
        [(1, n, 0, n, "message", *turn) for n, turn in enumerate(turns)],
        EVENTS_SCHEMA,
    )
    formatted = F.col("formatted")
    parts = (
        chat.format_chats(events_df, turns_per_part=64)
        .withColumn("turns", chat.parse_turns(formatted))
        .withColumn("loss", chat.extract_loss_text(formatted, F.col("loss_spans")))
        .orderBy("part")
        .collect()
    )
    assert len(parts) == 8
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    assert "".join(part.loss for part in parts) == "".join(
        text for role, text in turns if role == "assistant"
    )
    transcript = "".join(part.formatted for part in parts)
    assert transcript.count("###") == transcript.count("</turn>") == len(turns)


def test_empty_event_log_returns_no_chats(spark):
    assert chat.format_chats(table(spark, [], EVENTS_SCHEMA)).collect() == []
