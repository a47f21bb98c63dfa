"""Tests for replaying and rendering chat logs. All turns are synthetic."""

import random

from pyspark.sql import functions as F

from ordermart.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.support import frame, collect_tuples

EVENT_SCHEMA = """conv_id LONG, turn LONG, message_id LONG, seq LONG, kind STRING, role STRING,
    text STRING"""
TEMPLATE = ChatTemplate()


def formatted(spark, events, **options):
    events_df = frame(spark, EVENT_SCHEMA, random.Random(1).sample(events, len(events)))
    return format_conversations(
        with_conflicting_columns(events_df.repartition(3)), **options
    )


def decode_conversations(parts_df):
    """Map each conversation ID to its parsed turns and the text of its loss spans."""
    text_col = F.col("formatted")
    parsed_df = parts_df.orderBy("part").select(
        "conv_id",
        TEMPLATE.read_turns(text_col).alias("turns"),
        TEMPLATE.read_spans(text_col, F.col("loss_spans")).alias("trained"),
    )
    conversations = {}
    for conv_id, turns, loss_texts in collect_tuples(parsed_df):
        conversation = conversations.setdefault(conv_id, ([], []))
        conversation[0].extend((turn["role"], turn["text"]) for turn in turns)
        conversation[1].extend(loss_texts)
    return conversations


def test_replay_applies_deltas_edits_regenerations_and_deletes(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 1, 2, "message", "assistant", ""),
        (1, 1, 1, 3, "delta", None, "Par"),
        (1, 1, 1, 4, "delta", None, "don?"),
        (1, 0, 0, 5, "edit", None, "Hello 😀"),
        (1, 1, 1, 6, "regenerate", None, None),
        (1, 1, 1, 7, "delta", None, "Hi"),
        (1, 1, 1, 7, "delta", None, "Hi"),
        (1, 1, 1, 8, "delta", None, "!"),
        (1, 1, 1, 9, "delta", None, "!"),
        (1, 2, 2, 10, "message", "user", "Oops"),
        (1, 2, 2, 11, "delete", None, None),
        (1, 2, 2, 12, "delta", None, "late"),
        (2, 0, 0, 1, "message", "user", "Gone"),
        (2, 0, 0, 2, "delete", None, None),
    ]
    text = "<|user|>\nHello 😀</s>\n<|assistant|>\nHi!!</s>\n"
    spans = [{"start": text.index("Hi"), "length": 4}]
    assert collect_tuples(formatted(spark, events)) == [(1, 0, 1, text, spans)]


def test_arbitrary_text_and_roles_round_trip_without_turn_injection(spark):
    rng = random.Random(2)
    fragments = [
        *TEMPLATE.controls,
        *"\\<|>/s[]\n$é😀",
        "</s>\n<|assistant|>\n",
        "\\\\",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (rng.choice(["user", "assistant", generate_text()]), generate_text())
        for _ in range(1500)
    ]
    parts_df = formatted(
        spark, [(1, n, 0, 0, "message", *turn) for n, turn in enumerate(turns)]
    )
    assert decode_conversations(parts_df) == {
        1: (turns, [text for role, text in turns if role == "assistant"])
    }
    full_text = "".join(text for (text,) in collect_tuples(parts_df, "formatted"))
    assert full_text.count("</s>") == len(turns) and "[INST]" not in full_text
    assert sorted(collect_tuples(parts_df, "part", "n_parts")) == [
        (part, 6) for part in range(6)
    ]


def test_handles_nulls_ties_and_long_text(spark):
    long_text = "long " * 400_000
    events = [
        (None, None, None, None, "message", None, None),
        (None, 0, 1, 0, "message", "user", "b"),
        (None, 0, 2, 0, "message", "user", "a"),
        (None, 0, 3, 0, "message", "user", "a"),
        (None, -1, 4, None, "delta", "assistant", long_text),
        (None, 5, 5, 0, None, "user", "ignored"),
        (None, 6, 6, 0, "typing", "user", "ignored"),
    ]
    turns = [
        ("assistant", long_text),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
    ]
    assert decode_conversations(formatted(spark, events)) == {
        None: (turns, [long_text])
    }


def test_empty_log_returns_no_rows(spark):
    assert collect_tuples(formatted(spark, [])) == []


def test_physical_plan_has_no_python_udfs(spark):
    plan = get_physical_plan(formatted(spark, [(1, 0, 0, 0, "message", "user", "Hi")]))
    assert not any(node in plan for node in ("Python", "Pandas", "InArrow"))
