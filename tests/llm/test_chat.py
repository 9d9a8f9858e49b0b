"""Test chat layout normalization and lossless template round trips. All turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from airtally.llm.chat_layouts import (
    ChatLayout,
    TurnSpec,
    normalize_turns,
    collect_turns,
    profile_schemas,
)
from airtally.llm.chat_template import ChatTemplate, format_chats, extract_masked_texts
from tests.support import create_df, collect_sorted_rows

RECORDS_SCHEMA = "conv_id long, record string, paths string"
CHATS_SCHEMA = (
    "conv_id long, turns array<struct<role: string, text: string>>, formatted string"
)
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Yes")]


def create_records_df(spark, records):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return create_df(
        spark, [(*pair, "extra") for pair in enumerate(texts)], RECORDS_SCHEMA
    )


def test_normalizes_each_layout_to_canonical_turns(spark):
    messages = [
        {"role": "user", "content": "Hi"},
        {"content": "Yes", "role": "assistant"},
    ]
    parts = [
        {"role": "user", "content": [{"text": "H"}, {"image": 1}, {"text": "i"}]},
        messages[1],
    ]
    from_value_turns = [
        {"from": "human", "value": "Hi"},
        {"from": "gpt", "value": "Yes"},
        {"from": "tool"},
    ]
    cases = [
        (
            {"messages": messages, "prompt": "x", "meta": {"a": [1]}},
            "messages",
            SAMPLE_TURNS,
        ),
        (
            {"messages": parts, "system": "Be"},
            "message_parts",
            [("system", "Be"), *SAMPLE_TURNS],
        ),
        (
            {"conversations": from_value_turns},
            "from_value",
            [*SAMPLE_TURNS, ("tool", "")],
        ),
        (
            {"instruction": "Hi", "input": "", "output": "Yes"},
            "instruction",
            SAMPLE_TURNS,
        ),
        (
            {"prompt": None, "completion": 4},
            "prompt_completion",
            [("user", ""), ("assistant", "4")],
        ),
        (
            {"question": "b", "context": "a", "answer": "c" * 500_000},
            "question_answer",
            [("user", "a\n\nb"), ("assistant", "c" * 500_000)],
        ),
        *(
            (record, None, None)
            for record in ({"messages": []}, "{broken", "", "7", None)
        ),
    ]

    result_df = normalize_turns(
        create_records_df(spark, [case[0] for case in cases])
    ).orderBy("conv_id")

    assert [(row.layout, row.turns) for row in result_df.collect()] == [
        case[1:] for case in cases
    ]


def test_fingerprints_by_field_paths_and_matches_custom_layouts(spark):
    records = [
        {"q": {"body": "a"}, "r": [{"x": 1}]},
        {"r": [{"x": 2}] * 2, "q": {"body": "b"}},
    ]
    nested_layout = ChatLayout("nested", ("q.body",), (TurnSpec("user", ("q.body",)),))
    records_df = create_records_df(spark, [*records, {"q": "flat"}])

    profile_df = profile_schemas(records_df, [nested_layout]).drop("fingerprint")

    assert collect_sorted_rows(profile_df) == [
        (["q"], 1, None),
        (["q.body", "r[].x"], 2, "nested"),
    ]
    assert normalize_turns(records_df, [nested_layout]).filter(
        "conv_id = 1"
    ).first().turns == [("user", "b")]


def test_collect_turns_orders_ties_and_nulls(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, 1, "user", "a"), (None, 0, "user", "x")]
    turns_df = create_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )

    assert collect_sorted_rows(collect_turns(turns_df.withColumn("turns", lit(0)))) == [
        (1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "z")]),
        (None, [("user", "x")]),
    ]


def test_format_chats_returns_text_and_loss_spans(spark):
    chats = [
        (1, [("user", "😀 ### a"), ("assistant", "\\</turn>")], ""),
        (2, [], ""),
        (3, None, ""),
    ]
    expected_text = (
        "### user:\n😀 #\\## a</turn>\n### assistant:\n\\\\<\\/turn></turn>\n"
    )

    assert collect_sorted_rows(
        format_chats(create_df(spark, [*chats, (4, [(None, None)], "")], CHATS_SCHEMA))
    ) == [
        (1, expected_text, [(41, 51)]),
        (2, "", []),
        (3, None, None),
        (4, "### :\n</turn>\n", []),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "|>", "<|end|>")]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)
    markers = [template.turn_open, template.role_close, template.turn_close]
    fragments = [
        *markers,
        *(x[:-1] for x in markers),
        *(x[1:] for x in markers),
        *"\\\\#\n:$1😀 ",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def generate_turns(count):
        return [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(count)
        ]

    chats = [
        (conv_id, generate_turns(count), "")
        for conv_id, count in enumerate([*range(6)] * 60 + [5_000])
    ]
    result_df = format_chats(create_df(spark, chats, CHATS_SCHEMA), template).select(
        "conv_id",
        "formatted",
        template.parse(col("formatted")),
        extract_masked_texts(col("formatted"), col("loss_spans")),
    )

    for conv_id, formatted, parsed, masked in result_df.collect():
        expected_turns = chats[conv_id][1]
        assert parsed == expected_turns
        assert masked == [text for role, text in expected_turns if role == "assistant"]
        assert formatted.count(f"{template.turn_close}\n") == len(expected_turns)


def test_handles_empty_input_and_rejects_ambiguous_markers(spark):
    assert format_chats(normalize_turns(create_records_df(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="overlaps itself"):
        ChatTemplate(turn_close="--")
